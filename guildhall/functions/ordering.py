"""Sort keys that encode a custom column ordering as ascending order.

Unlike a sort direction, a sort key can be a struct field, so it can be compared and aggregated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from guildhall.functions.times import EPOCH, timestamp


def nulls_last(column: str) -> tuple[Column, Column]:
    """Return sort keys for ascending order with nulls last."""
    return F.isnull(column), F.col(column)


def desc_integer(column: str) -> Column:
    """Return a descending sort key for integers. Unlike negation, bitwise NOT cannot overflow."""
    return F.bitwise_not(column)


def desc_timestamp(time: Column) -> Column:
    """Return a descending sort key for ``timestamp_ntz`` values."""
    return timestamp(EPOCH) - time
