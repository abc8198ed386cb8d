"""Conditional and latest-record aggregates; all support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_if(column: str, condition: Column) -> Column:
    """Return the maximum value among rows that match the condition."""
    return F.max(F.when(condition, F.col(column)))


def min_if(column: str, condition: Column) -> Column:
    """Return the minimum value among rows that match the condition."""
    return F.min(F.when(condition, F.col(column)))


def latest_record(*columns: str) -> Column:
    """Return a struct of ``created_ts``, ``id`` and the given columns from the latest row.

    Null timestamps sort as oldest and the highest id breaks ties. The structs sort by recency,
    so they can be rolled up to a coarser grain with ``max``.
    """
    return F.max(F.struct("created_ts", "id", *columns))
