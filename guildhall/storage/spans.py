"""Compute min/max ranges over a batch's values for data skipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SPANS = 64

# An inclusive (min, max) integer range. (None, None) represents null values.
Span = tuple[int, int] | tuple[None, None]


def compute_spans(rows: DataFrame, column: str, width: int = 1) -> list[Span]:
    """Eagerly compute the column's (min, max) span for each bucket of size ``width``.

    Buckets are widened if there would be more than ``MAX_SPANS``. The spans cover every value.
    """

    def get_bucket_bounds(bucket_width: int) -> DataFrame:
        bucket = F.call_function("div", F.col(column), F.lit(bucket_width))
        return rows.groupBy(bucket).agg(F.min(column), F.max(column))

    spans = get_bucket_bounds(width).take(MAX_SPANS + 1)
    if len(spans) > MAX_SPANS:
        min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
        spans = get_bucket_bounds((max_value - min_value) // MAX_SPANS + 1).collect()
    return [(low, high) for _, low, high in spans]


def is_within(column: str, spans: Sequence[Span]) -> Column:
    """Build a range predicate that Spark pushes down to Parquet to skip row groups and pages."""
    predicates = (
        (
            f"`{column}` IS NULL"
            if low is None
            else f"`{column}` >= {low} AND `{column}` <= {high}"
        )
        for low, high in spans
    )
    return F.expr(" OR ".join(predicates) or "false")
