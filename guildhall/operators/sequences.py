"""Skew-resistant window calculations over ordered groups of any size.

A plain window sorts each group in one task. Here, skewed groups are first split into contiguous
range buckets. Windows run within each bucket, and the state it needs from other buckets is carried
over as one small row. The data is shuffled once, as for a plain window. When no group is skewed,
this reduces to a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from guildhall.operators.hot_groups import SkewedGroups, find_skewed_groups
from guildhall.operators.joins import join_null_safe

_BUCKET = "_piece"


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation in three steps.

    ``summary`` aggregates one bucket of a group, given each row's sort key. ``carry`` combines the
    summaries of the other buckets, given a window over the buckets. ``result`` combines that
    carry-over value (null for a single-bucket group) with a window over the rows.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, WindowSpec], Column]


def _make_sum_calculation(value: Column, frame_end: int) -> WindowCalculation:
    def sum_over(column: Column, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    value = F.coalesce(value, F.lit(0))
    return WindowCalculation(
        summary=lambda _sort_key: F.sum(value),
        carry=lambda summary, bucket_window: sum_over(summary, bucket_window) - summary,
        result=lambda carry, row_window: F.coalesce(carry, F.lit(0))
        + sum_over(value, row_window),
    )


def _make_offset_calculation(
    column: str, func_name: str, boundary_agg: Callable[[str, Column], Column]
) -> WindowCalculation:
    # Use call_function because F.lag and F.lead accept only a literal as the default value.
    def compute_result(carry: Column, row_window: WindowSpec) -> Column:
        return F.call_function(func_name, F.col(column), F.lit(1), carry).over(
            row_window
        )

    return WindowCalculation(
        summary=lambda sort_key: boundary_agg(column, sort_key),
        carry=lambda summary, bucket_window: F.call_function(func_name, summary).over(
            bucket_window
        ),
        result=compute_result,
    )


def running_total(value: Column) -> WindowCalculation:
    """Sum the current and all preceding rows of the group, treating nulls as 0."""
    return _make_sum_calculation(value, Window.currentRow)


def group_total(value: Column) -> WindowCalculation:
    """Sum all rows of the group, treating nulls as 0."""
    return _make_sum_calculation(value, Window.unboundedFollowing)


def row_number() -> WindowCalculation:
    """Compute the 1-based row number within the group as a 64-bit integer."""
    return running_total(F.lit(1))


def lag(column: str) -> WindowCalculation:
    """Get the column's value from the previous row, or null for the first row of a group."""
    return _make_offset_calculation(column, "lag", F.max_by)


def lead(column: str) -> WindowCalculation:
    """Get the column's value from the next row, or null for the last row of a group."""
    return _make_offset_calculation(column, "lead", F.min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """A grouped and ordered DataFrame that supports chained window calculations."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]
    _hot: SkewedGroups | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Group ``df`` and eagerly detect skew, on ``sized_by`` (a cheaper approximation) if given.

        ``order`` sorts ascending, nulls first, and should end in a unique column. Each ``calculate``
        call recomputes the rows of skewed groups, so materialize expensive inputs first.
        """
        skew = find_skewed_groups(df if sized_by is None else sized_by, keys, order)
        return cls(
            df.withColumn(_BUCKET, skew.piece) if skew else df, keys, order, skew
        )

    def where(self, condition: Column) -> Self:
        """Filter the rows used by subsequent calculations."""
        return replace(self, _rows=self._rows.where(condition))

    def calculate(self, **calculations: WindowCalculation) -> Self:
        """Add one new column per calculation."""
        if self._hot:
            partition_cols = [*self._keys, _BUCKET]
            carry_df = F.broadcast(
                self._carried_between_pieces(self._hot, calculations)
            )
            df = join_null_safe(self._rows, carry_df, partition_cols, "left")
        else:
            partition_cols, df = self._keys, self._rows
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        results = {
            name: calculation.result(F.col(name) if self._hot else F.lit(None), window)
            for name, calculation in calculations.items()
        }
        return replace(self, _rows=df.withColumns(results))

    def rows(self) -> DataFrame:
        """Return the DataFrame with its calculated columns."""
        return self._rows.drop(_BUCKET)

    def _carried_between_pieces(
        self, skew: SkewedGroups, calculations: dict[str, WindowCalculation]
    ) -> DataFrame:
        sort_key = F.struct(*self._order)
        bucket_window = Window.partitionBy(*self._keys).orderBy(_BUCKET)
        return (
            self._rows.where(skew.is_hot)
            .groupBy(*self._keys, _BUCKET)
            .agg(*(c.summary(sort_key).alias(name) for name, c in calculations.items()))
            .withColumns(
                {
                    name: c.carry(F.col(name), bucket_window)
                    for name, c in calculations.items()
                }
            )
        )


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each key, treating null keys as equal."""
    return (
        OrderedGroups.of(df, keys, order, sized_by)
        .calculate(**{rank_col: row_number()})
        .rows()
    )
