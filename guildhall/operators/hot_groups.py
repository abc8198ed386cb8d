"""Detect skewed groups that are too large for one task and split them into range buckets.

Range bounds come from a bounded sample and are embedded in the plan as literals. They only affect
how work is distributed: every row is processed, and no result depends on the sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Target rows per bucket. In a very large table, a bucket holds about 1 / MAX_CUTS of all rows.
ROWS_PER_PIECE = 100_000
MAX_CUTS = 10_000
# Sampled rows between consecutive range bounds. Higher values give more evenly sized buckets.
DRAWS_PER_PIECE = 10

_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SkewedGroups:
    """Column expressions that flag rows in skewed groups and assign each row a bucket.

    ``piece`` is the bucket ID: non-decreasing in a group's sort order, and 0 in non-skewed groups.
    Skewed groups total at most ``2 * MAX_CUTS`` buckets, so one row per bucket is safe to broadcast.
    """

    is_hot: Column
    piece: Column


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> SkewedGroups | None:
    """Eagerly count and sample the rows without shuffling them. Return None if no group is skewed.

    Buckets are ranges of ``order``, ascending, so rows that tie on all sort keys share a bucket.
    """
    if (row_count := rows.count()) <= ROWS_PER_PIECE:
        return None
    sort_key = F.struct(*keys, *order)
    group_hash = F.xxhash64(*keys)
    sort_keys_df = rows.select(group_hash.alias("group_hash"), sort_key.alias("place"))
    sort_key_json = F.to_json("place", _MICROSECOND_FORMAT_OPTIONS)
    bounds = (
        _compute_range_bounds(sort_keys_df, row_count)
        .select("group_hash", sort_key_json)
        .collect()
    )
    if not bounds:
        return None
    hashes, json_bounds = zip(*bounds, strict=True)
    bounds_schema = ArrayType(sort_keys_df.schema["place"].dataType)
    bounds_array = F.from_json(
        F.lit(f"[{','.join(json_bounds)}]"), bounds_schema, _MICROSECOND_FORMAT_OPTIONS
    )
    is_skewed = group_hash.isin(*set(hashes))
    bucket_id = _count_below(sort_key, bounds_array, len(bounds))
    return SkewedGroups(is_skewed, F.when(is_skewed, bucket_id).otherwise(0))


def _compute_range_bounds(sort_keys_df: DataFrame, row_count: int) -> DataFrame:
    """Return at most ``MAX_CUTS`` sorted range bounds. Groups with too few samples get none."""
    max_samples = MAX_CUTS * DRAWS_PER_PIECE
    # Oversample very large tables by 2x so that sampling variance does not leave too few rows.
    fraction = min(DRAWS_PER_PIECE / ROWS_PER_PIECE, 2 * max_samples / row_count, 1.0)
    sampled = (
        sort_keys_df.sample(fraction=fraction, seed=1)
        .orderBy(F.rand(seed=2))
        .limit(max_samples)
    )
    row_num = F.row_number().over(Window.partitionBy("group_hash").orderBy("place"))
    return (
        sampled.withColumn("is_cut", row_num % DRAWS_PER_PIECE == 0)
        .where("is_cut")
        .sort("place")
    )


def _count_below(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements of an ascending array that are less than ``value``, by binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    step_sizes = [2**power for power in reversed(range(length.bit_length()))]
    return F.aggregate(F.lit(step_sizes), F.lit(0), advance)
