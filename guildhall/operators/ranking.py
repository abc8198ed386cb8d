"""Select or flag the first row per key.

Sort orders should specify null ordering and end in a unique tiebreaker column, so that results
are deterministic across reruns and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildhall.operators.frames import make_unique_column_name

# Groups are first ranked in this many salt buckets, so a task sees only part of a skewed group.
HEATS = 4096


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, treating null keys as equal.

    Spark also applies this window group limit before the shuffle, so each task sends at most one
    row per key, regardless of skew.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    rank_col = make_unique_column_name("_place", rows)
    return rows.withColumn(rank_col, row_num).where(F.col(rank_col) == 1).drop(rank_col)


def flag_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    row_id: Sequence[str],
    name: str,
) -> DataFrame:
    """Flag the first row per key, keeping all rows. ``row_id`` identifies a row and breaks ties.

    Rows are salted by ID and ranked per bucket, then only each bucket's first row is ranked per key.
    """

    def is_first_in(bucket: Column) -> Column:
        window = Window.partitionBy(*keys, bucket).orderBy(
            *order, *(F.asc_nulls_last(column) for column in row_id)
        )
        return F.row_number().over(window) == 1

    salt = F.col("_heat")
    return (
        rows.withColumn("_heat", F.pmod(F.xxhash64(*row_id), F.lit(HEATS)))
        .withColumn(name, is_first_in(salt))
        .withColumn("_heat", F.when(~F.col(name), salt))
        .withColumn(name, F.col(name) & is_first_in(salt))
        .drop("_heat")
    )
