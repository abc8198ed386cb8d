"""Skew-resistant joins that are always planned as equi-joins."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.codes import is_true
from guildhall.functions.times import interval, time_slot
from guildhall.operators.hot_groups import find_skewed_groups

# Time range joins: longer blocks duplicate fewer intervals, but compare each row with more of them.
SLOTS_PER_BLOCK = 24
# Maximum size of the broadcast Bloom filter in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 1 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a summary aggregated by the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. In a plain join the summary would keep its aggregation's partitioning and prevent the
    split; null-safe keys force a separate shuffle. Null keys still never match.
    """
    return join_null_safe(rows, summary.dropna(subset=list(keys)), keys, how)


def bloom_prefilter(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``other_df``, plus false positives, without shuffling ``rows``.

    Each key sets one bit of a Bloom filter. Use this before a join that would drop most of a large,
    wide DataFrame. The false positive rate is about 1% per 700,000 keys.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63)
    )
    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(F.broadcast(bloom_filter), is_set, "left_semi")


def with_existence_flag(
    rows: DataFrame, other_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a non-null flag for whether each row's key is in ``other_df``. Expects one row per key."""
    existing_keys = other_df.select(key).distinct().withColumn(name, F.lit(True))
    return rows.join(existing_keys, key, "left").withColumn(name, is_true(name))


def salted_left_join(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    child_id_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Left join parents to children, salting keys that have a large share of the children.

    Spark cannot split the nullable side of an outer join, so the children of a skewed key are
    bucketed by ``child_id_col`` and its parents are replicated per bucket. Skew detection runs
    eagerly, on ``sized_by`` if given: a cheaper DataFrame with roughly the same keys and IDs.
    """
    sizing_df = (children if sized_by is None else sized_by).dropna(subset=key)
    if not (skew := find_skewed_groups(sizing_df, [key], [child_id_col])):
        return parents.join(children, key, "left")

    children = children.withColumn("_piece", skew.piece)
    skewed_buckets = children.where(skew.is_hot).select(key, "_piece").distinct()
    salted_parents = parents.join(F.broadcast(skewed_buckets), key, "left").fillna(
        {"_piece": 0}
    )
    return salted_parents.join(children, [key, "_piece"], "left").drop("_piece")


def join_shared_partners(
    rows: DataFrame, first: DataFrame, second: DataFrame, partner_col: str
) -> DataFrame:
    """Join each row to every ``partner_col`` value linked to it in both ``first`` and ``second``.

    Each link table holds distinct rows of a partner and some columns of ``rows``. Either may have a
    very high fan-out for one row, so no fixed join order is safe. Each row is therefore joined to
    the table where it has fewer partners, then semi-joined to the other.
    """
    first_keys, second_keys = (
        links.drop(partner_col).columns for links in (first, second)
    )
    with_counts = rows
    for links, keys, count_col in (
        (first, first_keys, "_first"),
        (second, second_keys, "_second"),
    ):
        with_counts = join_summary(
            with_counts,
            links.groupBy(keys).agg(F.count("*").alias(count_col)),
            keys,
            "inner",
        )
    first_candidates = with_counts.where("_first <= _second").join(first, first_keys)
    second_candidates = with_counts.where("_first > _second").join(second, second_keys)
    return (
        join_summary(first_candidates, second, [*second_keys, partner_col], "left_semi")
        .unionByName(
            join_summary(
                second_candidates, first, [*first_keys, partner_col], "left_semi"
            )
        )
        .select(*rows.columns, partner_col)
    )


def _magnitude_bucket(column: str) -> Column:
    """Return the value's signed bit length, a bucket ID that is non-decreasing in the value."""
    value = F.col(column).cast("double")
    return (F.signum(value) * F.floor(F.log2(F.abs(value) + 1))).cast("int")


def band_join(
    rows: DataFrame,
    bands: DataFrame,
    value_col: str,
    low_col: str,
    high_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to every band containing its value. Bounds are inclusive and must be finite.

    Each band is exploded into the power-of-two buckets it spans. This turns the range join into
    an equi-join, which needs neither a nested loop join nor a small band table.
    """
    bucketed_bands = bands.where(F.col(low_col) <= F.col(high_col)).withColumn(
        "_bucket",
        F.explode(F.sequence(_magnitude_bucket(low_col), _magnitude_bucket(high_col))),
    )
    in_band = (_magnitude_bucket(value_col) == F.col("_bucket")) & F.col(
        value_col
    ).between(F.col(low_col), F.col(high_col))
    return rows.join(bucketed_bands, in_band, how).drop("_bucket")


def semi_join_within(
    rows: DataFrame, other_df: DataFrame, key: str, time_col: str, tolerance: timedelta
) -> DataFrame:
    """Keep rows whose key occurs in ``other_df`` at most ``tolerance`` earlier or later.

    ``other_df`` is aggregated to one interval per key and time slot of that length, then joined on
    key and block of slots. Each row is compared only with the few intervals that overlap its block,
    regardless of how many rows share its key.
    """
    margin = interval(tolerance)
    time_block = partial(time_slot, length=tolerance * SLOTS_PER_BLOCK)
    intervals = (
        other_df.groupBy(
            F.col(key).alias("_key"), time_slot(F.col(time_col), tolerance)
        )
        .agg(
            (F.min(time_col) - margin).alias("_from"),
            (F.max(time_col) + margin).alias("_until"),
        )
        .withColumn(
            "_block",
            F.explode(
                F.sequence(time_block(F.col("_from")), time_block(F.col("_until")))
            ),
        )
    )
    condition = [
        F.col(key) == F.col("_key"),
        time_block(F.col(time_col)) == F.col("_block"),
        F.col(time_col).between(F.col("_from"), F.col("_until")),
    ]
    return rows.join(intervals, condition, "left_semi")
