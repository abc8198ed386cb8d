"""Reconciliation of an existing table against its replacement."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from guildhall.functions.codes import case_when
from guildhall.operators.frames import quoted, union_all
from guildhall.operators.joins import join_summary

# Number of hash buckets compared by checksum before any rows are shuffled.
CHECKSUM_BUCKETS = 4096
# Number of bits in a long, excluding the sign bit.
_BUCKETS_PER_WORD = 63

# Comparison outcome for one column of a joined row. A side's struct is null if its row is missing.
_OUTCOME_SQL = """CASE
    WHEN _new IS NULL THEN 'missing_in_new'
    WHEN _old IS NULL THEN 'missing_in_old'
    WHEN _old.{0} IS NULL AND _new.{0} IS NULL THEN 'both_null'
    WHEN _old.{0} IS NULL THEN 'null_in_old'
    WHEN _new.{0} IS NULL THEN 'null_in_new'
    WHEN _old.{0} = _new.{0} THEN 'equal'
    ELSE 'different'
END"""


class TableDiff(NamedTuple):
    """Each table's rows from mismatched buckets, and the per-table row count in matching buckets."""

    old: DataFrame
    new: DataFrame
    equal_rows: int


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Hash the given columns into a struct of two 64-bit hashes, ``high`` and ``low``."""
    types = {field.name: field.dataType for field in df.schema}

    def to_hashable_sql(column: str) -> str:
        name, data_type = quoted(column), types[column]
        if isinstance(data_type, AtomicType) and data_type != VariantType():
            # xxhash64 skips nulls, so (x, NULL) and (NULL, x) would collide without the null flag.
            return f"{name} IS NULL, {name}"
        return f"to_json(struct({name}))"

    values = F.expr(f"struct({', '.join(map(to_hashable_sql, columns))})")
    return F.struct(
        *(F.xxhash64(F.lit(half), values).alias(half) for half in ("high", "low"))
    )


def diff_by_checksum(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> TableDiff:
    """Eagerly scan both tables and filter out buckets whose row counts and checksums match.

    Rows are bucketed by key hash and only the checksums are shuffled. Near-identical tables leave
    few rows for ``compare_rows`` and ``compare_columns`` to process; identical tables leave none.
    """
    bucket = F.pmod(fingerprint(old, keys)["high"], F.lit(CHECKSUM_BUCKETS))
    row_hash = fingerprint(old, columns)["low"].cast("decimal(19,0)")
    old, new = (df.withColumn("_part", bucket) for df in (old, new))
    signed_hashes = union_all(
        df.select("_part", row_hash.alias("hash"), F.lit(sign).alias("sign"))
        for df, sign in ((old, 1), (new, -1))
    )
    mismatched_buckets, equal_rows = (
        signed_hashes.groupBy("_part")
        .agg(
            F.expr("sum(sign) != 0 OR sum(sign * hash) != 0").alias("differs"),
            F.expr("count_if(sign = 1)").alias("rows"),
        )
        .selectExpr(
            "collect_list(_part) FILTER (WHERE differs)",
            "zeroifnull(sum(rows) FILTER (WHERE NOT differs))",
        )
        .first()
    )
    if mismatched_buckets and equal_rows:
        needs_comparison = _is_in_buckets("_part", mismatched_buckets)
    else:
        needs_comparison = F.lit(bool(mismatched_buckets))
    return TableDiff(
        *(df.where(needs_comparison).drop("_part") for df in (old, new)), equal_rows
    )


def _is_in_buckets(bucket_col: str, buckets: Iterable[int]) -> Column:
    """Return whether a row is in one of ``buckets``, using a bitmask with one bit per bucket.

    An IN list would add thousands of expressions, which Spark retains in every version of the plan.
    """
    words = [0] * (CHECKSUM_BUCKETS // _BUCKETS_PER_WORD + 1)
    for word_index, bit_index in (
        divmod(bucket, _BUCKETS_PER_WORD) for bucket in buckets
    ):
        words[word_index] |= 1 << bit_index
    mask_sql = f"from_json('{words}', 'array<bigint>')"
    word_sql = f"{mask_sql}[int({bucket_col} DIV {_BUCKETS_PER_WORD})]"
    return F.expr(f"getbit({word_sql}, int({bucket_col} % {_BUCKETS_PER_WORD})) = 1")


def compare_rows(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct row with ``old_rows`` and ``new_rows`` counts and a ``verdict``.

    The comparison is null-safe.
    """
    combined = union_all(
        df.select(*columns, F.lit(is_old).alias("_is_old"))
        for df, is_old in ((old, True), (new, False))
    )
    verdict = case_when(
        [
            (F.col("old_rows") == F.col("new_rows"), "same"),
            (F.col("new_rows") == 0, "old_only"),
            (F.col("old_rows") == 0, "new_only"),
        ],
        otherwise="count_differs",
    )
    is_old = F.col("_is_old")
    return (
        combined.groupBy(*columns)
        .agg(
            F.count_if(is_old).alias("old_rows"), F.count_if(~is_old).alias("new_rows")
        )
        .withColumn("verdict", verdict)
    )


def summarize_comparison(comparison: DataFrame, equal_rows: int = 0) -> DataFrame:
    """Aggregate ``compare_rows`` output and any checksum-matched rows into counts and a match rate.

    Each distinct row contributes the smaller of its two counts as matches. ``matching_share`` is
    the ratio of matches to all rows, counting each matched pair once, and is 1 for two empty tables.
    """
    counts = comparison.withColumn(
        "matching_rows", F.least("old_rows", "new_rows")
    ).agg(
        *(
            (F.zeroifnull(F.sum(name)) + equal_rows).alias(name)
            for name in ("old_rows", "new_rows", "matching_rows")
        )
    )
    union_count = F.col("old_rows") + F.col("new_rows") - F.col("matching_rows")
    match_rate = F.coalesce(F.try_divide("matching_rows", union_count), F.lit(1.0))
    return counts.withColumn("matching_share", match_rate)


def compare_columns(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    grouped: bool = False,
) -> DataFrame:
    """Join the tables on ``keys`` and count the outcomes per column; null keys never match.

    Set ``grouped`` if both tables are already grouped by the keys. They then have no key skew, and
    the join reuses their partitioning to avoid another shuffle. The result is the same either way.
    """
    quoted_cols = [quoted(column) for column in columns]
    values = F.expr(f"struct({', '.join(quoted_cols)})")
    old = old.select(*keys, values.alias("_old"))
    new = new.select(*keys, values.alias("_new"))
    if grouped:
        joined = old.join(new, list(keys), "full")
    else:
        # Use a left join plus an anti join, as Spark cannot split skewed keys in a full outer join.
        old_only = join_summary(old, new.select(*keys).distinct(), keys, "left_anti")
        joined = union_all([join_summary(new, old, keys), old_only])
    outcomes = F.expr(f"array({', '.join(map(_OUTCOME_SQL.format, quoted_cols))})")
    return (
        joined.select(F.posexplode(outcomes).alias("position", "outcome"))
        .groupBy("position", "outcome")
        .agg(F.count("*").alias("row_count"))
        .withColumn("column_name", F.get(F.lit(list(columns)), "position"))
        .select("column_name", "outcome", "row_count")
    )
