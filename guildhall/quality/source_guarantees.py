"""Validation of the raw table constraints that the jobs assume.

Other checks find rows that the models handle explicitly. A failure here is more severe and may mean
incorrect results: joins assume ids are unique, and loads assume any duplicates are exact copies.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.operators.comparison import fingerprint
from guildhall.operators.frames import stack, union_all
from guildhall.quality.checks import report_summary
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# Columns that must never be null.
NOT_NULL_COLUMNS = {
    "persons": ("uid",),
    "organizations": ("uid",),
    "person_orgs": ("prs_uid", "org_uid"),
    "openings": ("uid",),
    "opening_details": ("id", "src"),
    "offers": ("instance_id",),
    "offer_events": ("offer_instance_id", "loaded_at"),
    "contracts": ("id",),
    "contract_details": ("id", "src"),
    "account_records": ("id", "src"),
    "account_events": ("id", "src", "loaded_at"),
    "lookups": ("src",),
}
# Primary key column of each table.
ROW_ID_COLUMNS = {
    "persons": "uid",
    "organizations": "uid",
    "openings": "uid",
    "opening_details": "id",
    "offers": "instance_id",
    "contracts": "id",
    "contract_details": "id",
    "account_records": "id",
    "account_events": "id",
}
# Tables with at-least-once delivery, which may contain exact duplicates.
AT_LEAST_ONCE_TABLES = {"account_events"}


def find_duplicate_ids(sources: Sources, table: str) -> DataFrame:
    """Return duplicate ids with their ``occurrences`` and an ``is_ambiguous`` flag."""
    df = sources[table]
    id_column = ROW_ID_COLUMNS[table]
    is_ambiguous = F.lit(True)
    if table in AT_LEAST_ONCE_TABLES:
        row_hash = fingerprint(df, df.columns)["low"]
        is_ambiguous = F.min(row_hash) != F.max(row_hash)
    return (
        df.dropna(subset=id_column)
        .groupBy(id_column)
        .agg(F.count("*").alias("occurrences"), is_ambiguous.alias("is_ambiguous"))
        .where("occurrences > 1")
    )


def _count_violations(df: DataFrame, count_exprs: dict[str, Column]) -> DataFrame:
    """Evaluate each rule's violation count aggregate and return one row per rule."""
    by_rule = {rule: {"violations": count} for rule, count in count_exprs.items()}
    return df.select(stack("rule_name", by_rule))


def check_source_guarantees(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    known_repeats: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Check the not-null and uniqueness constraints that every job relies on.

    ``violations`` counts rows with a null value or ambiguous duplicate ids, depending on the rule.
    ``known_repeats`` maps table names to precomputed ``find_duplicate_ids`` results.
    """
    sources = Sources(spark, source_dir)
    target = target or Target.scratch(spark)
    results = []
    for table, columns in NOT_NULL_COLUMNS.items():
        null_counts = {f"{table}.{c}:filled": F.count_if(F.isnull(c)) for c in columns}
        results.append(_count_violations(sources[table], null_counts))
    for table, id_column in ROW_ID_COLUMNS.items():
        duplicate_ids = (known_repeats or {}).get(table) or find_duplicate_ids(
            sources, table
        )
        ambiguous_ids = duplicate_ids.where("is_ambiguous")
        results.append(
            _count_violations(
                ambiguous_ids, {f"{table}.{id_column}:one_row": F.count("*")}
            )
        )
    summary = union_all(results).withColumn("passed", F.col("violations") == 0)
    return report_summary(
        target, "check_source_guarantees", summary, "rule_name", "violations"
    )
