"""Audits of the models' error-prone joins on address hash, username and amount range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.codes import address_hash, case_when
from guildhall.models.client_quality import (
    CLIENT_JOIN_KEY,
    get_clients_by_source,
    get_quality_segments,
    enrich_scores,
)
from guildhall.models.directory import get_login_accounts
from guildhall.operators.frames import union_tagged
from guildhall.operators.joins import band_join, with_existence_flag, join_summary
from guildhall.sources.reader import Sources

# Sources that contain addresses, keyed by their label in the report.
ADDRESS_ORIGINS = {
    "person": "persons",
    "organization": "organizations",
    "invoice": "invoice_address",
}


def address_match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure address lookup coverage per country for people, organizations and invoices."""
    sources = Sources(spark, source_dir)
    addresses = {origin: sources[name] for origin, name in ADDRESS_ORIGINS.items()}
    hash_counts = (
        union_tagged(addresses, "origin")
        .groupBy("origin", "country", address_hash().alias("lookup_code"))
        .agg(F.count("*").alias("addresses"))
    )
    is_mapped = F.col("is_mapped")
    return (
        with_existence_flag(hash_counts, sources["geo_map"], "lookup_code", "is_mapped")
        .groupBy("origin", "country")
        .agg(
            F.sum("addresses").alias("address_count"),
            F.sum(F.when(is_mapped, F.col("addresses")).otherwise(0)).alias(
                "matched_count"
            ),
            F.count_if(~is_mapped).alias("unmatched_hashes"),
        )
    )


def username_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find people whose login account is missing, ambiguous, or matched by only one directory.

    The person directory lowercases both join keys, while the organization directory lowercases
    only the account username. The latter therefore matches the same accounts if the person's
    ``legacy_id`` is already lowercase, and none otherwise.
    """
    sources = Sources(spark, source_dir)
    accounts = (
        get_login_accounts(sources)
        .groupBy("username")
        .agg(F.count("*").alias("accounts"))
    )
    people = sources["persons"].withColumn("username", F.lower("legacy_id"))
    matches = F.zeroifnull("accounts")
    org_directory_matches = F.when(
        F.col("legacy_id") == F.col("username"), matches
    ).otherwise(0)
    finding = case_when(
        [(matches == 0, "no_user"), (matches > 1, "ambiguous")], "case_only"
    )
    return (
        join_summary(people.dropna(subset="legacy_id"), accounts, ["username"])
        .where(org_directory_matches != 1)
        .select(
            F.col("uid").alias("person_id"),
            "legacy_id",
            org_directory_matches.alias("one_sided_matches"),
            matches.alias("folded_matches"),
            finding.alias("finding"),
        )
    )


def quality_band_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find scores matching zero or multiple segments, which the mart drops or duplicates."""
    sources = Sources(spark, source_dir)
    scores = sources["value_score"]
    segments = get_quality_segments(sources)
    return (
        band_join(scores, segments, "dollar_amount", "min_value", "max_value", "left")
        .groupBy(F.col("id").alias("score_id"), "opening_uid", "dollar_amount")
        .agg(
            F.count("min_value").alias("segment_count"),
            F.min("quality_value").alias("lowest_segment"),
            F.max("quality_value").alias("highest_segment"),
        )
        .where(F.col("segment_count") != 1)
    )


def unranked_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the scores dropped by the mart's joins, with the reason, to reconcile score counts."""
    sources = Sources(spark, source_dir)
    clients = get_clients_by_source(sources).select(
        *CLIENT_JOIN_KEY, F.lit(True).alias("has_client")
    )
    lookups = ("opening", "client", "segment")
    reason = case_when(
        (F.isnull(f"has_{name}"), f"no_{name}") for name in lookups
    ).alias("reason")
    return (
        join_summary(
            enrich_scores(sources, "left"), clients.distinct(), CLIENT_JOIN_KEY
        )
        .select(F.col("id").alias("score_id"), "src_table_name", "opening_uid", reason)
        .dropna(subset="reason")
        .distinct()
    )
