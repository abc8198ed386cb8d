"""Hiring reports: the opening-to-contract funnel, clients, featured posts and response times.

Every source is aggregated to one row per opening or client before it is joined. This avoids join
fan-out and lets skewed opening or client keys be partially aggregated before the shuffle.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.aggregates import latest_record
from guildhall.functions.codes import is_true
from guildhall.functions.times import month_start, seconds_between
from guildhall.models.client_quality import get_client_companies
from guildhall.models.contracts import get_hires
from guildhall.models.offers import aggregate_offer_responses
from guildhall.models.opening_attributes import get_ad_activations, with_ai_flag
from guildhall.models.openings import is_published
from guildhall.operators.frames import union_tagged
from guildhall.operators.joins import with_existence_flag
from guildhall.operators.quantiles import compute_exact_quantiles
from guildhall.sources.reader import Sources

DELAY_QUANTILES = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}


def _select_opening_ids(df: DataFrame, column: str = "opening_uid") -> DataFrame:
    return df.select(F.col(column).alias("uid"))


def hiring_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the openings that led to proposals, offers and contracts, per month and job type."""
    sources = Sources(spark, source_dir)
    acceptances = (
        sources["offer_events"]
        .where(F.col("state") == "ACCEPTED")
        .select(F.col("offer_instance_id").alias("instance_id"))
    )
    accepted_offers = sources["offers"].join(
        acceptances.distinct(), "instance_id", "left_semi"
    )
    stages = {
        "with_proposal": _select_opening_ids(sources["proposal"]),
        "with_offer": _select_opening_ids(sources["offers"], "job_posting_uid"),
        "with_acceptance": _select_opening_ids(accepted_offers, "job_posting_uid"),
        "with_contract": _select_opening_ids(get_hires(sources)),
    }
    stage_flags = (
        union_tagged(stages, "stage")
        .groupBy("uid")
        .agg(*(F.bool_or(F.col("stage") == stage).alias(stage) for stage in stages))
    )
    return (
        sources["openings"]
        .where(is_published())
        .join(stage_flags, "uid", "left")
        .groupBy(month_start("created_ts").alias("post_month"), "job_type")
        .agg(
            F.count("*").alias("opening_count"),
            *(F.count_if(s).alias(s) for s in stages),
        )
    )


def client_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each client's opening, offer and contract counts and latest quality label."""
    sources = Sources(spark, source_dir)
    opening_key = F.col("opening_uid").alias("uid")
    contract_counts = (
        sources["contracts"].groupBy(opening_key).agg(F.count("*").alias("contracts"))
    )
    labelled_scores = sources["match_score"].dropna(subset="pred_label")
    latest_scores = labelled_scores.groupBy(opening_key).agg(
        latest_record("pred_label").alias("score")
    )
    opening_stats = (
        sources["openings"]
        .join(contract_counts, "uid", "left")
        .join(latest_scores, "uid", "left")
        .groupBy("company_uid")
        .agg(
            F.count("*").alias("opening_count"),
            F.min("created_ts").alias("first_post_ts"),
            F.max("created_ts").alias("last_post_ts"),
            F.sum("contracts").alias("contract_count"),
            F.max("score")["pred_label"].alias("latest_quality_label"),
        )
    )
    offer_stats = (
        sources["offers"]
        .groupBy(F.col("client_org_id").alias("company_uid"))
        .agg(
            F.count("*").alias("offer_count"),
            F.count_distinct("vendor_person_id").alias("vendor_count"),
        )
    )
    downstream_count_cols = ["offer_count", "vendor_count", "contract_count"]
    return (
        get_client_companies(sources)
        .join(opening_stats, "company_uid", "left")
        .join(offer_stats, "company_uid", "left")
        .fillna(0, ["opening_count", *downstream_count_cols])
        .select(
            "company_uid",
            "opening_count",
            "first_post_ts",
            "last_post_ts",
            *downstream_count_cols,
            "latest_quality_label",
        )
    )


def featured_post_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare applications and hires of featured and AI-generated openings with other openings."""
    sources = Sources(spark, source_dir)
    application_counts = (
        sources["proposal"]
        .groupBy(F.col("opening_uid").alias("uid"))
        .agg(F.count_distinct("job_application_uid").alias("applications"))
    )
    openings = with_ai_flag(sources["openings"], sources)
    openings = with_existence_flag(
        openings, _select_opening_ids(get_ad_activations(sources)), "uid", "had_ad"
    )
    openings = with_existence_flag(
        openings, _select_opening_ids(get_hires(sources)), "uid", "is_hired"
    )
    is_featured = is_true("is_premium") & F.col("had_ad")
    return (
        openings.join(application_counts, "uid", "left")
        .groupBy("group_uid", is_featured.alias("is_featured"), "is_ai_generated_post")
        .agg(
            F.count("*").alias("opening_count"),
            F.sum(F.zeroifnull("applications")).alias("application_count"),
            F.count_if("is_hired").alias("hired_count"),
        )
        .withColumn("hire_rate", F.col("hired_count") / F.col("opening_count"))
    )


def offer_response_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the exact median and 90th percentile response time, per month and delivery model."""
    sources = Sources(spark, source_dir)
    responses = aggregate_offer_responses(sources["offer_events"])
    delay = seconds_between(F.col("created_ts"), F.col("offer_response_ts"))
    delays = (
        sources["offers"]
        .dropna(subset="created_ts")
        .join(responses, F.col("instance_id") == F.col("offer_id"), "left")
        .withColumns(
            {
                "offer_month": month_start("created_ts"),
                "delay": F.when(delay >= 0, delay),
            }
        )
    )
    report = compute_exact_quantiles(
        delays, ["offer_month", "delivery_model"], "delay", DELAY_QUANTILES
    )
    return report.withColumnsRenamed(
        {"row_count": "offer_count", "value_count": "responded_count"}
    )
