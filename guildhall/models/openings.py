"""Staging models for job openings and submitted proposals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.codes import map_codes, is_true, case_when
from guildhall.models.contracts import get_hires
from guildhall.models.model import Model
from guildhall.models.opening_attributes import (
    code_columns,
    with_ads,
    with_ai_flag,
    with_first_place,
    with_coordinates,
)
from guildhall.operators.joins import salted_left_join
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# Statuses of published openings, mapped to their reporting names.
PUBLISHED_STATUSES = {
    "CANCELLED": "Cancelled",
    "FILLED": "Filled",
    "REQUESTED": "Requested",
}
# Reporting codes for an opening's required English proficiency.
ENGLISH_LEVELS = {"BASIC": 1, "CONVERSATIONAL": 2, "FLUENT": 3, "NATIVE": 4}
# site_source values for flows that automatically create placeholder openings.
MICRO_PAYMENT_SITE = "micro_payments"
DIRECT_HIRE_SITES = ["direct_hire", "fls-direct-contract"]

_POSITION_NAMES = {
    "latitude": "job_location_latitude",
    "longitude": "job_location_longitude",
    "metro_code": "job_postal_metro_code",
}
_REQUIREMENT_KEY = (
    "uid",
    "derived_english_proficiency",
    "pref_onsite_type",
    *_POSITION_NAMES.values(),
)
_PROPOSAL_KEY = ("draft_proposal_uid", "job_application_uid")


def is_published() -> Column:
    """Return whether an opening has progressed past draft and review."""
    return F.col("status").isin(*PUBLISHED_STATUSES)


def _classify_openings(openings: DataFrame, sources: Sources) -> DataFrame:
    """Return published openings with their contract status and, if applicable, a ``ghost_reason``.

    Auto-created openings are classified as ghost posts unless the data explicitly shows otherwise.
    """
    hires = (
        get_hires(sources)
        .groupBy(F.col("opening_uid").alias("uid"))
        .agg(F.max("status").alias("assignment_status"), F.lit(True).alias("is_hired"))
    )
    site = F.col("site_source")
    is_on_network = F.col("off_the_network").eqNullSafe(False)
    is_visible_or_hired = F.col("is_hidden").eqNullSafe(False) | is_true("is_hired")
    reason = case_when(
        [
            ((site == MICRO_PAYMENT_SITE) & ~is_on_network, "off_network_payment"),
            (
                site.isin(DIRECT_HIRE_SITES) & ~is_visible_or_hired,
                "hidden_without_hire",
            ),
        ]
    )
    published = openings.where(is_published()).join(hires, "uid", "left")
    return published.withColumn("ghost_reason", reason).drop("is_hired")


def _get_distinct_requirements(
    qualifications: DataFrame, sources: Sources
) -> DataFrame:
    """Deduplicate qualifications to one row per opening and distinct set of requirements."""
    return (
        with_coordinates(with_first_place(qualifications), sources)
        .groupBy(
            "uid",
            map_codes("english_proficiency", ENGLISH_LEVELS).alias(
                "derived_english_proficiency"
            ),
            F.col("onsite_type").alias("pref_onsite_type"),
            *(F.col(column).alias(name) for column, name in _POSITION_NAMES.items()),
        )
        .agg(F.min("qualification_id").alias("qualification_id"))
    )


def build_openings_staging(sources: Sources) -> DataFrame:
    """Build one row per non-ghost opening and distinct requirement set, with derived attributes."""
    classified = _classify_openings(
        sources.with_undeclared_columns("openings"), sources
    )
    valid_openings = classified.where(F.col("ghost_reason").isNull()).drop(
        "ghost_reason"
    )
    enriched = with_ads(with_ai_flag(valid_openings, sources), sources)
    qualifications = sources["qualification"].withColumnsRenamed(
        {"opening_uid": "uid", "id": "qualification_id"}
    )
    requirements = _get_distinct_requirements(qualifications, sources)
    return (
        salted_left_join(
            enriched, requirements, "uid", "qualification_id", sized_by=qualifications
        )
        .drop("qualification_id")
        .fillna({"derived_english_proficiency": 0})
        .select(
            "*",
            *code_columns(),
            map_codes("status", PUBLISHED_STATUSES).alias("derived_status"),
            is_true("direct_hire").alias("is_direct_hire"),
        )
    )


def build_submitted_proposals(sources: Sources) -> DataFrame:
    """Return distinct draft proposal and job application pairs, treating nulls as equal."""
    return sources["proposal"].select(*_PROPOSAL_KEY).distinct()


OPENINGS_STAGING = Model(
    "openings_staging",
    build_openings_staging,
    key=_REQUIREMENT_KEY,
    returned=(
        *_REQUIREMENT_KEY,
        "derived_status",
        "assignment_status",
        "is_ai_generated_post",
        "is_direct_hire",
    ),
)
SUBMITTED_PROPOSALS = Model(
    "submitted_proposals", build_submitted_proposals, key=_PROPOSAL_KEY
)


def openings_staging(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Stage non-ghost openings and return their status and flags per distinct requirement set."""
    return OPENINGS_STAGING.run(spark, source_dir, target)


def submitted_proposals(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish a deduplicated mapping from draft proposals to submitted job applications."""
    return SUBMITTED_PROPOSALS.run(spark, source_dir, target)


def ghost_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return published openings excluded from staging, with reasons, to reconcile post counts."""
    sources = Sources(spark, source_dir)
    return (
        _classify_openings(sources["openings"], sources)
        .where(F.col("ghost_reason").isNotNull())
        .select("uid", "company_uid", "site_source", "created_ts", "ghost_reason")
    )
