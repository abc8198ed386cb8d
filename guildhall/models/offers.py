"""The offer fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.aggregates import max_if
from guildhall.functions.codes import map_codes, is_true, case_when
from guildhall.functions.json_text import json_amount, json_has, with_parsed_json
from guildhall.models.contracts import get_contract_terms
from guildhall.models.model import Model
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# The state in which an offer is visible to the vendor, and the states that count as a response.
VISIBLE_STATE = "ACTIVE"
RESPONSE_STATES = [
    "ACCEPTED",
    "DECLINED",
    "WITHDRAWN",
    "EXPIRED",
    "CANCELED",
    "CHANGED",
]
# Delivery models that are reported as separate job subtypes.
JOB_SUBTYPES = {"CATALOG_PROJECT": "CatalogProject", "TALENT_SCOUT": "TalentScout"}
# JSON paths to the amounts in the offer terms.
HOURLY_RATE_PATH = "$.hourlyTerms.rate.amount"
BUDGET_PATH = "$.milestoneTerms.budget.amount"
STIPEND_PATH = "$.stipendTerms.amount.amount"


def aggregate_offer_responses(
    events: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Return the latest response time and visibility flag per offer with a visible or response event."""
    state = F.col("state")
    return (
        events.where(state.isin(VISIBLE_STATE, *RESPONSE_STATES))
        .groupBy(F.col("offer_instance_id").alias("offer_id"))
        .agg(
            max_if("ts", state != VISIBLE_STATE).alias("offer_response_ts"),
            F.bool_or(state == VISIBLE_STATE).alias("is_visible_offer"),
            *extra_aggregates,
        )
    )


def with_parsed_terms(offers: DataFrame) -> DataFrame:
    """Parse the JSON terms into job type and amount columns, and drop the raw JSON."""
    job_type = case_when(
        [
            (json_has("terms", "$.milestoneTerms"), "Fixed"),
            (
                json_has("terms", "$.hourlyTerms")
                | json_has("terms", "$.stipendTerms"),
                "Hourly",
            ),
        ]
    )
    parsed_cols = {
        "job_type_name": job_type,
        "hourly_rate": json_amount("terms", HOURLY_RATE_PATH),
        "bid_amount": json_amount("terms", BUDGET_PATH),
        "weekly_payment_amount": F.coalesce(
            json_amount("terms", STIPEND_PATH), F.lit(0)
        ),
    }
    with_terms = with_parsed_json(offers, "offer_terms", "terms")
    return with_terms.withColumns(parsed_cols).drop("offer_terms", "terms")


def _label_columns() -> list[Column]:
    def get_source_id(source_type: str) -> Column:
        return F.when(F.col("source_type") == source_type, F.col("source_id"))

    default_subtype = F.when(F.col("traits").contains("PAYROLL"), "Payroll").otherwise(
        "N/A"
    )
    return [
        map_codes("delivery_model", JOB_SUBTYPES, otherwise=default_subtype).alias(
            "offer_job_subtype"
        ),
        F.col("delivery_model").ilike("manage_and_pay").alias("is_manage_and_pay"),
        get_source_id("JOB_APPLICATION").alias("bid_id"),
        get_source_id("CONTRACT_PROPOSAL").alias("contract_proposal_uid"),
        F.col("created_ts").cast("date").alias("offer_date"),
        F.col("contract_start").cast("date").alias("proposed_start_date"),
    ]


def _join_terms_and_openings(sources: Sources) -> DataFrame:
    """Look up each offer's contract term and opening, using only the offer's ID columns."""
    terms = get_contract_terms(sources).withColumn("known_term_id", F.col("term_id"))
    # Use raw openings because offers can reference ghost posts, which staging filters out.
    openings = sources["openings"].select(
        F.col("uid").alias("job_posting_uid"),
        F.col("created_by_uid").alias("post_created_by_uid"),
        "organization_uid",
        "company_uid",
        F.col("direct_hire").alias("is_direct_hire"),
    )
    return (
        sources["offers"]
        .select(F.col("instance_id").alias("offer_id"), "term_id", "job_posting_uid")
        .join(terms, "term_id", "left")
        .join(openings, "job_posting_uid", "left")
        .drop("term_id", "job_posting_uid")
    )


def build_offer_fact(sources: Sources) -> DataFrame:
    """Build one row per offer and matching reason, with all offer columns except the raw terms."""
    # The wide rows are shuffled only once, on offer_id, after the raw JSON terms are dropped.
    offers = with_parsed_terms(sources["offers"]).withColumnRenamed(
        "instance_id", "offer_id"
    )
    reasons = sources["reason"].select(
        F.col("id").alias("termination_reason_id"),
        F.col("title").alias("offer_reason_name"),
    )
    return (
        offers.join(
            aggregate_offer_responses(sources["offer_events"]), "offer_id", "left"
        )
        .join(_join_terms_and_openings(sources), "offer_id", "left")
        .join(reasons, "termination_reason_id", "left")
        .select(
            *offers.columns,
            *_label_columns(),
            "known_term_id",
            "contract_id",
            "post_created_by_uid",
            "organization_uid",
            "company_uid",
            is_true("is_direct_hire").alias("is_direct_hire"),
            F.lower("state").alias("offer_status_name"),
            "offer_reason_name",
            "offer_response_ts",
            F.col("offer_response_ts").cast("date").alias("offer_response_date"),
            is_true("is_visible_offer").alias("is_visible_offer"),
        )
    )


OFFER_FACT = Model(
    "offer_fact",
    build_offer_fact,
    returned=(
        "offer_id",
        "contract_id",
        "company_uid",
        "is_direct_hire",
        "offer_status_name",
        "offer_reason_name",
        "offer_response_ts",
        "is_visible_offer",
        "job_type_name",
        "hourly_rate",
        "bid_amount",
        "weekly_payment_amount",
    ),
    materialized="table",
)


def offer_fact(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Overwrite the offer fact table and return each offer's outcome and amounts."""
    return OFFER_FACT.run(spark, source_dir, target)


def offer_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive the job subtype, source IDs and reporting dates for each offer."""
    offers = Sources(spark, source_dir)["offers"]
    return offers.select(F.col("instance_id").alias("offer_id"), *_label_columns())
