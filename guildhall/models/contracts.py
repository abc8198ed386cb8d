"""Staging models for contract service fees and planned rate increases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.aggregates import latest_record
from guildhall.functions.codes import case_when
from guildhall.functions.numbers import parse_id
from guildhall.models.model import Model
from guildhall.operators.joins import salted_left_join
from guildhall.sources.reader import Sources
from guildhall.sources.schemas import PERCENT
from guildhall.storage.target import Target

# Job categories whose default service fee was raised.
RAISED_FEE_CATEGORIES = [
    "700000000000000101",
    "700000000000000102",
    "700000000000000107",
]
# Default service fees in percent, for contracts with neither a charge nor an override.
RAISED_FEE = 15
DIRECT_CONTRACT_FEE = 5
REMOTE_FEE = 0
STANDARD_FEE = 10


def get_contract_terms(sources: Sources) -> DataFrame:
    """Return the mapping from ``term_id`` to ``contract_id``."""
    return sources["term"].select(F.col("id").alias("term_id"), "contract_id")


def get_hires(sources: Sources) -> DataFrame:
    """Return the contracts that count as hires: all except micropayment-only contracts."""
    return sources["contracts"].where(
        ~F.col("delivery_model").eqNullSafe("MICRO_PAYMENTS")
    )


def filter_fee_bookings(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to service fee bookings."""
    return ledger.where(
        (F.col("trx_type") == "APAdjustment")
        & (F.col("accounting_subtype") == "Service Fee")
    )


def filter_fee_charges(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to service fee bookings with a non-null percentage."""
    return filter_fee_bookings(ledger).where(F.col("service_fee_pct").isNotNull())


def _get_last_charged_fees(sources: Sources) -> DataFrame:
    return (
        filter_fee_charges(sources["ledger"])
        .groupBy("term_id")
        .agg(latest_record("service_fee_pct").alias("charge"))
        .join(get_contract_terms(sources), "term_id")
        .groupBy("contract_id")
        .agg(F.max("charge")["service_fee_pct"].alias("charged_fee"))
    )


def _default_fee() -> Column:
    # The underscores are intentional LIKE wildcards: the codes also occur with hyphens.
    rules = [
        (F.col("group_uid").isin(RAISED_FEE_CATEGORIES), RAISED_FEE),
        (F.col("delivery_model").ilike("DIRECT_CONTRACT%"), DIRECT_CONTRACT_FEE),
        (F.col("delivery_model").ilike("PLATFORM_REMOTE"), REMOTE_FEE),
    ]
    return case_when(rules, otherwise=STANDARD_FEE).cast(PERCENT)


def get_charged_and_agreed_fees(sources: Sources) -> DataFrame:
    """Return each contract's latest ``charged_fee`` with each agreed fee (override or default)."""
    categories = sources["openings"].select(
        F.col("uid").alias("opening_uid"), "group_uid"
    )
    contracts = (
        sources["contracts"]
        .join(categories, "opening_uid")
        .select(F.col("id").alias("contract_id"), _default_fee().alias("default_fee"))
        .join(_get_last_charged_fees(sources), "contract_id", "left")
    )
    agreed_fee = F.coalesce("rate_percent", "default_fee")
    return (
        salted_left_join(contracts, sources["fee_override"], "contract_id", "id")
        .join(
            sources["rate_card"],
            F.col("talent_fee_reason") == F.col("lookup_code"),
            "left",
        )
        .select("contract_id", "charged_fee", agreed_fee.alias("agreed_fee"))
    )


def build_contract_service_fees(sources: Sources) -> DataFrame:
    """Build one row per contract, fee override and rate card, for contracts with an opening."""
    fee = F.coalesce("charged_fee", "agreed_fee").alias("service_fee_percent")
    return get_charged_and_agreed_fees(sources).select("contract_id", fee)


def get_active_rate_increase_plans(sources: Sources) -> DataFrame:
    """Return recurring, non-deleted rate increase plans. An invalid ``domain_id`` becomes null."""
    return (
        sources["rate_plan"]
        .where((F.col("cadence_months") > 0) & ~F.col("deleted"))
        .withColumn("domain_id", parse_id(F.col("domain_id")))
    )


def build_rate_increase_plans(sources: Sources) -> DataFrame:
    """Build one row per active plan with a numeric offer or contract id."""
    plans = get_active_rate_increase_plans(sources).where(
        F.col("domain_id").isNotNull()
    )
    return plans.select("plan_domain", "domain_id", "cadence_months", "rate")


CONTRACT_SERVICE_FEES = Model("contract_service_fees", build_contract_service_fees)
RATE_INCREASE_PLANS = Model("rate_increase_plans", build_rate_increase_plans)


def contract_service_fees(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Resolve each contract's service fee from its latest charge, override or default, in order."""
    return CONTRACT_SERVICE_FEES.run(spark, source_dir, target)


def rate_increase_plans(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Stage the active rate increase plans that have a valid numeric id."""
    return RATE_INCREASE_PLANS.run(spark, source_dir, target)
