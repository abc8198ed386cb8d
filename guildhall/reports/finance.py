"""Service fees, billing and planned rate increases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.aggregates import max_if, latest_record
from guildhall.functions.numbers import MONEY, sum_amounts
from guildhall.functions.times import month_start
from guildhall.models.billing import (
    get_current_invoice_addresses,
    get_internal_entities,
)
from guildhall.models.contracts import (
    get_charged_and_agreed_fees,
    get_contract_terms,
    filter_fee_bookings,
    filter_fee_charges,
    get_active_rate_increase_plans,
)
from guildhall.operators.sequences import OrderedGroups, lag, running_total
from guildhall.sources.reader import Sources
from guildhall.storage.scratch import materialize

DEFAULT_HORIZON_MONTHS = 24


def _get_paying_companies(sources: Sources) -> DataFrame:
    """Map each contract term to its client company's legacy id, dropping unmatched terms."""
    contracts = sources["contracts"].select(
        F.col("id").alias("contract_id"), "opening_uid"
    )
    openings = sources["openings"].select(
        F.col("uid").alias("opening_uid"), "company_uid"
    )
    companies = sources["organizations"].select(
        F.col("uid").alias("company_uid"), F.col("legacy_ref").alias("company_rid")
    )
    contract_companies = contracts.join(openings, "opening_uid").join(
        companies, "company_uid"
    )
    terms = get_contract_terms(sources).join(contract_companies, "contract_id")
    return terms.select("term_id", "company_rid")


def fee_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the monthly service fees by the client's invoice country, excluding internal companies.

    Fees with no matching company or address stay in the totals, under a null country.
    """
    sources = Sources(spark, source_dir)
    agg_exprs = [
        F.sum("fee_rows").alias("fee_rows"),
        sum_amounts("fee_total").alias("fee_total"),
    ]
    fees_by_term = (
        filter_fee_bookings(sources["ledger"])
        .groupBy("term_id", month_start("created_ts").alias("fee_month"))
        .agg(F.count("*").alias("fee_rows"), F.sum("amount").alias("fee_total"))
    )
    fees_by_company = (
        fees_by_term.join(_get_paying_companies(sources), "term_id", "left")
        .groupBy("company_rid", "fee_month")
        .agg(*agg_exprs)
    )
    internal_companies = get_internal_entities(sources).select("company_rid").distinct()
    countries = (
        get_current_invoice_addresses(sources)
        .where(F.isnull("developer_rid"))
        .select("company_rid", F.col("country").alias("invoice_country"))
    )
    return (
        fees_by_company.join(internal_companies, "company_rid", "left_anti")
        .join(countries, "company_rid", "left")
        .groupBy("fee_month", "invoice_country")
        .agg(*agg_exprs)
    )


def service_fee_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the contracts whose last charged fee matches neither an override nor the default.

    Staging uses the charged fee, so a billing error would otherwise go undetected.
    """
    return (
        get_charged_and_agreed_fees(Sources(spark, source_dir))
        .dropna(subset="charged_fee")
        .groupBy("contract_id", "charged_fee")
        .agg(
            F.min("agreed_fee").alias("lowest_agreed_fee"),
            F.max("agreed_fee").alias("highest_agreed_fee"),
            F.bool_and(F.col("agreed_fee") != F.col("charged_fee")).alias("deviates"),
        )
        .where("deviates")
        .drop("deviates")
    )


def quality_label_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the upstream quality labels with the actual billings of the scored openings."""
    sources = Sources(spark, source_dir)
    opening_key = F.col("opening_uid").alias("uid")
    billed_amount = F.sum("amount").alias("amount")
    billing_by_contract = (
        sources["ledger"]
        .where(F.col("trx_type") == "APInvoice")
        .groupBy("term_id")
        .agg(billed_amount)
        .join(get_contract_terms(sources), "term_id")
        .groupBy(F.col("contract_id").alias("id"))
        .agg(billed_amount)
    )
    billing_by_hired_opening = (
        sources["contracts"]
        .join(billing_by_contract, "id", "left")
        .groupBy(opening_key)
        .agg(sum_amounts("amount").alias("billing"))
    )
    latest_label = latest_record("pred_label")["pred_label"].alias("quality_label")
    return (
        sources["openings"]
        .join(
            sources["match_score"].groupBy(opening_key).agg(latest_label), "uid", "left"
        )
        .join(billing_by_hired_opening, "uid", "left")
        .groupBy("quality_label")
        .agg(
            F.count("*").alias("opening_count"),
            F.count("billing").alias("hired_count"),
            sum_amounts("billing").alias("billed_total"),
            F.max(F.zeroifnull("billing")).cast(MONEY).alias("largest_billing"),
        )
    )


def contract_fee_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group each contract's consecutive charges into periods with the same fee percentage."""
    sources = Sources(spark, source_dir)
    charges = (
        filter_fee_charges(sources["ledger"])
        .join(get_contract_terms(sources), "term_id")
        .dropna(subset=["contract_id", "created_ts"])
        .select("contract_id", "created_ts", "id", "service_fee_pct", "amount")
    )
    is_period_start = ~F.col("service_fee_pct").eqNullSafe(F.col("earlier_fee"))
    charges_with_period = (
        OrderedGroups.of(
            materialize(charges, "charges"), ["contract_id"], ["created_ts", "id"]
        )
        .calculate(earlier_fee=lag("service_fee_pct"))
        .calculate(period_number=running_total(is_period_start.cast("int")))
        .rows()
        .withColumn("period_number", F.col("period_number").cast("int"))
    )
    return charges_with_period.groupBy(
        "contract_id", "period_number", "service_fee_pct"
    ).agg(
        max_if("earlier_fee", is_period_start).alias("previous_fee_pct"),
        F.min("created_ts").alias("first_charge_ts"),
        F.max("created_ts").alias("last_charge_ts"),
        F.count("*").alias("charge_count"),
        sum_amounts("amount").alias("fee_total"),
    )


def rate_increase_schedule(
    spark: SparkSession, source_dir: str, horizon_months: int = DEFAULT_HORIZON_MONTHS
) -> DataFrame:
    """Expand each scheduled rate increase into its due dates and compounded factor."""
    cadence = F.col("cadence_months")
    step = F.col("step_number")
    last_step = F.floor(horizon_months / cadence).cast("int")
    return (
        get_active_rate_increase_plans(Sources(spark, source_dir))
        .where(cadence <= horizon_months)
        .dropna(subset=["rate", "created_ts"])
        .withColumn("step_number", F.explode(F.sequence(F.lit(1), last_step)))
        .select(
            F.col("id").alias("plan_id"),
            step,
            F.add_months(F.col("created_ts").cast("date"), step * cadence).alias(
                "due_date"
            ),
            F.pow(1 + F.col("rate") / 100, step).alias("rate_factor"),
        )
    )
