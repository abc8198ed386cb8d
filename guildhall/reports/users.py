"""User reports: trust profiles, retention, new-country logins and memberships."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guildhall.functions.numbers import sum_amounts
from guildhall.functions.times import month_start
from guildhall.models.directory import get_login_accounts
from guildhall.models.logins import get_device_login_events, get_successful_logins
from guildhall.models.memberships import (
    is_unexpired,
    highest_fee_order,
    get_plan_subscriptions,
)
from guildhall.models.verifications import build_email_verified_times, is_passed
from guildhall.operators.ranking import get_first_per_key
from guildhall.operators.sequences import OrderedGroups, lag
from guildhall.sources.reader import Sources

FIRST_REPORT_DAY = date(2023, 1, 1)


def _get_raw_logins(sources: Sources) -> DataFrame:
    """Return the id, username, timestamp and country of device logins, without deduplicating."""
    return get_device_login_events(sources["device"]).select(
        "id", "username", "ts", "loc_countrycode"
    )


def user_trust_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine email verification, identity checks and device logins into one row per username."""
    sources = Sources(spark, source_dir)
    account_counts = (
        get_login_accounts(sources)
        .groupBy("username")
        .agg(F.count("*").alias("account_count"))
    )
    login_stats = (
        _get_raw_logins(sources)
        .distinct()
        .groupBy("username")
        .agg(
            F.count("*").alias("device_login_count"),
            F.count_distinct("loc_countrycode").alias("login_countries"),
            F.max("ts").alias("last_device_login_ts"),
        )
    )
    passed_checks = (
        sources["verification"]
        .where(is_passed())
        .groupBy(F.lower("username").alias("username"))
        .agg(F.count_distinct("verification_type").alias("passed_check_types"))
    )
    return (
        account_counts.dropna(subset="username")
        .join(build_email_verified_times(sources), "username", "left")
        .join(login_stats, "username", "left")
        .join(passed_checks, "username", "left")
        .fillna(0, ["device_login_count", "login_countries", "passed_check_types"])
    )


def login_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly login retention, with users grouped into cohorts by first-login month."""
    # Both windows are bounded by the month count: one row per user-month, then per cohort-month.
    active_months = (
        get_successful_logins(Sources(spark, source_dir))
        .dropna(subset=["user_id", "ts"])
        .select("user_id", month_start("ts").alias("month"))
        .distinct()
    )
    months_later = F.months_between("month", "cohort_month").cast("int")
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def new_country_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """List device logins from a country that the user has never logged in from before."""
    order_by = [F.col("ts"), F.col("id")]
    logins = _get_raw_logins(Sources(spark, source_dir)).dropna()
    country_changes = (
        OrderedGroups.of(logins.distinct(), ["username"], order_by, sized_by=logins)
        .calculate(previous_countrycode=lag("loc_countrycode"), previous_ts=lag("ts"))
        .where(~F.col("loc_countrycode").eqNullSafe(F.col("previous_countrycode")))
        .rows()
    )
    first_logins = get_first_per_key(
        country_changes, ["username", "loc_countrycode"], order_by
    )
    # Each user now has one row per country, so a regular window has no risk of skew.
    country_rank = F.row_number().over(
        Window.partitionBy("username").orderBy(*order_by)
    )
    ranked_logins = first_logins.withColumn(
        "countries_before", country_rank.cast("bigint") - 1
    )
    return ranked_logins.where(F.col("countries_before") > 0)


def monthly_membership_counts(
    spark: SparkSession,
    source_dir: str,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = date(2025, 1, 1),
) -> DataFrame:
    """Count members per plan category in monthly snapshots, using their most expensive plan."""
    snapshot_dates = F.sequence(
        F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 MONTH")
    )
    as_of = F.col("as_of")
    active_subscriptions = (
        get_plan_subscriptions(Sources(spark, source_dir))
        .dropna(subset="user_id")
        .withColumn("as_of", F.explode(snapshot_dates))
        .where((F.col("effective_date").cast("date") <= as_of) & is_unexpired(as_of))
    )
    order_by = [highest_fee_order(), F.asc_nulls_last("membership_category")]
    return (
        get_first_per_key(active_subscriptions, ["user_id", "as_of"], order_by)
        .groupBy("as_of", "membership_category")
        .agg(
            F.count("*").alias("member_count"),
            sum_amounts("membership_fee").alias("fee_total"),
        )
    )
