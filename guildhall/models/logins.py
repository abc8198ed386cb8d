"""Staging models for logins from the activity log and device tracking events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.aggregates import max_if
from guildhall.functions.times import timestamp, utc_now
from guildhall.models.model import Model
from guildhall.operators.joins import join_summary
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# Login event codes: two in the story table (the activity log) and one in the device table.
STANDARD_LOGIN, NON_FLS_LOGIN = 2, 130
LOGIN_STORY_CODES = [STANDARD_LOGIN, NON_FLS_LOGIN]
DEVICE_LOGIN = 2
# Audit user id for automated loads.
LOAD_USER_ID = 0

DEVICE_COLUMNS = (
    "device_browser_type",
    "device_os",
    "device_type",
    "loc_country",
    "loc_countrycode",
    "loc_region",
    "loc_city",
)


def with_request_key(events: DataFrame) -> DataFrame:
    """Coalesce the two request ids into ``request_key`` and drop events that have neither."""
    keyed_events = events.withColumn(
        "request_key", F.coalesce("request_id", "request_id1")
    )
    return keyed_events.where(F.col("request_key").isNotNull())


def get_successful_logins(sources: Sources) -> DataFrame:
    """Return the login events whose request succeeded. Duplicate requests cause no join fan-out."""
    login_events = with_request_key(sources["story"]).where(
        F.col("event_code").isin(LOGIN_STORY_CODES)
    )
    successful_requests = (
        with_request_key(sources["request"]).where("success").select("request_key")
    )
    return join_summary(
        login_events, successful_requests.distinct(), ["request_key"], "left_semi"
    )


def get_device_login_events(device_events: DataFrame) -> DataFrame:
    """Filter batch or streaming events to logins, lowercase ``username`` and add ``event_date``."""
    return device_events.where(F.col("event_code") == DEVICE_LOGIN).withColumns(
        {"username": F.lower("username"), "event_date": F.col("ts").cast("date")}
    )


def build_account_login_activity(sources: Sources) -> DataFrame:
    """Build one row per account with a successful login."""
    activity = (
        get_successful_logins(sources)
        .groupBy("user_id")
        .agg(
            F.min("ts").alias("first_login_ts"),
            max_if("ts", F.col("event_code") == STANDARD_LOGIN).alias("last_login_ts"),
            F.bool_or(F.col("event_code") == NON_FLS_LOGIN).alias("is_not_fls"),
        )
    )
    accounts = sources["user"].select(F.col("id").alias("user_id"), "username")
    return accounts.join(activity, "user_id")


def build_user_login_dates(_sources: Sources, account_activity: DataFrame) -> DataFrame:
    """Build one row per username (case-sensitive) with a non-null login timestamp."""
    return (
        account_activity.where(F.col("first_login_ts").isNotNull())
        .groupBy("username")
        .agg(
            F.min("first_login_ts").alias("first_login_ts"),
            F.max("last_login_ts").alias("last_login_ts"),
        )
    )


def build_device_logins(sources: Sources, load_ts: datetime | None = None) -> DataFrame:
    """Build one row per source device login, with ``load_ts`` (default: now) as its audit time."""
    return get_device_login_events(sources["device"]).select(
        "id",
        "username",
        "ts",
        *DEVICE_COLUMNS,
        "event_code",
        timestamp(load_ts or utc_now()).alias("dw_create_ts"),
        F.lit(LOAD_USER_ID).alias("dw_create_user_id"),
    )


ACCOUNT_LOGIN_ACTIVITY = Model(
    "account_login_activity", build_account_login_activity, key=("user_id",)
)
USER_LOGIN_DATES = Model(
    "user_login_dates",
    build_user_login_dates,
    key=("username",),
    parents=(ACCOUNT_LOGIN_ACTIVITY,),
)
DEVICE_LOGINS = Model("device_logins", build_device_logins, variables=("load_ts",))


def account_login_activity(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Derive each account's first and last successful login from the activity log."""
    return ACCOUNT_LOGIN_ACTIVITY.run(spark, source_dir, target)


def user_login_dates(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Aggregate login dates across all accounts that share a username."""
    return USER_LOGIN_DATES.run(spark, source_dir, target)


def device_logins(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Stage all device logins with normalised usernames. ``load_ts`` defaults to the run's time."""
    return DEVICE_LOGINS.run(spark, source_dir, target, load_ts=load_ts)
