"""Models for email and identity verification timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.aggregates import max_if
from guildhall.functions.times import truncate_to_second
from guildhall.models.directory import get_login_accounts
from guildhall.models.model import Model
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# Registration event codes that mean "email verified".
EMAIL_VERIFIED_CODES = [1, 6]
# Verification types to report, each as a <type>_ts column.
IDENTITY_CHECKS = ("REALNESS", "LIVENESS", "ID_BADGE", "PARTIAL_BADGE", "IDV_NO_BADGE")


def is_passed() -> Column:
    """Return whether a verification event has status ``PASSED``."""
    return F.col("verification_status") == "PASSED"


def build_email_verified_times(sources: Sources) -> DataFrame:
    """Return the earliest email verification per lowercased username, across all its accounts."""
    return (
        sources["registration"]
        .where(F.col("event_code").isin(EMAIL_VERIFIED_CODES))
        .groupBy("user_id")
        .agg(F.min("ts").alias("ts"))
        .join(get_login_accounts(sources), "user_id")
        .groupBy("username")
        .agg(F.min("ts").alias("email_verified_ts"))
    )


def build_verification_times(sources: Sources) -> DataFrame:
    """Build one row per case-sensitive username with at least one verification event.

    A later failure does not invalidate an earlier pass.
    """

    def get_last_passed_ts(check_type: str) -> Column:
        latest_ts = max_if(
            "ts", is_passed() & (F.col("verification_type") == check_type)
        )
        return truncate_to_second(latest_ts).alias(f"{check_type.lower()}_ts")

    return (
        sources["verification"]
        .groupBy("username")
        .agg(*map(get_last_passed_ts, IDENTITY_CHECKS))
    )


EMAIL_VERIFIED_TIMES = Model(
    "email_verified_times", build_email_verified_times, key=("username",)
)
VERIFICATION_TIMES = Model(
    "verification_times", build_verification_times, key=("username",)
)


def email_verified_times(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Return the first email verification timestamp for each username."""
    return EMAIL_VERIFIED_TIMES.run(spark, source_dir, target)


def verification_times(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Return the time each username last passed each of the five identity checks."""
    return VERIFICATION_TIMES.run(spark, source_dir, target)
