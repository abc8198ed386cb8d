"""Models for user membership subscriptions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.times import utc_now
from guildhall.models.model import Model
from guildhall.operators.ranking import get_first_per_key
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# Title of an add-on that is sold like a membership but does not count as one.
ADD_ON_TITLE = "Connects"
# LIKE pattern matching the usernames of invalidated accounts.
INVALIDATED_USERNAME = "%invalid"


def get_plan_subscriptions(sources: Sources) -> DataFrame:
    """Return membership subscriptions joined to their plan's category and fee."""
    plans = (
        sources["membership"]
        .where(F.col("title") != ADD_ON_TITLE)
        .select(
            F.col("id").alias("product_id"), "membership_category", "membership_fee"
        )
    )
    return sources["subscription"].join(plans, "product_id")


def is_unexpired(as_of: Column) -> Column:
    """Return whether a subscription has no expiry date or expires after ``as_of``."""
    return F.col("expiry_date").isNull() | (F.col("expiry_date").cast("date") > as_of)


def highest_fee_order() -> Column:
    """Sort plans by descending fee. A null fee indicates a negotiated plan, which ranks first."""
    return F.desc_nulls_first("membership_fee")


def build_active_memberships(sources: Sources, as_of: date | None = None) -> DataFrame:
    """Build one row per username with an unexpired subscription on ``as_of`` (default: today)."""
    priority_order = [
        highest_fee_order(),
        F.desc_nulls_first("created_ts"),
        F.desc("id"),
        F.asc_nulls_last("membership_category"),
    ]
    unexpired = get_plan_subscriptions(sources).where(
        is_unexpired(F.lit(as_of or utc_now().date()))
    )
    accounts = (
        sources["user"]
        .where(~F.col("username").ilike(INVALIDATED_USERNAME))
        .select(F.col("id").alias("user_id"), "username")
    )
    per_account = get_first_per_key(unexpired, ["user_id"], priority_order).join(
        accounts, "user_id"
    )
    return get_first_per_key(per_account, ["username"], priority_order).select(
        "username",
        "membership_category",
        F.col("created_ts").alias("update_ts"),
        F.col("effective_date").cast("date").alias("effective_on"),
    )


ACTIVE_MEMBERSHIPS = Model(
    "active_memberships",
    build_active_memberships,
    key=("username",),
    variables=("as_of",),
)


def active_memberships(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Select the highest-fee unexpired membership per username on ``as_of`` (default: today)."""
    return ACTIVE_MEMBERSHIPS.run(spark, source_dir, target, as_of=as_of)
