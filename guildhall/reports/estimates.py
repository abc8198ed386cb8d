"""Approximate reports built on mergeable sketches, which shuffle kilobytes instead of full rows."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.models.logins import get_device_login_events
from guildhall.models.offers import with_parsed_terms
from guildhall.operators.frames import create_literal_df, stack, union_all, union_tagged
from guildhall.operators.quantiles import estimate_quantiles
from guildhall.sources.reader import Sources

# Partial sketches are pre-merged into this many groups so that no single task merges them all.
MERGE_GROUPS = 1024
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
TRAILING_DAYS = 30

RATE_QUANTILES = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p90": Fraction(9, 10)}

# Accounts with 1% of a source's rows must be reported, and those under 0.5% must not. The threshold
# is the midpoint, and a sketch tracking this many accounts has an error below 0.1% of the rows.
HEAVY_HITTER_SHARE = 0.0075
MAX_TRACKED_ACCOUNTS = 4096

PROFILED_COLUMNS = {
    "account_events": ("id", "user_id", "username", "request_id", "loc_city"),
    "offers": (
        "client_org_id",
        "vendor_person_id",
        "job_posting_uid",
        "delivery_model",
    ),
    "openings": ("company_uid", "group_uid", "amount"),
}


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merge_group")


def _distinct_sketch(column: str) -> Column:
    # Hash first, because the HLL sketch ignores empty strings and supports only a few types.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )


def approx_rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct users with a device login per day and over the trailing 30 days."""
    daily_sketches = (
        get_device_login_events(
            Sources(spark, source_dir)["device"].dropna(subset=["username", "ts"])
        )
        .groupBy("event_date")
        .agg(F.count("*").alias("rows"), _distinct_sketch("username").alias("users"))
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_DAYS - 1)))
        )
        .groupBy(F.date_add("event_date", "age").alias("login_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("login_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("monthly_users"),
        )
        .dropna(subset="login_rows")
    )


def approx_hourly_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quantiles of offered hourly rates per job category and contractor tier."""
    sources = Sources(spark, source_dir)
    offers = with_parsed_terms(sources["offers"]).select(
        "job_posting_uid", "hourly_rate"
    )
    rates = offers.join(sources["openings"], F.col("job_posting_uid") == F.col("uid"))
    # Let the aggregates ignore null rates: a filter would parse the offer terms a second time.
    return (
        estimate_quantiles(
            rates, ["group_uid", "contractor_tier"], "hourly_rate", RATE_QUANTILES
        )
        .where(F.col("value_count") > 0)
        .withColumnRenamed("value_count", "offer_count")
        .drop("row_count")
    )


def approx_heavy_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts of each activity source, such as bots, in a single pass."""
    max_tracked = F.lit(MAX_TRACKED_ACCOUNTS)
    max_heavy_hitters = F.lit(int(1 / HEAVY_HITTER_SHARE) + 1)
    sketch = F.call_function("approx_top_k_accumulate", F.col("user_id"), max_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_accounts = F.call_function(
        "approx_top_k_estimate", merged_sketch, max_heavy_hitters
    )
    return (
        Sources(spark, source_dir)["account_events"]
        .dropna(subset="user_id")
        .groupBy("src", _merge_group())
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("src")
        .agg(top_accounts.alias("top"), F.sum("rows").alias("source_rows"))
        .select(
            "src", F.inline("top").alias("user_id", "estimated_rows"), "source_rows"
        )
        .where(F.col("estimated_rows") >= HEAVY_HITTER_SHARE * F.col("source_rows"))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column in one pass."""

    def build_partial_profile(df: DataFrame) -> DataFrame:
        metrics = {
            c: {
                "rows": F.count("*"),
                "filled": F.count(c),
                "sketch": _distinct_sketch(c),
            }
            for c in df.columns
        }
        partial_stats = df.groupBy(_merge_group()).agg(stack("column_name", metrics))
        column_names = create_literal_df(
            df.sparkSession, zip(df.columns), "column_name string"
        )
        # Union in the column names so that an empty table's columns are still reported.
        return union_all([partial_stats, column_names])

    row_count = F.zeroifnull(F.sum("rows"))
    non_null_count = F.zeroifnull(F.sum("filled"))
    distinct_estimate = F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg("sketch")))
    return (
        union_tagged(
            {name: build_partial_profile(df) for name, df in tables.items()},
            "table_name",
        )
        .groupBy("table_name", "column_name")
        .agg(
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("null_count"),
            distinct_estimate.alias("distinct_estimate"),
        )
    )


def approx_column_profile(
    spark: SparkSession,
    source_dir: str,
    columns: Mapping[str, Sequence[str]] = PROFILED_COLUMNS,
) -> DataFrame:
    """Profile the join keys and categorical columns of the large sources."""
    sources = Sources(spark, source_dir)
    return profile_columns(
        {name: sources[name].select(*cols) for name, cols in columns.items()}
    )
