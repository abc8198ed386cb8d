"""Load volume and ingestion latency monitoring for the event sources."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guildhall.functions.codes import case_when
from guildhall.functions.times import interval, month_start, seconds_between
from guildhall.operators.frames import union_all
from guildhall.sources.reader import Sources

# A daily row count is anomalous if it differs from the prior week's mean by more than this factor.
ANOMALY_FACTOR = 2
DAYS_PER_WEEK = 7


def check_daily_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monitor daily row counts per activity source and flag missing or anomalous loads."""
    daily_counts = (
        Sources(spark, source_dir)["account_events"]
        .groupBy("src", F.col("loaded_at").cast("date").alias("day"))
        .agg(F.count("*").alias("rows"))
    )
    # Each source now has one row per day, so window partition size is bounded by the date range.
    next_day = F.lead("day").over(Window.partitionBy("src").orderBy("day"))
    gap_filled_df = (
        daily_counts.withColumn("until", F.coalesce(F.date_sub(next_day, 1), "day"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", "day")))
        )
        .select(
            "src",
            F.date_add("day", "offset").alias("load_date"),
            F.when(F.col("offset") == 0, F.col("rows")).otherwise(0).alias("row_count"),
        )
    )
    prior_week = (
        Window.partitionBy("src").orderBy("load_date").rowsBetween(-DAYS_PER_WEEK, -1)
    )
    rolling_sum = F.when(
        F.count("*").over(prior_week) == DAYS_PER_WEEK,
        F.sum("row_count").over(prior_week),
    )
    baseline = F.col("prior_week_rows")
    weekly_rate = F.col("row_count") * DAYS_PER_WEEK
    status = case_when(
        [
            (baseline.isNull(), "no_history"),
            (weekly_rate * ANOMALY_FACTOR < baseline, "low"),
            (weekly_rate > baseline * ANOMALY_FACTOR, "high"),
        ],
        otherwise="ok",
    )
    return gap_filled_df.withColumn("prior_week_rows", rolling_sum).withColumn(
        "verdict", status
    )


def source_load_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure monthly ingestion latency per event source, to help size incremental loads."""
    sources = Sources(spark, source_dir)
    offer_events = sources["offer_events"].withColumn("src", F.lit("offer_events"))
    event_ts = F.col("ts")
    load_ts = F.col("loaded_at")
    return (
        union_all([sources["account_events"], offer_events])
        .groupBy(
            F.col("src").alias("source_name"),
            month_start("loaded_at").alias("load_month"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(event_ts.isNull()).alias("undated_rows"),
            F.count_if(load_ts - event_ts > interval(timedelta(hours=1))).alias(
                "late_hour_rows"
            ),
            F.count_if(load_ts - event_ts > interval(timedelta(days=1))).alias(
                "late_day_rows"
            ),
            F.max(seconds_between(event_ts, load_ts)).alias("max_delay_seconds"),
            F.max(load_ts).alias("newest_loaded_at"),
        )
    )
