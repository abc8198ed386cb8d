"""Streaming jobs for deduplicated device logins and their daily counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.times import interval
from guildhall.loads.increments import (
    ARRIVAL_MINUTE,
    append_new_keys,
    arrival_minute,
    merge_aggregates,
    to_epoch_minutes,
)
from guildhall.models.logins import DEVICE_COLUMNS, get_device_login_events
from guildhall.operators.frames import union_tagged
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target
from guildhall.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# Logins that arrive more than this long after their event time are counted separately as late.
ALLOWED_LATENESS = timedelta(hours=24)

DAILY_KEY = ("login_date", "loc_countrycode")


def device_logins_stream(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stage device logins, deduplicating by event ID no matter how late a duplicate arrives."""
    target = target or Target.scratch(spark)
    table = target.table("device_logins_stream", sorted_by=ARRIVAL_MINUTE)
    events = Sources(spark, source_dir).stream("device", pace.files_per_batch)
    logins = get_device_login_events(events).select(
        "id", "username", "ts", *DEVICE_COLUMNS, "event_date", arrival_minute()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_keys(table, batch_df, "id", batch_id)

    return run_stream(logins, process_batch, table, pace).drop(ARRIVAL_MINUTE)


def _get_on_time_visits(logins: DataFrame) -> DataFrame:
    """Return the (date, country, username) key of each on-time login with a non-null username."""
    return logins.where(~F.col("is_late") & F.isnotnull("username")).select(
        F.struct(*DAILY_KEY, "username").alias("visit"),
        to_epoch_minutes("login_date").alias("midnight"),
    )


def daily_device_logins_stream(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count device logins and distinct users per day and country, counting late logins separately.

    Each micro-batch deduplicates its logins and its (date, country, username) keys against
    earlier batches before incrementing the counts.
    """
    target = target or Target.scratch(spark)
    counts = target.table("daily_device_logins_stream", keys=DAILY_KEY)
    seen_logins = target.table(
        "daily_device_logins_stream_logins", sorted_by=ARRIVAL_MINUTE
    )
    seen_visits = target.table(
        "daily_device_logins_stream_visits", sorted_by="midnight"
    )
    events = Sources(spark, source_dir).stream("device", pace.files_per_batch)
    logins = get_device_login_events(events.dropna(subset="ts")).select(
        "id",
        F.col("event_date").alias("login_date"),
        "loc_countrycode",
        "username",
        (F.col("loaded_at") - F.col("ts") > interval(ALLOWED_LATENESS)).alias(
            "is_late"
        ),
        arrival_minute(),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_logins = append_new_keys(seen_logins, batch_df, "id", batch_id)
        new_visits = append_new_keys(
            seen_visits, _get_on_time_visits(new_logins), "visit", batch_id
        )
        metric_dfs = {
            "on_time_logins": new_logins.where(~F.col("is_late")),
            "late_logins": new_logins.where("is_late"),
            "on_time_users": new_visits.select("visit.*"),
        }
        batch_counts = (
            union_tagged(metric_dfs, "kind")
            .groupBy(*DAILY_KEY)
            .agg(
                *(F.count_if(F.col("kind") == name).alias(name) for name in metric_dfs)
            )
        )
        merge_aggregates(
            counts,
            batch_counts,
            [F.sum(name).alias(name) for name in metric_dfs],
            batch_id,
        )

    return run_stream(logins, process_batch, counts, pace)
