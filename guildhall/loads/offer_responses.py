"""Incremental load that merges batches of offer events into the offer response table."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.loads.increments import merge_aggregates
from guildhall.loads.progress import load_new_rows
from guildhall.models.offers import aggregate_offer_responses
from guildhall.sources.reader import Sources
from guildhall.storage.tables import StoredTable
from guildhall.storage.target import Target

# Arrival times that split the initial backfill into batches.
BACKFILL_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 10, 1))


def merge_offer_events(events: DataFrame, table: StoredTable) -> None:
    """Merge the next batch of events into a table keyed by ``offer_id``.

    The merge is idempotent: every column is a minimum or maximum, and ``last_batch`` is the
    earliest batch that contained the offer's latest ``loaded_at``.
    """
    batch_id = table.next_batch()
    max_loaded_at = F.max("loaded_at").alias("loaded_at")
    responses = aggregate_offer_responses(events, max_loaded_at).withColumns(
        {"first_batch": F.lit(batch_id), "last_batch": F.lit(batch_id)}
    )
    merge_exprs = [
        F.max("offer_response_ts").alias("offer_response_ts"),
        F.max("is_visible_offer").alias("is_visible_offer"),
        max_loaded_at,
        F.min("first_batch").alias("first_batch"),
        F.max_by("last_batch", F.struct("loaded_at", -F.col("last_batch"))).alias(
            "last_batch"
        ),
    ]
    merge_aggregates(table, responses, merge_exprs, batch_id)


def offer_response_merge(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[datetime] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Incrementally update each offer's response time and visibility from new offer events."""
    sources = Sources(spark, source_dir)
    target = target or Target.scratch(spark)
    table = target.table(
        "offer_response_merge", keys=["offer_id"], sorted_by="offer_id"
    )
    merge_batch = partial(merge_offer_events, table=table)
    load_new_rows(sources, "offer_events", "loaded_at", cutoffs, table, merge_batch)
    return table.read().drop("loaded_at")
