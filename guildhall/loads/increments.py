"""Incremental load helpers shared by the batch and streaming jobs.

Event tables also store one of their timestamps as epoch minutes and are sorted by that column.
Spark can skip Parquet data using statistics on numeric columns but not on ``timestamp_ntz``, so
this lets a batch scan only the rows near its own time range, regardless of the table's history.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.times import time_slot
from guildhall.operators.frames import union_all
from guildhall.storage.scratch import intermediates
from guildhall.storage.spans import compute_spans
from guildhall.storage.tables import StoredTable

ARRIVAL_MINUTE = "arrival_minute"
MINUTE = timedelta(minutes=1)


def to_epoch_minutes(time_column: str) -> Column:
    """Convert a timestamp or date column to minutes since the Unix epoch."""
    return time_slot(F.col(time_column).cast("timestamp_ntz"), MINUTE)


def arrival_minute() -> Column:
    """Return an event's arrival time in epoch minutes. Never null, and equal across duplicates."""
    return to_epoch_minutes("loaded_at").alias(ARRIVAL_MINUTE)


def read_overlapping_rows(
    table: StoredTable, batch_df: DataFrame, margin: timedelta = timedelta(0)
) -> DataFrame:
    """Read the stored rows within ``margin`` of the batch's time range for each day."""
    spans = compute_spans(batch_df, table.sorted_by, timedelta(days=1) // MINUTE)
    padding = margin // MINUTE
    return table.read_within([(start - padding, end + padding) for start, end in spans])


def append_new_keys(
    table: StoredTable, df: DataFrame, key: str, batch_id: int
) -> DataFrame:
    """Append one row per key not yet in the table, and return the appended rows.

    Rows with the same key must be exact duplicates, so that they also share an epoch minute.
    """
    new_rows = df.distinct()
    if table.exists():
        new_rows = new_rows.join(
            read_overlapping_rows(table, df), key, "left_anti"
        ).select(df.columns)
    table.append(new_rows, batch_id)
    return table.last_appended()


def merge_aggregates(
    table: StoredTable, updates: DataFrame, merge_exprs: Sequence[Column], batch_id: int
) -> None:
    """Upsert a batch's partial aggregates (one row per key) into the table.

    ``merge_exprs`` aggregate an existing row with its update. Only keys in the batch are written.
    """
    if not table.exists() or table.has_batch(batch_id):
        table.merge(updates, batch_id)
        return
    with intermediates(table.spark) as materialize:
        updates = materialize(updates)
        combined = union_all([updates, table.read_keys(updates)])
        table.merge(combined.groupBy(*table.keys).agg(*merge_exprs), batch_id)
