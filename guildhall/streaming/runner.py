"""Run a streaming query that writes to a stored table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from guildhall.storage.tables import StoredTable


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    Without ``interval`` (such as "5 minutes") the query processes the available data and stops; with
    one it runs until stopped. ``files_per_batch`` splits a backlog into smaller micro-batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: StoredTable,
    config: Pace,
) -> DataFrame:
    """Pass each micro-batch to ``process_batch`` and return the table once the query terminates.

    The checkpoint is stored in the table's directory. On restart, Spark replays the unfinished batch
    with the same batch ID, and tables that have already committed that batch skip it.
    """
    trigger_options = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        # No input files have arrived yet, so process an empty batch to create the tables with their schemas.
        process_batch(table.spark.createDataFrame([], stream_df.schema), -1)
    return table.read()
