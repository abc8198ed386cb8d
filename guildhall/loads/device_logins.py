"""Incremental load of device logins."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.loads.increments import ARRIVAL_MINUTE, append_new_keys, arrival_minute
from guildhall.loads.progress import load_new_rows
from guildhall.models.logins import DEVICE_COLUMNS, get_device_login_events
from guildhall.sources.reader import Sources
from guildhall.storage.tables import StoredTable
from guildhall.storage.target import Target

# Arrival timestamps that split the initial backfill into batches.
BACKFILL_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 10, 1))


def append_device_logins(arrived: DataFrame, table: StoredTable) -> None:
    """Append the batch's logins that are not yet in the table, tagged with the batch id."""
    batch_id = table.next_batch()
    logins = get_device_login_events(arrived).withColumn("load_run", F.lit(batch_id))
    columns = [
        "id",
        "username",
        "ts",
        *DEVICE_COLUMNS,
        "load_run",
        "loaded_at",
        arrival_minute(),
    ]
    append_new_keys(table, logins.select(columns), "id", batch_id)


def device_logins_incremental(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[datetime] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Append each new device login to the staging table once, including late-arriving rows.

    Progress is tracked per file, so logins are picked up regardless of event or arrival time.
    """
    sources = Sources(spark, source_dir)
    target = target or Target.scratch(spark)
    table = target.table("device_logins_incremental", sorted_by=ARRIVAL_MINUTE)
    process_batch = partial(append_device_logins, table=table)
    load_new_rows(sources, "device", "loaded_at", cutoffs, table, process_batch)
    return table.read().drop("loaded_at", ARRIVAL_MINUTE)
