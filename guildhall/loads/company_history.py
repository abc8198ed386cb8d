"""Slowly changing dimension (SCD Type 2) history of legacy companies."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.loads.increments import merge_aggregates
from guildhall.loads.progress import load_new_rows
from guildhall.operators.history import (
    WITHDRAWN,
    get_changed_versions,
    build_version_history,
)
from guildhall.sources.reader import Sources
from guildhall.storage.scratch import intermediates
from guildhall.storage.tables import StoredTable
from guildhall.storage.target import Target

COMPANY_KEY = "company_rid"
TRACKED_COLUMNS = ("title", "country", "status")
# Save timestamps that split the initial backfill into batches.
BACKFILL_CUTOFFS = (datetime(2024, 7, 1),)


def record_company_changes(
    companies: DataFrame, saves: StoredTable, history: StoredTable
) -> None:
    """Merge one batch into ``saves`` and update the version history of the affected companies.

    A backdated save can shift, add or remove any later version, so each affected company's history
    is rebuilt from all its saves. Only the versions that changed are merged.
    """
    highest_id_save = F.max("save").alias("save")
    valid_saves = companies.dropna(subset=[COMPANY_KEY, "created_ts"]).select(
        COMPANY_KEY,
        F.col("created_ts").alias("valid_from"),
        F.struct("id", *TRACKED_COLUMNS).alias("save"),
    )
    deduplicated_saves = valid_saves.groupBy(*saves.keys).agg(highest_id_save)
    merge_aggregates(saves, deduplicated_saves, [highest_id_save], saves.next_batch())

    def build_versions(df: DataFrame) -> DataFrame:
        return build_version_history(
            df.select(*saves.keys, "save.*"), [COMPANY_KEY], TRACKED_COLUMNS
        )

    if not history.exists():
        history.merge(build_versions(saves.read()), history.next_batch())
        return
    with intermediates(history.spark) as materialize_temp:
        affected_keys = materialize_temp(valid_saves.select(COMPANY_KEY).distinct())
        rebuilt = build_versions(
            materialize_temp(saves.read_keys(affected_keys, [COMPANY_KEY]))
        )
        changes = get_changed_versions(
            rebuilt, history.read_keys(affected_keys, [COMPANY_KEY]), [COMPANY_KEY]
        )
        history.merge(changes, history.next_batch(), deleted_flag=WITHDRAWN)


def company_snapshot_history(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[datetime] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Maintain each legacy company's history, with one validity interval per tracked change."""
    target = target or Target.scratch(spark)
    history = target.table(
        "company_snapshot_history", [COMPANY_KEY, "version_number"], COMPANY_KEY
    )
    saves = target.table(
        "company_snapshot_history_saves", [COMPANY_KEY, "valid_from"], COMPANY_KEY
    )
    process_batch = partial(record_company_changes, saves=saves, history=history)
    load_new_rows(
        Sources(spark, source_dir),
        "company",
        "created_ts",
        cutoffs,
        history,
        process_batch,
    )
    return history.read()
