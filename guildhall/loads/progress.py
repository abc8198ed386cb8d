"""Track incremental batch load progress in a checkpoint table of processed files.

A load starts by backfilling history in batches that end at the given cutoffs. Each later run is
one batch. The checkpoint stores a watermark per file (the cutoff it has been read up to), so the
next batch reads a late-arriving or replaced file in full, regardless of the age of its rows.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.times import timestamp
from guildhall.operators.frames import create_literal_df, union_all
from guildhall.sources.reader import Sources
from guildhall.storage.tables import StoredTable

_NOT_READ = datetime.min
_READ_IN_FULL = datetime.max
_FILE_PROGRESS_SCHEMA = "path string, version string, read_until timestamp_ntz"


def load_new_rows(
    sources: Sources,
    source_name: str,
    time_column: str,
    cutoffs: Sequence[datetime],
    table: StoredTable,
    write_batch: Callable[[DataFrame], None],
) -> None:
    """Load all unprocessed source rows into the table, calling ``write_batch`` once per batch.

    The cutoffs apply to ``time_column``. Files are checkpointed only after their batch is written,
    so ``write_batch`` must be idempotent: rows may be replayed after a restart.
    """
    checkpoint = StoredTable(table.spark, f"{table.path}/_files_read")
    watermarks = _get_pending_files(sources.files(source_name), checkpoint)
    for end in [*cutoffs[table.next_batch() - 1 :], _READ_IN_FULL]:
        batch_files, paths_by_start = [
            file for file, start in watermarks.items() if start < end
        ], defaultdict(list)
        for file in batch_files:
            paths_by_start[watermarks[file]].append(file[0])
        dfs = [
            sources.in_files(source_name, paths).where(
                _is_before(time_column, end) & ~_is_before(time_column, start)
            )
            for start, paths in paths_by_start.items()
        ]
        write_batch(union_all(dfs) if dfs else sources[source_name].limit(0))
        if batch_files:
            entries = create_literal_df(
                table.spark,
                [(*file, end) for file in batch_files],
                _FILE_PROGRESS_SCHEMA,
            )
            checkpoint.append(entries.coalesce(1), checkpoint.next_batch())
            watermarks |= dict.fromkeys(batch_files, end)


def _get_pending_files(
    source_files: DataFrame, checkpoint: StoredTable
) -> dict[tuple[str, str], datetime]:
    """Return each pending file's watermark. The collect is bounded by Spark's own file listing."""
    if not checkpoint.exists():
        return {(path, version): _NOT_READ for path, version in source_files.collect()}
    progress = (
        checkpoint.read()
        .groupBy("path", "version")
        .agg(F.max("read_until").alias("until"))
    )
    pending = source_files.join(progress, ["path", "version"], "left").where(
        ~F.col("until").eqNullSafe(timestamp(_READ_IN_FULL))
    )
    return {
        (path, version): watermark or _NOT_READ
        for path, version, watermark in pending.collect()
    }


def _is_before(time_column: str, cutoff: datetime) -> Column:
    """Return a null-safe ``time_column < cutoff``. Nulls fall after every backfill cutoff."""
    if cutoff in (_NOT_READ, _READ_IN_FULL):
        return F.lit(cutoff == _READ_IN_FULL)
    return F.isnotnull(time_column) & (F.col(time_column) < timestamp(cutoff))
