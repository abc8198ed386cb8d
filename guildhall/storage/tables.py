"""Parquet tables with atomic overwrite, append and merge.

Plain Parquet has neither atomic writes nor MERGE, and restartable loads need both. All jobs write
through ``StoredTable``, so it is the only class to change to adopt a table format that has them.
"""

import dataclasses
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from guildhall.functions.codes import is_true
from guildhall.operators.frames import union_all
from guildhall.operators.joins import join_null_safe
from guildhall.operators.ranking import get_first_per_key
from guildhall.storage import files
from guildhall.storage.commits import Commit, CommitFolder
from guildhall.storage.spans import is_within, compute_spans

# Tables are merge-on-read; once this many merges accumulate, the most recent are compacted.
MAX_PENDING_MERGES = 50

_FULL, _APPEND, _MERGE = "full", "append", "merge"
# Internal columns in merge files. The commit column also stores the merge keys in its metadata.
_COMMIT, _DELETED = "_commit", "_deleted"


def _get_latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = get_first_per_key(versions, keys, [F.desc_nulls_last(_COMMIT)])
    return latest.where(~is_true(_DELETED)).drop(_COMMIT, _DELETED)


class StagedWrite(NamedTuple):
    """Table data that is written but not yet committed, so readers cannot see it."""

    commit: Commit
    rows: DataFrame


class StoredTable:
    """A table stored as its latest full snapshot plus subsequent appends or merges.

    Appends and merges are incremental and do not rewrite the table. Each records its batch ID,
    and replaying the latest batch is a no-op, so rerunning an interrupted job is idempotent.
    Tables with ``keys`` support merges; others support appends. Readers can omit the keys.
    Files are sorted by the integer column ``sorted_by``, and large files each hold a range of
    its values, so filters on that column skip most of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        sorted_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.sorted_by = sorted_by
        self._folder = CommitFolder(spark, path)
        # Schemas written by this instance, cached by commit kind to avoid schema inference on read.
        self._schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self._folder.commits())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        rows, changes = self._rows_and_changes()
        if changes is None:
            return rows
        keys = changes.schema[_COMMIT].metadata["keys"]
        unchanged = join_null_safe(rows, changes.select(keys), keys, "left_anti")
        return unchanged.unionByName(_get_latest_versions(changes, keys))

    def read_keys(self, lookup_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Read rows matching ``lookup_df`` on the table's keys, or on the subset given in ``keys``.

        If the sort column is a join key, ``lookup_df`` is evaluated eagerly to limit the scan to
        the matching ranges, so materialize it first if it is expensive to compute.
        """
        keys, (rows, changes) = list(keys or self.keys), self._rows_and_changes()
        versions = rows if changes is None else union_all([rows, changes])
        if self.sorted_by in keys:
            versions = versions.where(
                is_within(self.sorted_by, compute_spans(lookup_df, self.sorted_by))
            )
        matched = join_null_safe(versions, lookup_df.select(keys), keys, "left_semi")
        return matched if changes is None else _get_latest_versions(matched, self.keys)

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table if it exists, else return an empty DataFrame with the template's schema."""
        return self.read() if self.exists() else template_df.limit(0)

    def read_within(self, spans: Sequence[tuple[int, int]]) -> DataFrame:
        """Read appended rows with ``sorted_by`` in any inclusive span, pruning other commits."""
        active_commits = self._live_commits()
        overlapping = [
            commit
            for commit in active_commits
            if any(commit.may_hold(*span) for span in spans)
        ]
        if not overlapping:
            return self._scan(active_commits[-1:]).limit(0)
        return self._scan(overlapping).where(is_within(self.sorted_by, spans))

    def last_appended(self) -> DataFrame:
        """Read the rows added by the latest append."""
        appends = [
            commit for commit in self._folder.commits() if commit.kind == _APPEND
        ]
        return self._scan(appends[-1:])

    def last_batch(self) -> int | None:
        """Return the batch ID of the latest commit, if any."""
        commits = self._folder.commits()
        return commits[-1].batch if commits else None

    def has_batch(self, batch: int) -> bool:
        """Return whether this is the latest committed batch, which a restarted job would replay."""
        return self.last_batch() == batch

    def next_batch(self) -> int:
        """Return the next batch ID, starting at 1."""
        return (self.last_batch() or 0) + 1

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``rows``. Readers see the old snapshot until this completes."""
        self.accept(self.draft(rows, batch))

    def draft(self, rows: DataFrame, batch: int | None = None) -> StagedWrite:
        """Stage an overwrite that can be read and validated, then committed or abandoned."""
        return self._write(rows, self._folder.begin(_FULL, batch))

    def accept(self, staged_write: StagedWrite) -> None:
        """Commit the latest staged write, making it visible to readers."""
        self._folder.finish(staged_write.commit)
        self._schemas[staged_write.commit.kind] = staged_write.rows.schema

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append the rows, unless ``batch`` is already the latest committed batch."""
        if self.keys:
            raise ValueError(
                f"{self.path} has keys: merge into it instead of appending"
            )
        if not self.has_batch(batch):
            self._commit(rows, _APPEND, batch)

    def merge(
        self, rows: DataFrame, batch: int, deleted_flag: str | None = None
    ) -> None:
        """Upsert the rows, which must be unique by key.

        ``deleted_flag`` names a boolean column that marks deletes. It is not part of the table.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to merge on")
        if self.has_batch(batch):
            return
        if deleted_flag:
            changes = rows.withColumnRenamed(deleted_flag, _DELETED)
        else:
            changes = rows.withColumn(_DELETED, F.lit(False))
        if not self.exists():
            self._commit(changes.where(~F.col(_DELETED)).drop(_DELETED), _FULL, batch)
            return
        prior_commits = self._live_commits()
        commit_number = F.lit(prior_commits[-1].number + 1).alias(
            _COMMIT, metadata={"keys": self.keys}
        )
        self._commit(changes.select("*", commit_number), _MERGE, batch)
        if len(prior_commits) >= MAX_PENDING_MERGES:
            self._fold_newest()

    def compact(self) -> None:
        """Rewrite the current snapshot as a single full commit."""
        self.replace(self.read(), self.last_batch())

    def superseded_folders(self) -> list[str]:
        """List superseded and orphaned folders for the storage retention policy to expire."""
        active = self._live_commits()
        return sorted(
            set(self._folder.folders_up_to(active[-1]))
            - {commit.path for commit in active}
        )

    def _fold_newest(self) -> None:
        """Compact the newer half of the merges, plus preceding commits that are not much larger.

        This avoids rewriting a large table until its changes reach half its size.
        """
        commits = self._live_commits()
        sizes = [files.get_size_bytes(self.spark, commit.path) for commit in commits]
        start = len(commits) // 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if not start:
            self.compact()
            return
        latest_changes = get_first_per_key(
            self._scan(commits[start:]), self.keys, [F.desc(_COMMIT)]
        )
        self._commit(
            latest_changes, _MERGE, self.last_batch(), replaces=len(commits) - start
        )

    def _live_commits(self) -> list[Commit]:
        active = []
        for commit in self._folder.commits():
            active[0 if commit.kind == _FULL else len(active) - commit.replaces :] = [
                commit
            ]
        if not active:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return active

    def _rows_and_changes(self) -> tuple[DataFrame, DataFrame | None]:
        active_commits = self._live_commits()
        merges = [commit for commit in active_commits if commit.kind == _MERGE]
        rows = self._scan(
            [commit for commit in active_commits if commit.kind != _MERGE]
        )
        return rows, self._scan(merges) if merges else None

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = self._schemas.get(commits[-1].kind)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(commit.path for commit in commits))

    def _commit(
        self, rows: DataFrame, kind: str, batch: int | None, replaces: int = 0
    ) -> None:
        self.accept(self._write(rows, self._folder.begin(kind, batch, replaces)))

    def _write(self, rows: DataFrame, commit: Commit) -> StagedWrite:
        if sort_column := self.sorted_by:
            if self.keys and (commit.kind == _FULL or commit.replaces):
                rows = rows.repartitionByRange(
                    *dict.fromkeys([sort_column, *self.keys])
                )
            rows = rows.sortWithinPartitions(sort_column)
        rows.write.parquet(commit.path)
        written_rows = self.spark.read.schema(rows.schema).parquet(commit.path)
        if sort_column and not self.keys:
            span = (
                written_rows.agg(F.min(sort_column), F.max(sort_column))
                .fillna(0)
                .first()
            )
            commit = dataclasses.replace(commit, span=tuple(span))
        return StagedWrite(commit, written_rows)
