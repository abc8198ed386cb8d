"""Atomic commits based on numbered output folders and marker files."""

from dataclasses import dataclass
from posixpath import basename
from uuid import uuid4

from pyspark.sql import SparkSession

from guildhall.storage import files

_MARKER_FOLDER = "_commits"


@dataclass(frozen=True)
class Commit:
    """Metadata for one output folder: its sequence number, write type and batch ID.

    ``span`` holds the min and max of the sort column, if any.
    ``replaces`` is the number of most recent active commits that this commit supersedes.
    """

    number: int
    kind: str
    batch: int | None
    path: str
    span: tuple[int, ...] = ()
    replaces: int = 0

    def may_hold(self, lower: int, upper: int) -> bool:
        """Return whether the commit may contain sort column values in ``[lower, upper]``."""
        return not self.span or (lower <= self.span[1] and self.span[0] <= upper)


@dataclass(frozen=True)
class CommitFolder:
    """A single-writer commit log stored under one path.

    Each write goes to a new folder and is committed by creating an empty marker file named after
    it. An interrupted write leaves a folder with no marker, which readers ignore. Folders are never
    modified, renamed or deleted, so commits are also atomic on object stores.
    """

    spark: SparkSession
    path: str

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        markers = files.list_names(self.spark, f"{self.path}/{_MARKER_FOLDER}")
        return [self._marked_by(marker) for marker in markers]

    def folders_up_to(self, commit: Commit) -> list[str]:
        """List the folders of this commit and all earlier writes, including interrupted ones."""
        names = [
            name
            for name in files.list_names(self.spark, self.path)
            if name[0].isdigit()
        ]
        return [
            f"{self.path}/{n}"
            for n in names
            if int(n.partition("_")[0]) <= commit.number
        ]

    def begin(self, kind: str, batch: int | None = None, replaces: int = 0) -> Commit:
        """Allocate the next commit. The caller writes to its path and then calls ``finish``."""
        number = 1 + max((commit.number for commit in self.commits()), default=0)
        label = f"{kind}-{replaces}" if replaces else kind
        name = (
            f"{number:010d}_{label}_{'' if batch is None else batch}_{uuid4().hex[:8]}"
        )
        return Commit(number, kind, batch, f"{self.path}/{name}", replaces=replaces)

    def finish(self, commit: Commit) -> None:
        """Write the marker file that makes the commit visible to readers."""
        marker = ".".join([basename(commit.path), *map(str, commit.span)])
        files.touch(self.spark, f"{self.path}/{_MARKER_FOLDER}/{marker}")

    def _marked_by(self, marker: str) -> Commit:
        name, *bounds = marker.split(".")
        number, label, batch, _ = name.split("_")
        kind, _, replaces = label.partition("-")
        folder = f"{self.path}/{name}"
        span = tuple(map(int, bounds))
        return Commit(
            int(number),
            kind,
            int(batch) if batch else None,
            folder,
            span,
            int(replaces or 0),
        )
