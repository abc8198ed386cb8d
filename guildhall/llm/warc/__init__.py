"""Web archives (WARC 1.1) with per-record compression using a shared dictionary."""

from guildhall.llm.warc.archives import (
    ArchiveSettings,
    read_archives,
    resolve_revisits,
    write_archives,
)

__all__ = ["ArchiveSettings", "read_archives", "resolve_revisits", "write_archives"]
