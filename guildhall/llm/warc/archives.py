"""Write pages to WARC archives and read them back. Each task streams its own files."""

import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.llm.text import encode_utf8
from guildhall.llm.warc import frames, records
from guildhall.llm.workers import map_rows
from guildhall.storage import files
from guildhall.storage.scratch import (
    Materializer,
    intermediates,
    materialize,
    shuffles_freed_early,
)

SUFFIX = ".warc.zst"

_MANIFEST_SCHEMA = "archive string, records long, stored_bytes long"


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing archives.

    The dictionary is trained on at most ``sample_records`` records, sampled by hash, with each
    payload truncated to ``sample_record_bytes``. The sample affects only the size of the archives.
    """

    smallest_revisit: int = 100
    archive_bytes: int = 1 << 30
    level: int = 6
    dictionary_bytes: int = 112_640
    sample_records: int = 2_000
    sample_record_bytes: int = 16_384


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Eagerly write one record per page and return a manifest of the new files.

    Reads ``page_id``, ``url`` and ``html``, and ignores other columns. Identical payloads of at
    least ``smallest_revisit`` bytes are deduplicated: the lowest id is stored as a response and the
    others as revisit records. Null html is an empty payload. Spaces and control characters in URLs
    are percent-encoded. A row with a null id is always a response, and duplicate rows produce
    duplicate records. Empty input produces no archives.

    Tasks write hidden staging files, and only those from successful attempts are committed by
    renaming, so executor loss neither drops nor duplicates records. Existing archives are kept.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    date = records.format_warc_date(captured_at or datetime.now(UTC))
    payload = encode_utf8("html")
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    sample = _sample_records(captures, date, settings)
    dictionary = b""
    if sample:
        dictionary = frames.train_dictionary(
            sample, settings.dictionary_bytes, settings.level
        )
    write_partition = partial(
        _write_staged_archives, folder, dictionary, date, settings
    )
    with shuffles_freed_early(spark), intermediates(spark) as materialize_temp:
        staged = materialize_temp(
            map_rows(
                _with_originals(captures, settings, materialize_temp),
                write_partition,
                _MANIFEST_SCHEMA,
            )
        )
        manifest = materialize(
            map_rows(staged, _commit_archives, _MANIFEST_SCHEMA), "archives"
        )
    files.touch(spark, f"{folder}/_SUCCESS")
    return manifest


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the archives in ``folder``, with the columns of ``records.Record``."""
    archives = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}"
    ).select("path")
    return map_rows(archives, _read_records, records.RECORD_SCHEMA)


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add that page's id as ``refers_to``.

    Both are null if the response is missing. The input is scanned three times, so materialize it
    first, along with any columns needed from the payloads.
    """
    is_revisit = F.col("record_type") == records.REVISIT
    responses = (
        records_df.where(F.col("record_type") == records.RESPONSE)
        .dropDuplicates(["record_id"])
        .select(
            F.col("record_id").alias("original"),
            F.col("page_id").alias("refers_to"),
            *columns,
        )
    )
    # The null-safe join key forces a separate shuffle of the responses, so Spark can split skewed
    # partitions.
    join_condition = F.col("refers_to_record").eqNullSafe(F.col("original"))
    revisits = (
        records_df.where(is_revisit)
        .drop(*columns)
        .join(responses, join_condition, "left")
    )
    return records_df.where(~is_revisit).unionByName(
        revisits.drop("original"), allowMissingColumns=True
    )


def _sample_records(
    captures: DataFrame, date: str, settings: ArchiveSettings
) -> list[bytes]:
    payload_prefix = F.substring("payload", 1, settings.sample_record_bytes)
    sample_modulus = max(captures.count() // settings.sample_records, 1)
    sampled = captures.where(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(sample_modulus)) == 0
    )
    rows = sampled.withColumn("payload", payload_prefix).take(settings.sample_records)
    rows = rows or captures.withColumn("payload", payload_prefix).take(
        settings.sample_records
    )
    return [records.serialize(records.Capture(*row), date) for row in rows]


def _with_originals(
    captures: DataFrame, settings: ArchiveSettings, materialize_temp: Materializer
) -> DataFrame:
    """Link revisits to their originals, using narrow rows to avoid grouping payloads by digest."""
    meets_min_size = F.length("payload") >= settings.smallest_revisit
    digests = materialize_temp(
        captures.where(meets_min_size & F.isnotnull("page_id")).drop("payload")
    )
    originals = materialize_temp(
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("first"),
            F.max("page_id").alias("last_id"),
        )
        .where("first.page_id < last_id")
        .selectExpr(
            "digest", "first.page_id AS original_id", "first.url AS original_url"
        )
    )
    duplicates = (
        digests.drop("url").join(originals, "digest").where("page_id > original_id")
    )
    return captures.join(
        materialize_temp(duplicates.distinct()), ["page_id", "digest"], "left"
    ).select(
        "page_id",
        "url",
        "digest",
        F.when(F.isnull("original_id"), F.col("payload")).alias("payload"),
        "original_id",
        "original_url",
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Spark-style location, which is not percent-encoded."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), posixpath.normpath(path)
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _staging_path(path: str) -> str:
    folder, name = posixpath.split(path)
    return f"{folder}/.{name}.open"


def _write_staged_archives(
    folder: str,
    dictionary: bytes,
    date: str,
    settings: ArchiveSettings,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    serialized = (records.serialize(records.Capture(*row), date) for row in rows)
    pending_frames = frames.compress_records(serialized, dictionary, settings.level)
    for first_frame in pending_frames:
        archive = f"{folder}/part-{uuid4().hex}{SUFFIX}"
        record_count = 0
        filesystem, path = _resolve_filesystem(archive)
        filesystem.create_dir(posixpath.dirname(path))
        with filesystem.open_output_stream(
            _staging_path(path), compression=None, buffer_size=1 << 20
        ) as out:
            bytes_written = out.write(frames.build_dictionary_frame(dictionary))
            for frame in chain([first_frame], pending_frames):
                bytes_written, record_count = (
                    bytes_written + out.write(frame),
                    record_count + 1,
                )
                if bytes_written >= settings.archive_bytes:
                    break
        yield archive, record_count, bytes_written


def _commit_archives(written: Iterator[tuple]) -> Iterator[tuple]:
    for row in written:
        filesystem, path = _resolve_filesystem(row[0])
        if not filesystem.get_file_info(path).is_file:
            filesystem.move(_staging_path(path), path)
        yield row


def _read_records(archives: Iterator[tuple]) -> Iterator[records.Record]:
    for (archive,) in archives:
        filesystem, path = _resolve_filesystem(archive)
        with filesystem.open_input_file(path) as archive_file:
            yield from records.parse(frames.open_decompressed(archive_file))
