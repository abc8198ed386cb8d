"""WARC archives preserve every page and conform to the published container format."""

import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from guildhall.llm import queries
from guildhall.llm.definitions import ARCHIVED_PAGES_SQL
from guildhall.llm.warc import (
    ArchiveSettings,
    frames,
    read_archives,
    records,
    resolve_revisits,
    write_archives,
)
from guildhall.operators.frames import create_literal_df
from tests.llm.support import (
    assert_matches_corpus_sql,
    random_text,
    with_conflicting_columns,
)
from tests.support.results import assert_rows_equal

PAGE_COLUMNS = "page_id long, url string, html string"
PAGE_TEMPLATE = f"<html><nav>{random_text(0, 150)}</nav><p>%s</p></html>"
# Synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00é😀"


@pytest.fixture(scope="module")
def many_archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("with space")
    rows = [
        (i, f"https://example.com/{i}", PAGE_TEMPLATE % random_text(i, 20))
        for i in range(300)
    ]
    pages_df = create_literal_df(spark, rows, PAGE_COLUMNS).coalesce(1)
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    settings = ArchiveSettings(archive_bytes=40_000)
    return (
        archive_dir,
        write_archives(pages_df, str(archive_dir), captured_at, settings).collect(),
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    long_html = random_text(1, 500_000)
    rows = [
        (7, "https://a.example/", large_html),
        (3, None, large_html),
        (9, "https://b.example/a b\r\nX: y", large_html),
        (9, None, large_html),
        (None, "u", large_html),
        (1, "u", small_html),
        (2, "u", small_html),
        (4, "u", None),
        (5, "", ""),
        (6, "u", WARC_LIKE_PAYLOAD),
        (8, "u", long_html),
        (8, "u", long_html),
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, PAGE_COLUMNS), "digest", "payload"
    )
    write_archives(pages_df, str(tmp_path))
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert_rows_equal(
        resolved_df.selectExpr(
            "page_id", "url", "string(payload)", "record_type", "refers_to"
        ),
        [
            (7, "https://a.example/", large_html, "revisit", 3),
            (3, None, large_html, "response", None),
            (9, "https://b.example/a%20b%0D%0AX:%20y", large_html, "revisit", 3),
            (9, None, large_html, "revisit", 3),
            *(
                (page_id, url, html or "", "response", None)
                for page_id, url, html in rows[4:]
            ),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_too_few_pages_to_train_dictionary(spark, tmp_path, rows):
    write_archives(create_literal_df(spark, rows, PAGE_COLUMNS), str(tmp_path / "new"))
    assert read_archives(spark, str(tmp_path / "new")).count() == len(rows)


def test_each_record_frame_decompresses_independently_with_header_dictionary(
    many_archives,
):
    archive_dir, manifest = many_archives
    archives = sorted(archive_dir.glob("*.warc.zst"))
    n_records = 0
    size_with_dict = 0
    size_without_dict = 0
    assert len(archives) == len(manifest) > 1
    for content in (archive.read_bytes() for archive in archives):
        magic, dict_size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dict_size])
        )
        remaining = content[8 + dict_size :]
        size_with_dict += len(remaining)
        while remaining:
            header = zstandard.get_frame_parameters(remaining)
            assert header.dict_id == dictionary.dict_id() != 0 and header.has_checksum
            decompressor = zstandard.ZstdDecompressor(
                dict_data=dictionary
            ).decompressobj()
            decompressed = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            (record,) = records.parse(io.BytesIO(decompressed))
            assert record.captured_at == "2024-05-06T00:00:00Z"
            n_records = n_records + 1
            size_without_dict = size_without_dict + len(
                zstandard.compress(decompressed, 6)
            )
    assert n_records == sum(row.records for row in manifest) == 300
    assert size_with_dict < size_without_dict / 3


def test_ignores_temp_file_from_failed_attempt(spark, many_archives):
    archive_dir, _ = many_archives
    (archive_dir / ".part-lost.warc.zst.open").write_bytes(
        next(archive_dir.glob("*.zst")).read_bytes()
    )
    assert read_archives(spark, str(archive_dir)).count() == 300


def test_reads_archive_without_dictionary():
    record = records.serialize(
        records.Capture(1, "u", "00", b"hello"), "2024-01-01T00:00:00Z"
    )
    stream = frames.open_decompressed(io.BytesIO(zstandard.compress(record) * 2))
    assert [parsed.payload for parsed in records.parse(stream)] == [b"hello", b"hello"]


def test_raises_on_truncated_record():
    record = records.serialize(
        records.Capture(1, "u", "00", b"hello"), "2024-01-01T00:00:00Z"
    )
    with pytest.raises(ValueError, match="cut off"):
        list(records.parse(io.BytesIO(record[:-6])))


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.archive_pages(spark, sample_dir)
    assert_matches_corpus_sql(result_df, ARCHIVED_PAGES_SQL, sample_dir)
