"""Tests for the openings CSV extract: round-trip fidelity and quarantine of invalid rows."""

from decimal import Decimal
from itertools import count, cycle, product

import pytest

from guildhall import Sources
from guildhall.loads.opening_extract import (
    load_opening_extract,
    read_opening_extract,
    write_opening_extract,
)
from tests.support.raw_tables import parse_ts
from tests.support.results import assert_rows_equal, collect_by_key

SPECIAL_CHARACTERS = [
    '"',
    ",",
    "\n",
    "\r",
    "\\",
    " ",
    "#",
    "\t",
    "\0",
    "\ufeff",
    "😀",
    "a",
]


def load(spark, source, target):
    extract_dir = target.path("files")
    write_opening_extract(Sources(spark, source)["openings"], extract_dir)
    return load_opening_extract(read_opening_extract(spark, extract_dir), target)


def test_round_trip_preserves_text_and_timestamps(spark, raw, target):
    char_sequences = (
        chars
        for length in range(4)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    )
    texts = [*map("".join, char_sequences), None, "null", "\\N", "long " * 100_000]
    timestamps = [
        parse_ts("2024-03-10 02:30:00.000001"),
        parse_ts("1000-01-01"),
        parse_ts("9999-12-31 23:59:59.9"),
        None,
    ]
    rows = list(zip(count(), texts, cycle(timestamps), cycle([True, False, None])))
    source = raw(
        openings=[
            dict(uid=uid, title=text, description=text, created_ts=ts, is_premium=flag)
            for uid, text, ts, flag in rows
        ]
    )
    expected = [
        (uid, text or None, text or None, flag, ts, None)
        for uid, text, ts, flag in rows
    ]
    assert_rows_equal(load(spark, source, target).loaded, expected)


def test_quarantines_unparseable_budget_with_raw_value(spark, raw, target):
    amounts = [" 12.345 ", " ", " 1,000"]
    source = raw(
        openings=[dict(uid=uid, amount=text) for uid, text in enumerate(amounts)]
    )
    assert collect_by_key(
        load(spark, source, target).outcomes(), "uid", "budget", "outcome"
    ) == {
        0: (Decimal("12.35"), "loaded"),
        1: (None, "loaded"),
        2: (None, "quarantined"),
    }
    quarantine_df = target.table("opening_extract_quarantine").read()
    assert collect_by_key(quarantine_df, "uid", "amount") == {2: " 1,000"}


def test_rejects_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "extract.csv").write_text(
        "uid,description,title,amount,is_premium,created_ts\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_opening_extract(spark, str(tmp_path)).collect()
