"""Anchor expansion matches the reference regexes and detects more PII types. All data is synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from guildhall.llm import queries
from guildhall.llm.pii import BASE_KINDS, personal_spans, redacted
from guildhall.llm.pii.scanner import find_spans, redact
from tests.llm.support import create_corpus_database, random_text, create_texts_df
from tests.support.results import assert_rows_equal


def passes_luhn(digits: str) -> bool:
    doubled = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


def find_pii_with_regex(text: str) -> list[tuple]:
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=2_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+- ()a0😀٣\n:",
                "25",
                "256",
                "1.2",
                ".0.1",
                "0000",
                "4111111111111111",
                "x@y.z",
                "+49",
            ]
        ),
        max_size=25,
    ).map("".join)
)
def test_base_kinds_match_reference_regexes(text):
    assert [
        span for span in find_spans(text) if span.kind in BASE_KINDS
    ] == find_pii_with_regex(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 mail a.b@mail.example.com.", "😀 mail [EMAIL]."),
        ("from 10.0.0.1, not 10.0.0.256", "from [IP], not 10.0.0.256"),
        ("4111-1111-1111-1111 or +1 (202) 555-0100", "[CARD] or [PHONE]"),
        ("root@192.0.2.1 left", "[EMAIL] left"),
        ("host 2001:db8::8a2e:7334 at 12:30:45", "host [IPV6] at 12:30:45"),
        (
            "ftp://anna:sesame@host/ and https://example.com/",
            "ftp://[LOGIN]@host/ and https://example.com/",
        ),
        ("Tel: (030) 555-0100.", "Tel: [TEL]."),
        ("IBAN: GB82 WEST 1234 5698 7654 32 ok", "IBAN: [IBAN] ok"),
        ("Account no. 0012345678.", "Account no. [ACCOUNT]."),
        ("SSN 123-45-6789, SSN 000-45-6789", "SSN [SSN], SSN 000-45-6789"),
        ('auth_token = "0123abcd4567ef"', 'auth_token = "[SECRET]"'),
        ("at 12 Made Up Street, then", "at [ADDRESS], then"),
    ],
)
def test_redaction(text, expected):
    assert redact(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "Apache License, Version 2.0. See https://example.org/licenses at 10:30, or @home.",
        "IBAN GB83 WEST 1234 5698 7654 32, hotel: 1234567, the account of 1984",
        "A secret: patience. The Road to Wall Street, std::vector, 4111111111111112",
    ],
)
def test_no_false_positives_on_clean_text(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "@", "a@", "1", "1.", "+1 ", ":a", "token=", "Road", "+1(((("]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    assert find_spans(unit * 100_000 + "\nz@example.com")[0].kind == "email"


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    long_text = random_text(1, 300_000)
    texts = [None, "", "a@b.c", "a@b.c", f"{long_text} 1.1.1.1"]
    df = create_texts_df(spark, [(None, text) for text in texts], "found", "spans")
    result_df = df.select(
        personal_spans("text")["kind"].cast("string"), redacted("text")
    )
    email_rows = [("[email]", "[EMAIL]")] * 2
    assert_rows_equal(
        result_df,
        [("[]", None), ("[]", ""), *email_rows, ("[ip]", f"{long_text} [IP]")],
    )
    assert result_df.limit(0).count() == 0


def test_query_matches_reference_regexes_on_sample_data(spark, sample_dir):
    database = create_corpus_database(sample_dir)
    expected = []
    for doc_id, text in database.sql("SELECT doc_id, text FROM documents").fetchall():
        spans = find_pii_with_regex(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows_equal(
        queries.detect_personal_data(spark, sample_dir).drop("spans"), expected
    )
