"""Generate small random raw tables with a high proportion of edge cases.

All values are synthetic and sampled from short lists to produce key collisions, timestamp ties and
boundary values. The first value in a list fills about a third of the rows, and about 10% are null.
"""

import json
from datetime import datetime, timedelta
from random import Random
from typing import Any

from guildhall.sources.schemas import FLAG, RAW_TABLES, SOURCE_COLUMN, TIMESTAMP
from tests.support.raw_tables import Row, make_address_key

# IDs are large enough that consecutive values become indistinguishable when cast to double.
_FIRST_ID = 400_000_000_000_000_000
_SMALL_SOURCES = {
    "postal_code",
    "city",
    "area",
    "geo_map",
    "reason",
    "rate_card",
    "membership",
}
_LARGE_SOURCES = {
    "offer_events",
    "person_orgs",
    "ledger",
    "request",
    "story",
    "device",
    "company",
}

_BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 0),
    datetime(2023, 1, 31, 23, 30),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12, 0, 0, 999_999),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 1, 0),
    datetime(2025, 1, 1),
]
_ONE_MICROSECOND = timedelta(microseconds=1)
_TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 10, 30, 60, 90, -30, 1440)
]
_DELAYS = [timedelta(hours=hours) for hours in (0, 0, 0, 1, 24, 168, 700, -1)]

_NAMES = [
    "ann",
    "Ann",
    "ANN",
    "zoë",
    "ZOË",
    "bo",
    " bo",
    "",
    "cyINVALID",
    "di-invalid",
    "ed",
]
_OFFER_STATES = (
    "ACTIVE ACCEPTED DRAFT VIEWED DECLINED WITHDRAWN EXPIRED CANCELED CHANGED".split()
)
_NUMERIC_STRINGS = [
    "100",
    "12.345",
    "-12.345",
    " 7 ",
    "+0.005",
    "",
    " ",
    "1e3",
    "12.",
    "n/a",
    "9" * 31,
]


def _make_terms(terms_type: str, field: str, amount: Any) -> dict[str, Any]:
    return {terms_type: {field: {"amount": amount}}}


_OFFER_TERMS = [
    _make_terms("hourlyTerms", "rate", 25.555),
    _make_terms("hourlyTerms", "rate", "-40.005"),
    _make_terms("hourlyTerms", "rate", "to be agreed"),
    _make_terms("HourlyTerms", "rate", 9),
    _make_terms("milestoneTerms", "budget", "500")
    | _make_terms("hourlyTerms", "rate", 31),
    _make_terms("stipendTerms", "amount", 200.1),
    {"milestoneTerms": None},
    [_make_terms("hourlyTerms", "rate", 1)],
    {},
    None,
]
_MALFORMED_TERMS = [
    "",
    " ",
    '{"hourlyTerms":{',
    "{} x",
    "{},{}",
    '{"hourlyTerms":{"a":1,"a":2}}',
]
_LOCATIONS = [
    [["POSTAL_CODE", 1, "a"]],
    [["POSTAL_CODE", "2", "b"], ["CITY", 1, "c"]],
    [["CITY", 1, "c"]],
    [["AREA", "002", 5]],
    [["COUNTRY", 1, "d"]],
    [["city", 1.5, None]],
    [["CITY"]],
    ["CITY", 1, "c"],
    [],
    {},
]

_VALUES_BY_COLUMN: dict[str, list[Any]] = {
    **dict.fromkeys(("legacy_id", "username"), _NAMES),
    **dict.fromkeys(
        ("legacy_ref", "company_rid", "developer_rid", "employer"), [8, *range(8)]
    ),
    **dict.fromkeys(("request_id", "request_id1"), [*range(30)]),
    **dict.fromkeys(("openings.amount", "max_amount"), _NUMERIC_STRINGS),
    **dict.fromkeys(
        ("offers.state", "offer_events.state"), [*_OFFER_STATES, "active", "accepted"]
    ),
    **dict.fromkeys(
        ("talent_fee_reason", "rate_card.lookup_code"), ["promo", "PROMO", "loyal"]
    ),
    **dict.fromkeys(
        ("min_value", "max_value", "dollar_amount"), [250, 0, 1000, -5, 250.01, 7]
    ),
    **dict.fromkeys(("rate", "rate_percent", "service_fee_pct"), [10, 5, 0, -2.5, 120]),
    **dict.fromkeys(("amount", "membership_fee", "price"), [19.99, 0, -3.5, 100]),
    **dict.fromkeys(("latitude", "longitude"), [1.5, -20.25, 0.0]),
    "country": ["Ruritania", "ruritania", "Elbonia"],
    "state": ["North", ""],
    "city": ["Zenda", " ZENDA ", "é" * 300],
    "zip": ["1234", "😀" * 300],
    "geo_map.lookup_code": [
        make_address_key("Ruritania", state, "Zenda") for state in ("North", "")
    ],
    "title": ["Basic", "Connects", "connects", "", 'a "b", c\r\nd\\', " é😀 "],
    "openings.status": ["FILLED", "CANCELLED", "REQUESTED", "DRAFT", "filled"],
    "status": ["ACTIVE", "CLOSED", "PAUSED", "closed"],
    "grain_name": ["client", "client", "team"],
    "job_type": ["HOURLY", "FIXED_PRICE", "RETAINER", "hourly"],
    "contractor_tier": ["EXPERT", "ENTRY_LEVEL", "INTERMEDIATE", "expert"],
    "engagement_type": ["AS_NEEDED", "FULL_TIME", "PART_TIME", "NOT_SURE"],
    "english_proficiency": ["FLUENT", "BASIC", "CONVERSATIONAL", "NATIVE", "ANY"],
    "site_source": ["desktop", "direct_hire", "fls-direct-contract", "micro_payments"],
    "group_uid": ["700000000000000103", "700000000000000101", "700000000000000107"],
    "field_name": ["optInDescriptionAIv2", "OPTINDESCRIPTIONAIV2", "other"],
    "field_value": ["yes", "Yes", "yes ", "no"],
    "ad_status": ["ACTIVE", "active", "ENDED"],
    "locations": [*map(json.dumps, _LOCATIONS), "", '[["CITY",1', "[] []"],
    "offer_terms": [*map(json.dumps, _OFFER_TERMS), *_MALFORMED_TERMS],
    "source_type": ["JOB_APPLICATION", "CONTRACT_PROPOSAL", "job_application"],
    "vendor_type": ["FREELANCER", "AGENCY", "agency"],
    "traits": ["A,PAYROLL", "payroll", ""],
    "delivery_model": (
        "MARKETPLACE CATALOG_PROJECT TALENT_SCOUT Manage-And-Pay MANAGE_AND_PAY_2 "
        "direct-contract-2 PLATFORM_REMOTE PLATFORM_REMOTE_2 MICRO_PAYMENTS micro_payments"
    ).split(),
    "trx_type": ["APAdjustment", "APAdjustment", "APInvoice"],
    "accounting_subtype": ["Service Fee", "Service Fee", "service fee"],
    "weekly_hours": [40, 0, 168, 169, -1],
    "plan_domain": ["OFFER", "CONTRACT", "offer"],
    "domain_id": [
        f"{_FIRST_ID}",
        f"{_FIRST_ID}.5",
        f" +0{_FIRST_ID + 2}.49 ",
        *_NUMERIC_STRINGS,
    ],
    "cadence_months": [3, 1, 12, 24, 25, 0, -1],
    "deleted": [False, True],
    "ae_type": ["V", "C", "B", "v"],
    "entity_type_flag": ["E", "E", "I", "i"],
    "invitee_type": ["freelancer", "Freelancer", "agency", "AGENCY", "other"],
    "relationship_type": ["legacy_byo", "LEGACY-BYO", "manage_and_pay", "referral"],
    "offer_created_ms": [
        1_700_000_000_123,
        -1,
        0,
        253_402_300_799_999,
        253_402_300_800_000,
    ],
    "event_code": [2, 2, 130, 1, 6],
    "verification_type": "REALNESS LIVENESS ID_BADGE PARTIAL_BADGE IDV_NO_BADGE PHONE".split(),
    "verification_status": ["PASSED", "FAILED", "passed"],
    "recipient_table": ["client_dim", "post_dim"],
    "recipient_column": [
        "projected_client_quality_segment",
        "actual_client_quality_segment",
    ],
    **dict.fromkeys(("org_type", "legacy_type"), [1, 2, 2]),
    "is_owner": [1, 0],
}

# The source each foreign key references. Other foreign keys reference single-source tables.
_FOREIGN_KEY_SOURCES = {"user_id": "user", "entity_id": "entity", "term_id": "term"}
_SMALL_ID_COLUMNS = {"id", "city_id", "product_id", "termination_reason_id"}


def _row_count(source: str) -> int:
    return 6 if source in _SMALL_SOURCES else 300 if source in _LARGE_SOURCES else 80


def _first_id(source: str) -> int:
    for table in RAW_TABLES.values():
        if source in table.sources:
            return _FIRST_ID + 1000 * list(table.sources).index(source)
    return _FIRST_ID


def _candidate_values(source: str, column: str, data_type: str) -> list[Any]:
    if values := _VALUES_BY_COLUMN.get(f"{source}.{column}") or _VALUES_BY_COLUMN.get(
        column
    ):
        return values
    if data_type == "bigint" and column not in _SMALL_ID_COLUMNS:
        start_id = _first_id(_FOREIGN_KEY_SOURCES.get(column, ""))
        return [*range(start_id, start_id + 25), start_id - 1]
    return {FLAG: [True, False], "string": ["a", "b", "B", "é"]}.get(
        data_type, [1, 2, 3, 4, 5]
    )


def _random_value(rng: Random, source: str, column: str, data_type: str) -> Any:
    if rng.random() < (0.5 if column in ("removed_ts", "developer_rid") else 0.1):
        return None
    if data_type == TIMESTAMP:
        return (
            rng.choice(_BASE_TIMESTAMPS)
            + rng.choice(_TIME_OFFSETS)
            + rng.choice((0, 0, 1)) * _ONE_MICROSECOND
        )
    choices = _candidate_values(source, column, data_type)
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _generate_source_rows(rng: Random, table: str, source: str) -> list[Row]:
    schema = RAW_TABLES[table]
    columns = {**schema.shared, **schema.sources.get(source, {})}
    id_columns = {"uid", "id", "instance_id"} & set(schema.shared)
    rows = []
    for row_index in range(_row_count(source)):
        row = {
            name: _random_value(rng, source, name, dtype)
            for name, dtype in columns.items()
        }
        row |= dict.fromkeys(id_columns, _first_id(source) + row_index)
        if schema.sources:
            row[SOURCE_COLUMN] = source
        if "loaded_at" in row:
            delay = rng.choice(_DELAYS) + rng.choice((0, 1)) * _ONE_MICROSECOND
            row["loaded_at"] = (row["ts"] or _BASE_TIMESTAMPS[0]) + delay
        required = {
            "person_orgs": ("prs_uid", "org_uid"),
            "offer_events": ("offer_instance_id",),
        }
        if all(row[name] is not None for name in required.get(table, ())):
            rows.append(row)
    allow_duplicates = table == "account_events" or not id_columns
    return rows + rng.sample(rows, len(rows) // 5) if allow_duplicates else rows


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate rows for every raw table, in random order."""
    rng, tables = Random(seed), {}
    for name, table in RAW_TABLES.items():
        sources = table.sources or [name]
        tables[name] = [
            row
            for source in sources
            for row in _generate_source_rows(rng, name, source)
        ]
        rng.shuffle(tables[name])
    return tables
