"""Tests that data quality checks accept configurable rules and report a result for each."""

from datetime import timedelta

from guildhall.definitions import load_definition
from guildhall.quality import source_checks
from guildhall.quality.checks import read_rule_results
from guildhall.quality.load_monitoring import check_daily_row_counts
from guildhall.quality.migration import legacy_row_comparison
from guildhall.quality.quarantine import json_quarantine
from guildhall.quality.source_guarantees import check_source_guarantees
from tests.support.raw_tables import parse_ts
from tests.support.results import assert_matches_sql, assert_rows_equal, collect_by_key


def test_not_null_check_reports_all_columns_when_one_fails(spark, raw):
    source = raw(user=[dict(username=""), dict(username=None)])
    result = source_checks.check_not_null(
        spark, source, rules={"user": ["username", "id"], "offers": ["title"]}
    )
    assert collect_by_key(
        result, "column_name", "row_count", "null_count", "passed"
    ) == {
        "username": (2, 1, False),
        "id": (2, 0, True),
        "title": (0, 0, True),
    }


def test_rules_without_violations_are_reported_as_passed(spark, raw, target, caplog):
    source = raw(
        user=[dict(username=name) for name in ("Ann", "ann", None, None)],
        organizations=[dict(uid=uid, legacy_ref=0) for uid in (1, 2)],
    )
    assert_rows_equal(
        source_checks.check_unique_keys(spark, source, target),
        [("user_name", "ann", 2)],
    )
    passed_by_rule = collect_by_key(
        read_rule_results(target, "check_unique_keys"), "rule_name", "passed"
    )
    assert passed_by_rule == dict.fromkeys(source_checks.UNIQUE_KEYS, True) | {
        "user_name": False
    }
    assert "user_name failed" in caplog.text


def test_duplicate_ids_are_allowed_only_for_identical_event_rows(spark, raw):
    def make_event(event_id, user_id):
        return dict(id=event_id, user_id=user_id, loaded_at="2024-05-01")

    source = raw(
        story=[
            make_event(1, 5),
            make_event(1, 5),
            make_event(2, 5),
            make_event(2, None),
            dict(id=3),
        ],
        contracts=[dict(id=contract_id) for contract_id in (1, 1, 1, 2, None, None)],
    )
    result = check_source_guarantees(spark, source)
    assert collect_by_key(result.where("NOT passed"), "rule_name", "violations") == {
        "account_events.id:one_row": 1,
        "account_events.loaded_at:filled": 1,
        "contracts.id:one_row": 1,
        "contracts.id:filled": 2,
    }
    assert_matches_sql(result, load_definition("check_source_guarantees"), source)


def test_range_violation_within_tolerance_passes_but_is_stored(spark, raw, target):
    source = raw(
        hourly_limit=[dict(id=1, weekly_hours=169), *[dict(weekly_hours=168)] * 49],
        rate_plan=[dict(id=2, cadence_months=0), {}, *[dict(cadence_months=1)] * 48],
    )
    passed_by_rule = collect_by_key(
        source_checks.check_value_ranges(spark, source, target), "rule_name", "passed"
    )
    assert passed_by_rule == dict.fromkeys(source_checks.VALUE_RANGES, True) | {
        "cadence": False
    }
    failures_df = target.table("check_value_ranges_failures").read()
    assert collect_by_key(failures_df, "id", "rule_name", "value") == {
        1: ("weekly_hours", 169),
        2: ("cadence", 0),
    }


def test_daily_row_count_is_compared_with_previous_seven_days(spark, raw):
    start = parse_ts("2024-01-01")
    daily_counts = [2] * 7 + [4, 0, 1, 4]
    days = [
        start + timedelta(days=n)
        for n, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    result = check_daily_row_counts(
        spark, raw(story=[dict(loaded_at=day) for day in days])
    )
    verdicts = [row.verdict for row in result.orderBy("load_date").collect()]
    assert verdicts == ["no_history"] * 7 + ["ok", "low", "ok", "high"]


def test_malformed_json_is_quarantined_with_reason(spark, raw, target):
    # These malformed payloads are synthetic test data.
    terms_errors = {
        '{"a":1,"a":2}': "invalid_json",
        '{"a":NaN}': "invalid_json",
        "null": "wrong_shape",
    }
    location_errors = {"[[1,2,3],]": "invalid_json", '[["CITY"]]': "wrong_shape"}
    payloads = [*terms_errors, "{}", "", None]
    source = raw(
        offers=[
            dict(instance_id=i, offer_terms=payload)
            for i, payload in enumerate(payloads)
        ],
        qualification=[dict(locations=payload) for payload in (*location_errors, "[]")],
    )
    json_quarantine(spark, source, target)
    assert (
        collect_by_key(target.table("json_quarantine").read(), "raw_text", "problem")
        == terms_errors | location_errors
    )


def test_legacy_comparison_publishes_company_match_rate(spark, raw):
    source = raw(
        company=[dict(company_rid=1, title="A"), dict(company_rid=2, title="B")],
        organizations=[dict(uid=10, org_type=1, legacy_ref=1, org_name="A")],
    )
    legacy_row_comparison(spark, source)
    assert (
        spark.table("scratch_legacy_row_comparison_summary").first().matching_share
        == 0.5
    )
