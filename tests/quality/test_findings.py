"""Tests for the output of data quality checks and audits on handcrafted rows."""

from datetime import date

from guildhall.quality import join_audits, source_checks
from guildhall.quality.load_monitoring import source_load_delays
from guildhall.quality.model_audits import model_fan_out
from guildhall.quality.offer_rules import check_offer_rules
from tests.support.raw_tables import make_address_key, parse_ts
from tests.support.results import assert_rows_equal


def test_accepted_values_require_exact_match_and_allow_nulls(spark, raw):
    statuses = ["FILLED", "filled", "filled", "FILLED ", None]
    source = raw(
        openings=[dict(uid=uid, status=status) for uid, status in enumerate(statuses)],
        person_orgs=[dict(act_status=status) for status in (1, 2, 3, None)],
    )
    assert_rows_equal(
        source_checks.check_accepted_values(spark, source),
        [
            ("openings", "status", "filled", 2),
            ("openings", "status", "FILLED ", 1),
            ("person_orgs", "act_status", "3", 1),
        ],
    )


def test_foreign_key_must_exist_in_referenced_source(spark, raw):
    source = raw(
        organizations=[
            dict(uid=1),
            dict(uid=2, parent_uid=1),
            dict(uid=3, parent_uid=9),
        ],
        user=[dict(id=5)],
        agency=[dict(id=6)],
        story=[dict(user_id=5), dict(user_id=None), *[dict(id=1, user_id=6)] * 2],
        ledger=[dict(id=7, term_id=7)],
    )
    expected = [("org_parent", 9, 1), ("activity_user", 6, 2), ("ledger_term", 7, 1)]
    assert_rows_equal(source_checks.check_relationships(spark, source), expected)


def test_offer_rules_report_violations_and_ignore_null_timestamps(spark, raw):
    early, late = "2024-01-01", "2024-01-02"
    source = raw(
        offers=[
            dict(instance_id=1, created_ts=late, modified_ts=early, state="active"),
            dict(instance_id=2, state="Accepted", term_id=8, next_instance_id=3),
            dict(
                instance_id=3,
                state="ACCEPTED",
                term_id=7,
                modified_ts=early,
                next_instance_id=4,
            ),
            dict(
                instance_id=4, state="ACTIVE", created_ts=early, previous_instance_id=3
            ),
        ],
        offer_events=[
            *[dict(offer_instance_id=1, state="EXPIRED", ts=early)] * 2,
            dict(offer_instance_id=4, state="declined", ts=early),
        ],
        term=[dict(id=7)],
        ledger=[dict(id=8)],
    )
    assert_rows_equal(
        check_offer_rules(spark, source),
        [
            (1, "modified_before_created"),
            (1, "event_before_created"),
            (1, "state_behind_events"),
            (2, "accepted_without_terms"),
            (2, "next_not_mirrored"),
        ],
    )


def test_delay_at_threshold_is_not_late_and_negative_delay_rounds_down(spark, raw):
    loaded_at = parse_ts("2024-05-02")
    event_times = [
        "2024-05-01 23:00",
        "2024-05-01",
        "2024-05-01",
        "2024-04-30 23:59:59.5",
        None,
    ]
    source = raw(
        story=[dict(ts=ts, loaded_at=loaded_at) for ts in event_times],
        device=[dict(loaded_at=loaded_at)],
        offer_events=[dict(ts="2024-05-02 00:00:00.5", loaded_at=loaded_at)],
    )
    load_month = date(2024, 5, 1)
    assert_rows_equal(
        source_load_delays(spark, source),
        [
            ("story", load_month, 5, 1, 3, 1, 86_400, loaded_at),
            ("device", load_month, 1, 1, 0, 0, None, loaded_at),
            ("offer_events", load_month, 1, 0, 0, 0, -1, loaded_at),
        ],
    )


def test_addresses_match_exactly_and_duplicate_lookup_codes_do_not_fan_out(spark, raw):
    cities = ["Zenda", "ZENDA", "ZENDA", "Zenda "]
    source = raw(
        persons=[
            dict(uid=uid, country="R", city=city) for uid, city in enumerate(cities)
        ],
        organizations=[dict(uid=1, country="R", state="", city="Zenda")],
        invoice_address=[dict(removed_ts="2024-01-01")],
        geo_map=[dict(lookup_code=make_address_key("R", "", "Zenda"))] * 2,
    )
    expected = [
        ("person", "R", 4, 1, 2),
        ("organization", "R", 1, 1, 0),
        ("invoice", None, 1, 0, 1),
    ]
    assert_rows_equal(join_audits.address_match_coverage(spark, source), expected)


def test_username_audit_reports_missing_ambiguous_and_case_only_matches(spark, raw):
    names = ["sound", "Émile", "twin", "sound ", None]
    source = raw(
        persons=[dict(uid=uid, legacy_id=name) for uid, name in enumerate(names)],
        user=[dict(username=name) for name in ("SOUND", "ÉMILE", "twin", "Twin", None)],
    )
    assert_rows_equal(
        join_audits.username_match_audit(spark, source),
        [
            (1, "Émile", 0, 1, "case_only"),
            (2, "twin", 2, 2, "ambiguous"),
            (3, "sound ", 0, 0, "no_user"),
        ],
    )


def test_band_audit_reports_scores_matching_multiple_or_no_segments(spark, raw):
    recipient_fields = dict(
        recipient_table="client_dim",
        recipient_column="projected_client_quality_segment",
    )
    source = raw(
        quality_segment=[
            dict(quality_value=1, min_value=0, max_value=10, **recipient_fields),
            dict(quality_value=2, min_value=10, max_value=20, **recipient_fields),
            dict(quality_value=3, min_value=20, **recipient_fields),
            dict(quality_value=4, min_value=-99, max_value=99),
        ],
        value_score=[
            dict(id=i, dollar_amount=a) for i, a in enumerate([0, 10, 20, 21, None])
        ],
    )
    expected = [
        (1, None, 10, 2, 1, 2),
        (3, None, 21, 0, None, None),
        (4, None, None, 0, None, None),
    ]
    assert_rows_equal(join_audits.quality_band_audit(spark, source), expected)


def test_fan_out_counts_entities_duplicated_by_joins(spark, raw):
    source = raw(
        organizations=[dict(uid=1, legacy_ref=5), dict(uid=2)],
        agency=[dict(company_rid=5)] * 3,
        persons=[dict(uid=1, legacy_id="a")],
        user=[dict(username="a"), dict(username="A")],
        invoice_address=[{}],
    )
    empty_models = ("openings_staging", "offer_fact", "contract_service_fees")
    assert_rows_equal(
        model_fan_out(spark, source),
        [
            ("org_directory", 2, 4, 1, 3),
            ("person_directory", 1, 2, 1, 2),
            ("invoice_geography", 1, 1, 0, 1),
            *((name, 0, 0, 0, 0) for name in empty_models),
        ],
    )
