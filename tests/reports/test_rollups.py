"""Tests for how reports handle nulls, ties, duplicates and boundaries on handcrafted rows."""

from datetime import date

from guildhall.reports import finance, hiring, identity, users
from tests.support.raw_tables import parse_ts
from tests.support.results import assert_rows_equal

JANUARY = parse_ts("2024-01-31")
MARCH = parse_ts("2024-03-01")


def test_crosswalk_prefers_latest_entity_for_shared_legacy_id(spark, raw):
    source = raw(
        persons=[
            dict(uid=1, legacy_ref=7, legacy_id=""),
            dict(uid=2, legacy_ref=7, legacy_id="Ann", created_on=JANUARY),
            dict(uid=3, legacy_ref=0, legacy_id="ANN", created_on=JANUARY),
        ],
        organizations=[dict(uid=4, legacy_ref=7)],
    )
    assert_rows_equal(
        identity.id_crosswalk(spark, source),
        [
            ("person", 1, "rid", "7", 2, False),
            ("person", 2, "rid", "7", 2, True),
            ("person", 2, "nid", "ann", 2, True),
            ("person", 3, "nid", "ann", 2, False),
            ("organization", 4, "rid", "7", 1, True),
        ],
    )


def test_funnel_counts_opening_once_per_stage_reached(spark, raw):
    source = raw(
        openings=[
            *(
                dict(uid=uid, status="FILLED", created_ts=JANUARY, job_type="x")
                for uid in (1, 2)
            ),
            dict(uid=3, status="CANCELLED"),
            dict(uid=4, status="DRAFT"),
        ],
        proposal=[dict(opening_uid=uid) for uid in (1, 1, 4)],
        offers=[
            dict(instance_id=i, job_posting_uid=uid) for i, uid in enumerate((1, 2, 2))
        ],
        offer_events=[
            dict(offer_instance_id=i, state=state)
            for i, state in enumerate(("accepted", "ACCEPTED", "ACCEPTED"))
        ],
        contracts=[
            dict(id=1, opening_uid=1, delivery_model="MICRO_PAYMENTS"),
            dict(opening_uid=3),
        ],
    )
    expected = [(date(2024, 1, 1), "x", 2, 1, 2, 1, 0), (None, None, 1, 0, 0, 0, 1)]
    assert_rows_equal(hiring.hiring_funnel(spark, source), expected)


def test_client_summary_uses_latest_non_null_label_and_defaults_counts_to_zero(
    spark, raw
):
    grains = ("client", "client", "team")
    scores = [(1, JANUARY, 1), (2, JANUARY, 2), (1, None, 3), (1, MARCH, None)]
    source = raw(
        organizations=[
            dict(uid=uid, grain_name=grain) for uid, grain in enumerate(grains)
        ],
        openings=[
            dict(uid=i, company_uid=0, created_ts=t)
            for i, t in enumerate((None, JANUARY, MARCH))
        ],
        offers=[
            dict(client_org_id=0, vendor_person_id=vendor) for vendor in (5, 5, None)
        ],
        contracts=[dict(id=i, opening_uid=1) for i in range(2)],
        match_score=[
            dict(opening_uid=o, created_ts=t, pred_label=label)
            for o, t, label in scores
        ],
    )
    expected = [(0, 3, JANUARY, MARCH, 3, 1, 2, 2), (1, 0, None, None, 0, 0, 0, None)]
    assert_rows_equal(hiring.client_activity_summary(spark, source), expected)


def test_only_premium_opening_with_active_ad_is_featured(spark, raw):
    applications = [(0, 7), (0, 7), (0, None), (1, 7), (2, 7)]
    source = raw(
        openings=[
            dict(uid=uid, is_premium=flag)
            for uid, flag in enumerate((True, None, True))
        ],
        ad_status=[
            dict(opening_uid=i, ad_status=s)
            for i, s in enumerate(("ACTIVE", "ACTIVE", "ENDED"))
        ],
        annotation=[
            dict(opening_uid=uid, field_name="OPTINDESCRIPTIONAIV2", field_value=value)
            for uid, value in enumerate(("YES", "yes "))
        ],
        proposal=[
            dict(opening_uid=uid, job_application_uid=a) for uid, a in applications
        ],
        contracts=[dict(id=i, opening_uid=1) for i in range(2)],
    )
    expected = [(None, True, True, 1, 1, 0, 0.0), (None, False, False, 2, 2, 1, 0.5)]
    assert_rows_equal(hiring.featured_post_outcomes(spark, source), expected)


def test_trust_profile_joins_events_on_username_and_ignores_duplicates(spark, raw):
    login = dict(username="ANN", user_id=3, event_code=2)
    verifications = [
        ("PHONE", "PASSED"),
        ("PHONE", "PASSED"),
        ("LIVENESS", "FAILED"),
        (None, "PASSED"),
    ]
    source = raw(
        user=[
            dict(id=i, username=name)
            for i, name in enumerate((None, "Ann", "ann", "bob"))
        ],
        registration=[
            dict(user_id=1, event_code=6, ts=MARCH),
            dict(user_id=2, event_code=2, ts=JANUARY),
        ],
        device=[*[dict(id=1, ts=JANUARY, loc_countrycode="RU", **login)] * 2, login],
        verification=[
            dict(
                username="aNN",
                verification_type=verification_type,
                verification_status=status,
            )
            for verification_type, status in verifications
        ],
    )
    expected = [("ann", 2, MARCH, 2, 1, JANUARY, 1), ("bob", 1, None, 0, 0, None, 0)]
    assert_rows_equal(users.user_trust_profile(spark, source), expected)


def test_retention_counts_calendar_months_and_only_successful_logins(spark, raw):
    logins = [
        (1, JANUARY, 9),
        (1, MARCH, 9),
        (1, MARCH, 9),
        (2, JANUARY, 9),
        (2, MARCH, 8),
    ]
    logins += [(None, MARCH, 9), (3, None, 9), (4, MARCH, None)]
    source = raw(
        request=[
            dict(request_id1=9, success=True),
            dict(request_id=8),
            dict(success=True),
        ],
        story=[
            dict(user_id=user, ts=ts, request_id=request_id, event_code=130)
            for user, ts, request_id in logins
        ],
    )
    expected = [(date(2024, 1, 1), 0, 2, 2, 1.0), (date(2024, 1, 1), 2, 1, 2, 0.5)]
    assert_rows_equal(users.login_retention_cohorts(spark, source), expected)


def test_membership_counts_include_effective_date_and_exclude_expiry_date(spark, raw):
    source = raw(
        membership=[
            dict(id=1, title="Plus", membership_category="paid", membership_fee=10),
            dict(id=2, title="Negotiated"),
            dict(id=3, title="Connects", membership_fee=99),
        ],
        subscription=[
            dict(user_id=1, product_id=1, effective_date="2024-11-01 23:00"),
            dict(
                user_id=1,
                product_id=2,
                effective_date="2024-11-02",
                expiry_date="2025-01-01 23:00",
            ),
            dict(user_id=2, product_id=3, effective_date=JANUARY),
            dict(user_id=3, product_id=1),
        ],
    )
    assert_rows_equal(
        users.monthly_membership_counts(spark, source),
        [
            (date(2024, 11, 1), "paid", 1, 10),
            (date(2024, 12, 1), None, 1, 0),
            (date(2025, 1, 1), "paid", 1, 10),
        ],
    )


def test_fee_revenue_excludes_internal_companies_and_keeps_unmatched_fees(spark, raw):
    fee_fields = dict(
        trx_type="APAdjustment", accounting_subtype="Service Fee", created_ts=JANUARY
    )
    source = raw(
        ledger=[
            dict(term_id=t, amount=a, **fee_fields)
            for t, a in ((1, 10), (1, -3), (2, 50), (9, None))
        ],
        term=[dict(id=i, contract_id=i) for i in (1, 2)],
        contracts=[dict(id=i, opening_uid=i) for i in (1, 2)],
        openings=[dict(uid=i, company_uid=i) for i in (1, 2)],
        organizations=[dict(uid=i, legacy_ref=i) for i in (1, 2)],
        entity=[dict(id=5, company_rid=2), dict(id=6)],
        entity_flag=[dict(entity_id=i, entity_type_flag="I") for i in (5, 6)],
        invoice_address=[
            dict(company_rid=1, country="undated"),
            dict(company_rid=1, country="dated", created_ts=MARCH),
            dict(company_rid=1, country="removed", removed_ts=MARCH),
            dict(company_rid=1, country="personal", developer_rid=4),
            dict(country="nobody's"),
        ],
    )
    expected = [(date(2024, 1, 1), "undated", 2, 7), (date(2024, 1, 1), None, 1, 0)]
    assert_rows_equal(finance.fee_revenue_by_country(spark, source), expected)


def test_billing_is_aggregated_by_latest_label_including_null(spark, raw):
    scores = [(1, JANUARY, 4), (2, JANUARY, 4), (3, JANUARY, 4), (3, MARCH, None)]
    transactions = [
        (1, "APInvoice", -5),
        (1, "APInvoice", None),
        (1, "x", 99),
        (3, "APInvoice", 8),
    ]
    source = raw(
        openings=[dict(uid=uid) for uid in (1, 2, 3, 4)],
        match_score=[
            dict(opening_uid=o, created_ts=t, pred_label=label)
            for o, t, label in scores
        ],
        contracts=[dict(id=i, opening_uid=i) for i in (1, 3)],
        term=[dict(id=i, contract_id=i) for i in (1, 3)],
        ledger=[
            dict(term_id=term, trx_type=trx_type, amount=amount)
            for term, trx_type, amount in transactions
        ],
    )
    assert_rows_equal(
        finance.quality_label_outcomes(spark, source),
        [(4, 2, 1, -5, 0), (None, 2, 1, 8, 8)],
    )
