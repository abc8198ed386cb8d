"""Tests for the offer fact table and its enrichment from other systems."""

from decimal import Decimal

from guildhall.models import offer_programs
from guildhall.models.offers import offer_fact, offer_labels
from tests.support.raw_tables import parse_ts
from tests.support.results import assert_rows_equal, collect_by_key


def make_offers(*rows):
    return [
        dict(instance_id=offer_id, **row) for offer_id, row in enumerate(rows, start=1)
    ]


def test_job_type_and_amounts_are_derived_from_offer_terms(spark, raw):
    # The last two JSON strings are intentionally malformed.
    payloads = [
        '{"milestoneTerms":null,"hourlyTerms":{"rate":{"amount":"25.555"}}}',
        '{"stipendTerms":{"amount":{"amount":200}}}',
        '{"hourlyTerms":{"rate":{"amount":"to be agreed"}}}',
        '{"hourlyTerms":{"rate":{"amount":1,"amount":2}}}',
        '{"hourlyTerms":{"rate":',
    ]
    facts_df = offer_fact(
        spark,
        raw(offers=make_offers(*(dict(offer_terms=payload) for payload in payloads))),
    )
    assert collect_by_key(
        facts_df, "offer_id", "job_type_name", "hourly_rate", "weekly_payment_amount"
    ) == {
        1: ("Fixed", Decimal("25.56"), 0),
        2: ("Hourly", None, 200),
        3: ("Hourly", None, 0),
        4: (None, None, 0),
        5: (None, None, 0),
    }


def test_response_timestamp_and_visibility_are_derived_from_events(spark, raw):
    events = [
        (1, "ACTIVE", "2023-01-01"),
        (2, "DECLINED", "2023-01-02"),
        (2, "CHANGED", "2023-01-03"),
        (2, "VIEWED", "2023-01-04"),
        (2, "active", "2023-01-05"),
    ]
    source = raw(
        offers=make_offers({}, {}, {}),
        offer_events=[
            dict(offer_instance_id=offer_id, state=state, ts=ts)
            for offer_id, state, ts in events
        ],
    )
    facts = collect_by_key(
        offer_fact(spark, source), "offer_id", "offer_response_ts", "is_visible_offer"
    )
    assert facts == {
        1: (None, True),
        2: (parse_ts("2023-01-03"), False),
        3: (None, False),
    }


def test_standalone_labels_match_persisted_fact_table(spark, raw, target):
    source = raw(
        offers=make_offers(
            dict(delivery_model="CATALOG_PROJECT", traits="PAYROLL"),
            dict(delivery_model="Manage-and-Pay", traits="A,PAYROLL_B"),
            dict(traits="payroll"),
        )
    )
    labels_df = offer_labels(spark, source)
    assert collect_by_key(
        labels_df, "offer_id", "offer_job_subtype", "is_manage_and_pay"
    ) == {
        1: ("CatalogProject", False),
        2: ("Payroll", True),
        3: ("N/A", None),
    }
    offer_fact(spark, source, target)
    stored_df = target.table("offer_fact").read()
    assert_rows_equal(stored_df.select(labels_df.columns), labels_df.collect())
    assert {"title", "previous_instance_id", "vendor_team_id", "modified_ts"} <= set(
        stored_df.columns
    )


def test_invitation_is_counted_once_when_teams_share_legacy_id(spark, raw):
    invitation = dict(company_rid=7, relationship_type="Legacy-BYO")
    source = raw(
        offers=make_offers(
            dict(client_org_id=10, vendor_person_id=1, vendor_team_id=2),
            dict(client_org_id=10, vendor_person_id=2),
            dict(vendor_person_id=1),
        ),
        organizations=[
            dict(uid=uid, legacy_ref=7, top_level_org_uid=top_level_uid)
            for uid, top_level_uid in ((10, 10), (11, 10), (12, None))
        ],
        invitation=[
            dict(invitee_type="Freelancer", person_uid=1, **invitation),
            dict(invitee_type="agency", person_uid=2, org_uid=2, **invitation),
        ],
    )
    flags_df = offer_programs.offer_invitation_flags(spark, source)
    assert_rows_equal(flags_df, [(1, True, 2), (2, False, 0), (3, False, 0)])


def test_invitation_join_does_not_fan_out_when_companies_share_legacy_id(spark, raw):
    # Joining every company to every invitation would produce 900 million rows.
    uids = range(30_000)
    invitation = dict(
        company_rid=7, relationship_type="legacy_byo", invitee_type="freelancer"
    )
    source = raw(
        organizations=[
            dict(uid=uid, legacy_ref=7, top_level_org_uid=uid) for uid in uids
        ],
        invitation=[dict(person_uid=uid, **invitation) for uid in (*uids, 2)],
        offers=make_offers(
            *(dict(client_org_id=5, vendor_person_id=uid) for uid in (1, 2, -1))
        ),
    )
    flags_df = offer_programs.offer_invitation_flags(spark, source)
    assert_rows_equal(flags_df, [(1, True, 1), (2, True, 2), (3, False, 0)])


def test_rate_increase_uses_highest_plan_across_offer_and_contract(spark, raw):
    active_plan = dict(cadence_months=6, deleted=False)
    source = raw(
        offers=make_offers(dict(term_id=50), {}, {}),
        term=[dict(id=50, contract_id=3)],
        rate_plan=[
            dict(id=1, plan_domain="OFFER", domain_id="1", rate=1, **active_plan),
            dict(id=2, plan_domain="CONTRACT", domain_id="2.5", rate=2, **active_plan),
            dict(id=3, plan_domain="OFFER", domain_id=" 2 ", **active_plan),
        ],
    )
    expected = [(1, True, 2, 2, 6), (2, True, 3, 0, 6), (3, False, None, 0, 0)]
    assert_rows_equal(offer_programs.offer_rate_increases(spark, source), expected)


def test_offer_is_billable_when_both_parties_have_accounting_entities(spark, raw):
    parties = dict(client_team_id=10, vendor_person_id=1, vendor_team_id=20)
    source = raw(
        offers=make_offers(
            *(dict(vendor_type=t, **parties) for t in ("FREELANCER", "AGENCY", None))
        ),
        entity=[
            dict(id=1, ae_type="C"),
            dict(id=2, ae_type="V", developer_rid=5),
            dict(id=3, ae_type="V", company_rid=6),
        ],
        entity_owner=[
            dict(entity_id=1, org_uid=10),
            dict(entity_id=2, person_uid=1),
            dict(entity_id=3, org_uid=20),
        ],
    )
    expected = [(1, 1, 2, True), (2, 1, 3, True), (3, 1, None, False)]
    assert_rows_equal(offer_programs.offer_billing_entities(spark, source), expected)


def test_facts_include_program_columns_without_duplicating_offers(spark, raw):
    invitation = dict(
        company_rid=7, invitee_type="freelancer", relationship_type="LEGACY-BYO"
    )
    plan = dict(
        plan_domain="OFFER", domain_id="2", rate=4, cadence_months=6, deleted=False
    )
    source = raw(
        offers=make_offers(
            dict(client_org_id=5, vendor_person_id=9, delivery_model="manage_and_pay"),
            {},
        ),
        organizations=[dict(uid=5, legacy_ref=7, top_level_org_uid=5)],
        invitation=[dict(person_uid=9, **invitation)] * 2,
        rate_plan=[plan, plan],
    )
    facts_df = offer_programs.offer_fact_with_programs(spark, source)
    expected = [(1, True, True, False, 0, 0), (2, False, None, True, 4, 6)]
    assert_rows_equal(facts_df.drop("offer_status_name", "hourly_rate"), expected)
