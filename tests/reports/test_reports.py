"""Tests for reports that are best verified on small inputs or have no SQL definition."""

from collections import Counter
from datetime import date

import pytest

from guildhall.reports.finance import contract_fee_periods, rate_increase_schedule
from guildhall.reports.identity import linked_account_groups
from guildhall.reports.users import new_country_logins
from tests.support.graphs import reference_connected_components
from tests.support.results import assert_rows_equal, collect_by_key, create_raw_database


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_linked_accounts_match_reference_connected_components(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    sql = "SELECT prs_uid, org_uid FROM person_orgs WHERE act_status = 1"
    person, org = 0, 1
    edges = [
        ((person, p), (org, o))
        for p, o in create_raw_database(source_dir).sql(sql).fetchall()
    ]
    components = reference_connected_components(edges)
    sizes = Counter(
        (node_type, component) for (node_type, _), component in components.items()
    )
    expected = [
        (uid, component[1], sizes[person, component], sizes[org, component])
        for (node_type, uid), component in components.items()
        if node_type == person
    ]
    assert_rows_equal(linked_account_groups(spark, source_dir), expected)


def test_reverting_to_earlier_fee_starts_new_period(spark, raw):
    fee_fields = dict(
        trx_type="APAdjustment", accounting_subtype="Service Fee", term_id=1
    )
    source = raw(
        term=[dict(id=1, contract_id=9)],
        ledger=[
            dict(
                service_fee_pct=fee,
                amount=amount,
                created_ts="2024-01-01",
                **fee_fields,
            )
            for fee, amount in ((10, 1), (10, 2), (5, None), (10, 4))
        ],
    )
    periods_df = contract_fee_periods(spark, source)
    assert collect_by_key(
        periods_df, "period_number", "service_fee_pct", "previous_fee_pct", "fee_total"
    ) == {
        1: (10, None, 3),
        2: (5, 10, 0),
        3: (10, 5, 4),
    }


def test_due_dates_are_anchored_to_creation_date_and_limited_to_horizon(spark, raw):
    plan_fields = dict(rate=10, deleted=False, created_ts="2024-01-31")
    source = raw(
        rate_plan=[dict(cadence_months=months, **plan_fields) for months in (1, 3)]
    )
    schedule_df = rate_increase_schedule(spark, source, horizon_months=2).drop(
        "plan_id"
    )
    assert_rows_equal(
        schedule_df, [(1, date(2024, 2, 29), 1.1), (2, date(2024, 3, 31), 1.21)]
    )


def test_reports_only_first_login_from_each_additional_country(spark, raw):
    logins = [
        dict(
            id=day,
            username="Ann",
            event_code=2,
            loc_countrycode=code,
            ts=f"2024-01-0{day}",
        )
        for day, code in enumerate(["AA", "BB", "AA", "CC", "BB"], start=1)
    ]
    result = new_country_logins(spark, raw(device=logins * 2))
    assert collect_by_key(result, "id", "previous_countrycode", "countries_before") == {
        2: ("AA", 1),
        4: ("AA", 2),
    }
