"""Tests for service fees and rate increase plans."""

from guildhall.models.contracts import contract_service_fees, rate_increase_plans
from guildhall.reports.finance import service_fee_deviations
from tests.support.results import assert_rows_equal

SERVICE_FEE = dict(trx_type="APAdjustment", accounting_subtype="Service Fee")


def test_service_fee_uses_first_matching_rule(spark, raw):
    higher_fee_opening = dict(opening_uid=1)
    standard_opening = dict(opening_uid=2)
    source = raw(
        openings=[dict(uid=1, group_uid="700000000000000101"), dict(uid=2)],
        contracts=[
            dict(id=1, **higher_fee_opening),
            dict(id=2, **higher_fee_opening),
            dict(id=3, delivery_model="DIRECT_CONTRACT", **higher_fee_opening),
            dict(id=4, delivery_model="direct-contract-2", **standard_opening),
            dict(id=5, delivery_model="Platform Remote", **standard_opening),
            dict(id=6, delivery_model="PLATFORM_REMOTE_2", **standard_opening),
            dict(id=7, opening_uid=99),
        ],
        term=[dict(id=11, contract_id=1), dict(id=12, contract_id=1)],
        ledger=[
            dict(
                term_id=11, service_fee_pct=20, created_ts="2023-01-01", **SERVICE_FEE
            ),
            dict(term_id=12, service_fee_pct=8, created_ts="2023-02-01", **SERVICE_FEE),
            dict(
                term_id=12, service_fee_pct=None, created_ts="2023-03-01", **SERVICE_FEE
            ),
            dict(term_id=12, service_fee_pct=30, **SERVICE_FEE),
        ],
        fee_override=[
            dict(contract_id=1, talent_fee_reason="promo"),
            dict(contract_id=2, talent_fee_reason="promo"),
            dict(contract_id=2, talent_fee_reason="unknown"),
        ],
        rate_card=[dict(lookup_code="promo", rate_percent=3)],
    )
    expected = [(1, 8), (2, 3), (2, 15), (3, 15), (4, 5), (5, 0), (6, 10)]
    assert_rows_equal(contract_service_fees(spark, source), expected)


def test_deviation_is_reported_only_when_charged_fee_matches_no_rule(spark, raw):
    charged_fees = {1: 10, 2: 3, 3: 12, 4: None}
    source = raw(
        openings=[dict(uid=1)],
        contracts=[dict(id=contract_id, opening_uid=1) for contract_id in charged_fees],
        term=[
            dict(id=contract_id, contract_id=contract_id)
            for contract_id in charged_fees
        ],
        ledger=[
            dict(term_id=term_id, service_fee_pct=fee, **SERVICE_FEE)
            for term_id, fee in charged_fees.items()
        ],
        fee_override=[
            dict(contract_id=contract_id, talent_fee_reason=reason)
            for contract_id in (2, 3)
            for reason in ("promo", "unknown")
        ],
        rate_card=[dict(lookup_code="promo", rate_percent=3)],
    )
    assert_rows_equal(service_fee_deviations(spark, source), [(3, 12, 3, 10)])


def test_only_active_plans_with_numeric_domain_id_are_staged(spark, raw):
    active_plan = dict(cadence_months=3, deleted=False)
    source = raw(
        rate_plan=[
            *(
                dict(domain_id=domain_id, **active_plan)
                for domain_id in ("12", "12", "12.7", "abc", "", None)
            ),
            dict(domain_id="1", cadence_months=3),
            dict(domain_id="2", cadence_months=0, deleted=False),
        ]
    )
    assert_rows_equal(
        rate_increase_plans(spark, source).select("domain_id"), [(12,), (12,), (13,)]
    )
