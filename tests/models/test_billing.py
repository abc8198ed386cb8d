"""Tests for accounting entities, entity owners and invoice addresses."""

from guildhall.models.billing import (
    entity_owner_flags,
    internal_accounts,
    invoice_geography,
)
from tests.support.raw_tables import make_address_key
from tests.support.results import assert_rows_equal, collect_by_key


def test_team_rank_is_not_partitioned_by_subtype(spark, raw):
    source = raw(
        entity=[
            dict(id=101, ae_type="V", developer_rid=1, company_rid=1),
            dict(id=102, ae_type="V", company_rid=1),
            dict(id=103, ae_type="V"),
            dict(id=104, ae_type="C"),
        ],
        entity_owner=[
            dict(id=1, entity_id=104, org_uid=10),
            dict(id=2, entity_id=102, org_uid=10, removed_ts="2024-01-01"),
            dict(id=3, entity_id=104, org_uid=20),
            dict(id=4, entity_id=101, org_uid=20),
            dict(id=5, entity_id=103),
            dict(id=6, entity_id=999),
        ],
    )
    owners_df = entity_owner_flags(spark, source)
    assert collect_by_key(
        owners_df, "owner_id", "subtype", "rn_fl", "rn_team", "is_latest"
    ) == {
        1: ("Client", 2, 1, True),
        2: ("Agency", 1, 2, False),
        3: ("Client", 1, 2, False),
        4: ("Freelancer", 1, 1, True),
        5: ("Unknown", 2, 2, False),
        6: ("Unknown", 1, 1, False),
    }
    assert {"created_ts", "removed_ts"} <= set(
        spark.table("scratch_entity_owner_flags").columns
    )


def test_internal_entities_appear_at_company_and_user_grain(spark, raw):
    source = raw(
        entity=[
            dict(id=1, company_rid=7, username="Ann"),
            dict(id=2, username="bo"),
            dict(id=3, company_rid=8),
        ],
        entity_flag=[
            dict(entity_id=entity_id, entity_type_flag=flag)
            for entity_id, flag in ((1, "I"), (1, "I"), (2, "I"), (3, "E"))
        ],
    )
    expected_companies = [("company", 7, None), ("company", None, None)]
    expected_users = [("user", None, "Ann"), ("user", None, "bo")]
    assert_rows_equal(
        internal_accounts(spark, source), expected_companies + expected_users
    )


def test_current_address_is_standardized_when_geo_map_matches(spark, raw):
    source = raw(
        invoice_address=[
            dict(company_rid=1, country="X", city="zenda", created_ts="2023-01-01"),
            dict(
                company_rid=1,
                city="gone",
                created_ts="2024-01-01",
                removed_ts="2024-02-01",
            ),
            dict(company_rid=2, city="undated"),
            dict(company_rid=2, city="dated", created_ts="2024-01-01"),
        ],
        geo_map=[
            dict(lookup_code=make_address_key("X", "", "zenda"), city_name="Zenda")
        ],
    )
    cities = collect_by_key(invoice_geography(spark, source), "client_id", "city_name")
    assert cities == {1: "Zenda", 2: "undated"}
