"""Tests for the organization and person directories."""

from guildhall.models.directory import org_directory, person_directory
from tests.support.raw_tables import make_address_key
from tests.support.results import assert_rows_equal, collect_by_key

CLIENT = dict(org_type=1, legacy_type=1)
AGENCY = dict(org_type=1, legacy_type=2)
FREELANCER = dict(org_type=2, legacy_type=2)


def link(person, org, **columns):
    return dict(prs_uid=person, org_uid=org, is_owner=1, act_status=1) | columns


def test_active_owner_takes_precedence_over_newer_inactive_owner(spark, raw):
    source = raw(
        organizations=[dict(uid=10), dict(uid=11), dict(uid=12, legacy_ref=0)],
        persons=[dict(uid=1), dict(uid=2), dict(uid=3)],
        person_orgs=[
            link(1, 10, created_on="2023-01-01"),
            link(2, 10, act_status=2, created_on="2024-01-01"),
            link(3, 10, act_status=None, created_on="2024-06-01"),
            link(99, 11, act_status=2),
        ],
    )
    owners = collect_by_key(
        org_directory(spark, source), "org_uid", "person_id", "is_owner_active"
    )
    assert owners == {10: (1, True), 11: (None, False)}


def test_flags_one_latest_org_per_owner_and_type_including_null_owner(spark, raw):
    source = raw(
        organizations=[
            dict(uid=10, created_on="2023-01-01", **CLIENT),
            dict(uid=11, created_on="2024-01-01", **CLIENT),
            dict(uid=12, **AGENCY),
            dict(uid=20, **CLIENT),
            dict(uid=21, created_on="2023-01-01", **CLIENT),
        ],
        persons=[dict(uid=1)],
        person_orgs=[link(1, 10), link(1, 11, act_status=2), link(1, 12)],
    )
    latest_flags = collect_by_key(
        org_directory(spark, source), "org_uid", "is_latest_org"
    )
    assert latest_flags == {10: True, 11: False, 12: True, 20: False, 21: True}


def test_only_person_directory_matches_mixed_case_legacy_id_to_user(spark, raw):
    source = raw(
        organizations=[dict(uid=10), dict(uid=20)],
        persons=[dict(uid=1, legacy_id="Zoë"), dict(uid=2, legacy_id="bo")],
        person_orgs=[link(1, 10), link(2, 20)],
        user=[
            dict(id=5, username="ZOË"),
            dict(id=6, username="Bo"),
            dict(id=7, username="bo"),
        ],
    )
    accounts_df = org_directory(spark, source).select("person_id", "user_id")
    assert_rows_equal(accounts_df, [(1, None), (2, 6), (2, 7)])
    accounts_df = person_directory(spark, source).select("person_id", "user_id")
    assert_rows_equal(accounts_df, [(1, 5), (2, 6), (2, 7)])


def test_person_directory_joins_latest_default_agency_and_freelancer_account(
    spark, raw
):
    default_membership = dict(is_owner=0, is_default=True)
    source = raw(
        organizations=[
            dict(uid=10, org_name="Old", **AGENCY),
            dict(uid=11, org_name="New", **AGENCY),
            dict(uid=12, org_name="No agency", **CLIENT),
            dict(uid=20, **FREELANCER),
            dict(uid=21, **FREELANCER),
        ],
        persons=[dict(uid=1), dict(uid=2), dict(uid=3)],
        person_orgs=[
            link(1, 10, created_on="2023-01-01", **default_membership),
            link(1, 11, created_on="2023-02-01", **default_membership),
            link(1, 12, created_on="2023-03-01", **default_membership),
            link(1, 20),
            link(2, 21, act_status=2),
        ],
    )
    persons_df = person_directory(spark, source)
    assert collect_by_key(
        persons_df, "person_id", "default_team_name", "company_uid", "is_provider"
    ) == {
        1: ("New", 20, True),
        2: (None, 21, False),
        3: (None, None, False),
    }


def test_views_truncate_long_city_names_but_hash_full_value(spark, raw, target):
    address = dict(country="X", city="😀" * 300)
    source = raw(
        persons=[dict(uid=1, **address)], organizations=[dict(uid=2, **address)]
    )
    person_directory(spark, source, target)
    expected = [("😀" * 255, make_address_key("X", "", "😀" * 300))]
    assert_rows_equal(
        spark.sql("SELECT city, profile_geo_hash FROM dev_person_directory"), expected
    )
    assert_rows_equal(
        spark.sql("SELECT city, org_geo_hash FROM dev_org_directory"), expected
    )
