"""Tests for the login, verification, membership and invitation models."""

from datetime import date, timedelta

from guildhall.functions.times import utc_now
from guildhall.models.invitations import invited_relationships
from guildhall.models.logins import (
    account_login_activity,
    device_logins,
    user_login_dates,
)
from guildhall.models.memberships import active_memberships
from guildhall.models.verifications import email_verified_times, verification_times
from tests.support.raw_tables import parse_ts
from tests.support.results import assert_rows_equal, collect_by_key

JAN = parse_ts("2023-01-01")
FEB = parse_ts("2023-02-01")
MAR = parse_ts("2023-03-01")


def make_users(*names):
    return [
        dict(id=user_id, username=name) for user_id, name in enumerate(names, start=1)
    ]


def test_login_requires_successful_request_on_either_join_key(spark, raw):
    source = raw(
        user=make_users("ann", "ann", "Ann", "bo"),
        request=[
            dict(request_id1=1, success=True),
            dict(request_id=2, request_id1=3, success=True),
            dict(request_id=4, success=False),
            dict(success=True),
        ],
        story=[
            dict(user_id=1, request_id=1, event_code=130, ts=JAN),
            dict(user_id=2, request_id1=2, event_code=2, ts=FEB),
            dict(user_id=3, request_id=1, event_code=2),
            *(
                dict(user_id=4, request_id=key, event_code=2, ts=MAR)
                for key in (3, 4, None)
            ),
        ],
    )
    assert_rows_equal(
        account_login_activity(spark, source),
        [
            (1, "ann", JAN, None, True),
            (2, "ann", FEB, FEB, False),
            (3, "Ann", None, None, False),
        ],
    )
    assert_rows_equal(user_login_dates(spark, source), [("ann", JAN, FEB)])


def test_device_logins_use_given_load_ts_or_current_time(spark, raw):
    source = raw(device=[dict(event_code=2, username=" ZOË"), dict(event_code=1), {}])
    logins_df = device_logins(spark, source, load_ts=MAR)
    assert collect_by_key(logins_df, "username", "dw_create_ts") == {" zoë": MAR}
    load_ts = device_logins(spark, source, load_ts=None).first().dw_create_ts
    assert timedelta(0) <= utc_now() - load_ts < timedelta(minutes=5)


def test_email_verifications_group_usernames_case_insensitively(spark, raw):
    source = raw(
        user=make_users("Zoë", "ZOË", "bo"),
        registration=[
            dict(user_id=1, event_code=2, ts=JAN),
            dict(user_id=1, event_code=1, ts=MAR),
            dict(user_id=2, event_code=6, ts=FEB),
        ],
    )
    assert_rows_equal(email_verified_times(spark, source), [("zoë", FEB)])


def test_later_failure_does_not_override_passed_verification(spark, raw):
    verifications = [
        ("ann", "PASSED", JAN),
        ("ann", "PASSED", FEB + timedelta(microseconds=999_999)),
        ("ann", "FAILED", MAR),
        ("Ann", "FAILED", MAR),
    ]
    source = raw(
        verification=[
            dict(
                username=name,
                verification_type="LIVENESS",
                verification_status=status,
                ts=ts,
            )
            for name, status, ts in verifications
        ]
    )
    timestamps = collect_by_key(
        verification_times(spark, source), "username", "liveness_ts", "realness_ts"
    )
    assert timestamps == {"ann": (FEB, None), "Ann": (None, None)}


def test_selects_most_expensive_unexpired_membership(spark, raw):
    source = raw(
        user=make_users("ann", "bo", "cy", "di-Invalid"),
        membership=[
            dict(id=1, title="Plus", membership_category="paid", membership_fee=100),
            dict(id=2, title="Custom", membership_category="negotiated"),
            dict(
                id=3, title="Connects", membership_category="add-on", membership_fee=900
            ),
        ],
        subscription=[
            dict(user_id=1, product_id=1),
            dict(user_id=1, product_id=2),
            dict(user_id=2, product_id=1, expiry_date="2024-05-02"),
            dict(user_id=2, product_id=3),
            dict(user_id=3, product_id=1, expiry_date="2024-05-01 23:59"),
            dict(user_id=4, product_id=1),
        ],
    )
    active_df = active_memberships(spark, source, as_of=date(2024, 5, 1))
    assert collect_by_key(active_df, "username", "membership_category") == {
        "ann": "negotiated",
        "bo": "paid",
    }


def test_aggregates_invitations_by_company_and_vendor(spark, raw):
    agency = dict(company_rid=7, invitee_type="Agency", person_uid=1, org_uid=2)
    source = raw(
        organizations=[dict(uid=11, legacy_ref=7, top_level_org_uid=10)],
        invitation=[
            dict(relationship_type="legacy-byo", offer_created_ms=1500, **agency),
            dict(relationship_type="legacy_byo", offer_created_ms=-(2**62), **agency),
            dict(relationship_type="referral", offer_created_ms=0, **agency),
            dict(company_rid=7, invitee_type="freelancer", person_uid=1),
            dict(company_rid=7, invitee_type="nobody", relationship_type="legacy_byo"),
        ],
    )
    assert_rows_equal(
        invited_relationships(spark, source),
        [
            ("Agency", 10, 2, None, True, False, parse_ts("1970-01-01 00:00:01.5")),
            ("freelancer", 10, None, 1, None, None, None),
        ],
    )
