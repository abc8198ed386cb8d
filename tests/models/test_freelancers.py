"""Tests for the freelancer dimension."""

from guildhall.models.freelancers import freelancer_dimension
from tests.support.raw_tables import make_address_key, parse_ts
from tests.support.results import assert_rows_equal


def test_accounts_aggregate_case_insensitively_and_null_keys_do_not_match(
    spark, raw, target
):
    first_ts = parse_ts("2024-01-01")
    last_ts = parse_ts("2024-06-01")
    badge = dict(verification_type="ID_BADGE", verification_status="PASSED")
    source = raw(
        persons=[
            dict(uid=1, legacy_id="Émile", legacy_ref=70),
            dict(uid=2),
            dict(uid=3),
        ],
        organizations=[
            dict(uid=10 + uid, org_type=2, legacy_type=2) for uid in (1, 2, 3)
        ],
        person_orgs=[
            dict(prs_uid=uid, org_uid=10 + uid, is_owner=1, act_status=status)
            for uid, status in ((1, 1), (2, 1), (3, 2))
        ],
        user=[dict(id=5, username="ÉMILE"), dict(id=6, username="émile"), dict(id=7)],
        request=[dict(request_id=1, success=True)],
        story=[
            dict(user_id=user_id, request_id=1, event_code=2, ts=ts)
            for user_id, ts in ((5, first_ts), (6, last_ts), (7, last_ts))
        ],
        verification=[
            dict(username=name, ts=ts, **badge)
            for name, ts in (("ÉMILE", first_ts), ("émile ", last_ts))
        ],
        entity=[
            dict(id=20, ae_type="V", developer_rid=70, username="éMILE", company_rid=1)
        ],
        entity_flag=[dict(entity_id=20, entity_type_flag="I")],
        entity_owner=[dict(entity_id=20, person_uid=1)],
        invoice_address=[dict(developer_rid=rid, country="X") for rid in (70, None)],
        geo_map=[
            dict(lookup_code=make_address_key("X", "", ""), country_code=c)
            for c in ("ZZ", "aa", None)
        ],
    )
    expected = [
        (1, "émile", 11, first_ts, last_ts, None, first_ts, False, True, 20, "ZZ"),
        (2, None, 12, None, None, None, None, False, False, None, None),
    ]
    assert_rows_equal(freelancer_dimension(spark, source, target), expected)
    assert_rows_equal(target.table("freelancer_dimension").read(), expected)
