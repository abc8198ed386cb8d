"""Tests for staged openings and their derived attributes."""

from decimal import Decimal

from guildhall.models.opening_attributes import (
    opening_ads,
    opening_codes,
    opening_locations,
)
from guildhall.models.openings import ghost_posts, openings_staging, submitted_proposals
from guildhall.sources.schemas import RAW_TABLES
from tests.support.raw_tables import parse_ts
from tests.support.results import assert_rows_equal, collect_by_key


def make_opening(uid, **columns):
    return dict(uid=uid, status="FILLED") | columns


def test_published_openings_are_split_into_staging_and_ghost_posts(spark, raw):
    source = raw(
        openings=[
            make_opening(1, site_source="micro_payments"),
            make_opening(2, site_source="micro_payments", off_the_network=False),
            make_opening(3, site_source="direct_hire", is_hidden=True),
            make_opening(4, site_source="direct_hire", is_hidden=True),
            make_opening(5, site_source="fls-direct-contract"),
            make_opening(6, site_source="direct_hire", is_hidden=False),
            make_opening(7, is_hidden=True),
            make_opening(8, status="DRAFT"),
        ],
        contracts=[
            dict(id=1, opening_uid=3),
            dict(id=2, opening_uid=4, status="ACTIVE", delivery_model="MICRO_PAYMENTS"),
            dict(id=3, opening_uid=7, status="ACTIVE"),
            dict(id=4, opening_uid=7, status="PAUSED"),
        ],
    )
    staged_statuses = collect_by_key(
        openings_staging(spark, source), "uid", "assignment_status"
    )
    assert staged_statuses == {2: None, 3: None, 6: None, 7: "PAUSED"}
    assert collect_by_key(ghost_posts(spark, source), "uid", "ghost_reason") == {
        1: "off_network_payment",
        4: "hidden_without_hire",
        5: "hidden_without_hire",
    }


def test_staging_view_has_all_attributes_and_one_row_per_distinct_qualification(
    spark, raw
):
    qualification = dict(opening_uid=1, english_proficiency="FLUENT")
    source = raw(
        openings=[make_opening(1, amount="12.345", is_premium=True)],
        qualification=[qualification, qualification]
        + [dict(locations=f'[["CITY",1,"{name}"]]', **qualification) for name in "xy"],
        city=[dict(id=1, latitude=1.5)],
        ad_price=[dict(opening_uid=1, price=30)],
        annotation=[
            dict(opening_uid=1, field_name="OPTINDESCRIPTIONAIV2", field_value="Yes")
        ]
        * 2,
    )
    location_rows = [(1, 3, None, latitude, None, None) for latitude in (None, 1.5)]
    assert_rows_equal(
        openings_staging(spark, source),
        [(*row, "Filled", None, True, False) for row in location_rows],
    )
    view_df = spark.table("scratch_openings_staging")
    assert set(RAW_TABLES["openings"].columns) <= set(view_df.columns)
    assert collect_by_key(
        view_df, "job_location_latitude", "derived_amount", "featured_job_price"
    ) == {
        None: (Decimal("12.35"), 30),
        1.5: (Decimal("12.35"), 30),
    }


def test_location_type_determines_lookup_table(spark, raw):
    # The last JSON string is intentionally truncated.
    payloads = [
        '[["POSTAL_CODE",1,"x"],["CITY",1,"y"]]',
        '[["AREA","1","x"]]',
        '[["CITY",1,"x"]]',
        '[["COUNTRY",1,"x"]]',
        "[]",
        '[["CITY",1,"x"]',
    ]
    source = raw(
        qualification=[
            dict(id=i, locations=payload) for i, payload in enumerate(payloads)
        ],
        postal_code=[dict(id=1, latitude=None, city_id=1)],
        area=[dict(id=1, latitude=2.0)],
        city=[dict(id=1, latitude=3.0, metro_code="M")],
    )
    locations_df = opening_locations(spark, source)
    assert collect_by_key(
        locations_df, "qualification_id", "area_id", "latitude", "metro_code"
    ) == {
        0: (1, None, "M"),
        1: (1, 2.0, None),
        2: (1, 3.0, None),
        3: (1, None, None),
        4: (None, None, None),
        5: (None, None, None),
    }


def test_ad_attributes_are_populated_only_for_premium_openings(spark, raw):
    source = raw(
        openings=[
            make_opening(1, is_premium=True),
            make_opening(2, is_premium=True),
            make_opening(3),
        ],
        ad_price=[
            *(
                dict(opening_uid=uid, price=5, created_ts="2023-01-01")
                for uid in (1, 2, 3)
            ),
            dict(opening_uid=1, price=9),
            dict(opening_uid=2, price=None, created_ts="2023-02-01"),
        ],
        ad_status=[
            dict(opening_uid=1, ad_status="PENDING", created_ts="2023-01-01"),
            dict(opening_uid=1, ad_status="ACTIVE", created_ts="2023-01-02"),
            dict(opening_uid=3, ad_status="ACTIVE", created_ts="2023-01-02"),
        ],
    )
    ads = collect_by_key(
        opening_ads(spark, source), "uid", "featured_job_price", "job_featured_ts"
    )
    assert ads == {1: (5, parse_ts("2023-01-02")), 2: (None, None), 3: (None, None)}


def test_non_numeric_budgets_are_reported(spark, raw, caplog):
    source = raw(
        openings=[
            make_opening(1, amount="", max_amount="lots"),
            make_opening(2, amount="5"),
        ]
    )
    assert collect_by_key(opening_codes(spark, source), "uid", "derived_amount") == {
        1: None,
        2: 5,
    }
    assert_rows_equal(
        spark.table("scratch_unreadable_budgets"), [(1, "max_amount", "lots")]
    )
    assert "1 unreadable budgets" in caplog.text


def test_proposal_pairs_are_deduplicated_including_nulls(spark, raw):
    pairs = [(1, 2), (1, 3), (None, 3), (None, None)]
    rows = [
        dict(draft_proposal_uid=draft, job_application_uid=application)
        for draft, application in pairs
    ]
    assert_rows_equal(submitted_proposals(spark, raw(proposal=rows * 2)), pairs)
