"""Tests for the client quality mart."""

import pytest

from guildhall.models.client_quality import (
    LABEL_SOURCE,
    VALUE_SOURCE,
    client_quality_mart,
    client_quality_segments,
)
from guildhall.quality.join_audits import unranked_scores
from tests.support.results import collect_by_key

PROJECTED_SEGMENT_TARGET = dict(
    recipient_table="client_dim", recipient_column="projected_client_quality_segment"
)


@pytest.fixture
def source(raw):
    return raw(
        quality_segment=[
            dict(
                quality_value=1,
                title="Low",
                min_value=0,
                max_value=250,
                **PROJECTED_SEGMENT_TARGET
            ),
            dict(
                quality_value=2,
                title="High",
                min_value=250,
                max_value=900,
                **PROJECTED_SEGMENT_TARGET
            ),
            dict(quality_value=1, title="Other set", min_value=0, max_value=900),
        ],
        organizations=[
            dict(uid=10, legacy_ref=7, grain_name="client"),
            dict(uid=11, legacy_ref=8, grain_name="team"),
        ],
        openings=[
            dict(uid=1, company_uid=10, is_fjp=False, created_ts="2023-01-01"),
            dict(uid=2, company_uid=10, is_fjp=True),
            dict(uid=3, company_uid=10, is_fjp=True, created_ts="2024-01-01"),
            dict(uid=4, company_uid=10, created_ts="2024-06-01"),
            dict(uid=5, company_uid=11),
        ],
    )


def test_scores_are_ranked_and_boundary_amount_matches_both_segments(
    spark, raw, source
):
    raw(
        match_score=[
            dict(opening_uid=uid, employer=7, pred_label=1) for uid in (1, 2, 3, 4, 99)
        ],
        value_score=[
            dict(opening_uid=3, dollar_amount=250),
            dict(opening_uid=3, dollar_amount=-1),
            dict(opening_uid=5, dollar_amount=10),
        ],
    )
    mart_df = client_quality_mart(spark, source)
    assert collect_by_key(
        mart_df, "row_rank", "opening_uid", "src_table_name", "quality_segment"
    ) == {
        1: (4, LABEL_SOURCE, "Low"),
        2: (3, VALUE_SOURCE, "Low"),
        3: (3, VALUE_SOURCE, "High"),
        4: (3, LABEL_SOURCE, "Low"),
        5: (2, LABEL_SOURCE, "Low"),
        6: (1, LABEL_SOURCE, "Low"),
    }


def test_segments_use_first_job_post_and_include_unscored_clients(spark, raw, source):
    raw(
        organizations=[dict(uid=12, grain_name="client")],
        value_score=[
            dict(opening_uid=1, dollar_amount=10),
            dict(opening_uid=3, dollar_amount=500),
        ],
    )
    segments_df = client_quality_segments(spark, source)
    assert collect_by_key(segments_df, "company_uid", "quality_segment") == {
        10: "High",
        12: None,
    }


def test_scores_dropped_from_mart_are_reported_once(spark, raw, source):
    raw(
        match_score=[
            dict(id=1, opening_uid=1, employer=7, pred_label=1),
            dict(id=2, opening_uid=1, employer=7, pred_label=9),
            dict(id=3, opening_uid=99),
        ],
        value_score=[dict(id=4, opening_uid=5, dollar_amount=250)],
    )
    reasons = collect_by_key(unranked_scores(spark, source), "score_id", "reason")
    assert reasons == {2: "no_segment", 3: "no_opening", 4: "no_client"}


def test_each_run_overwrites_target_table(spark, raw, source, target):
    for expected_count in (1, 2):
        raw(value_score=[dict(opening_uid=1, dollar_amount=10)])
        client_quality_mart(spark, source, target)
        assert target.table("client_quality_mart").read().count() == expected_count
