"""Tests that publishing a model release is gated on its data tests."""

from guildhall import Sources
from guildhall.models.model import Model
from guildhall.plans import releases
from guildhall.plans.releases import ModelTest, not_null, release_models, unique
from tests.support.results import assert_rows_equal


def test_rejected_model_and_downstream_model_keep_previous_release(spark, raw, target):
    source = raw(
        persons=[dict(uid=9)],
        organizations=[
            dict(uid=1, created_on="2024-09-30"),
            dict(uid=2, created_on="2024-10-01", legacy_ref=5),
            dict(uid=3),
        ],
        agency=[dict(company_rid=5)] * 3,
        offers=[dict(instance_id=1, created_ts="2024-01-01"), dict(instance_id=2)],
    )
    expected = [
        ("org_directory", 1, "rejected", 1, 1),
        ("person_directory", None, "skipped", 1, 1),
        ("offer_fact", 0, "passed", 2, 2),
        ("client_quality_mart", 0, "passed", 2, 0),
    ]
    assert_rows_equal(releases.tested_release_run(spark, source, target), expected)
    assert_rows_equal(spark.table("dev_org_directory").select("org_uid"), [(1,)])


def test_tested_rows_are_published_only_after_tests_run(spark, empty_dir, target):
    def capture_state(df):
        captured.append((df.collect(), target.table("random").exists()))
        return df.limit(0)

    captured = []
    model = Model(
        "random",
        lambda _: spark.range(3).selectExpr("uuid() AS id", "int(NULL) AS empty"),
    )
    tests = {
        model: [
            ModelTest(capture_state),
            unique("empty"),
            not_null("empty", severity="warn"),
        ]
    }
    report = release_models(tests, Sources(spark, empty_dir), target, release=7)
    assert_rows_equal(report, [("random", 3, "warned", 7, 3)])
    ((tested_rows, was_visible),) = captured
    assert not was_visible
    assert_rows_equal(target.table("random").read(), tested_rows)
