"""Tests for views and tables that persist across Spark sessions."""

from datetime import date, datetime, timedelta

import pytest

from guildhall import Sources, Target
from guildhall.definitions import load_definition
from guildhall.functions.times import utc_now
from guildhall.models.copies import catalog_projects_copy
from guildhall.models.logins import device_logins
from guildhall.models.memberships import active_memberships
from guildhall.plans import year_end
from guildhall.plans.build import build_models
from guildhall.plans.resumable import store_models
from guildhall.plans.selection import MODELS, select_models
from guildhall.session import run_concurrently
from tests.support.results import assert_rows_equal, collect_by_key, create_raw_database

VIEWS = [model for model in MODELS if model.materialized == "view"]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_persistent_views_match_their_models(spark, request, tmp_path, tables):
    source_dir = request.getfixturevalue(tables)
    reader_session = spark.newSession()
    target = Target(spark, str(tmp_path), "prod", schema=tables)
    variables = {"as_of": date(2024, 3, 10), "load_ts": datetime(2024, 3, 10, 2, 30)}

    def assert_view_matches(built_model):
        view_df = reader_session.table(target.catalog_name(built_model.model.name))
        assert view_df.dtypes == built_model.rows.dtypes, built_model.model.name
        assert all(
            source_dir in file
            for df in (view_df, built_model.rows)
            for file in df.inputFiles()
        )
        assert_rows_equal(view_df, built_model.rows.collect())

    sources = Sources(spark, source_dir)
    run_concurrently(
        spark,
        assert_view_matches,
        build_models(VIEWS, sources, target, variables, counted=False),
    )


def test_view_tracks_source_until_materialized_and_again_after_rebuild(
    spark, raw, tmp_path
):
    def read_ids():
        return sorted(
            row.id for row in spark.newSession().table(f"shop_dev.{name}").collect()
        )

    target = Target(spark, str(tmp_path), schema="shop")
    name = "catalog_projects_copy"
    catalog_projects_copy(spark, raw(project=[dict(id=1)]), target)
    source = raw(project=[dict(id=2)])
    assert read_ids() == [1, 2]
    store_models(list(select_models([name])), Sources(spark, source), target, "run", {})
    raw(project=[dict(id=3)])
    assert read_ids() == [1, 2]
    catalog_projects_copy(spark, source, target)
    assert read_ids() == [1, 2, 3]


def test_run_without_target_does_not_overwrite_dev_views(spark, raw, target, empty_dir):
    catalog_projects_copy(spark, raw(project=[dict(id=1)]), target)
    catalog_projects_copy(spark, empty_dir)
    assert spark.table("dev_catalog_projects_copy").count() == 1


def test_models_and_views_default_to_current_time(spark, raw, tmp_path):
    start, day = utc_now(), timedelta(days=1)
    source = raw(
        user=[dict(id=1, username="expired"), dict(id=2, username="active")],
        membership=[dict(id=1, title="Plus")],
        subscription=[
            dict(user_id=i, product_id=1, expiry_date=start + (3 * i - 4) * day)
            for i in (1, 2)
        ],
        device=[dict(event_code=2)],
    )
    members_df = active_memberships(
        spark, source, Target(spark, str(tmp_path), schema="today")
    )
    for df in (members_df, spark.newSession().table("today_dev.active_memberships")):
        assert_rows_equal(df.select("username"), [("active",)])
    assert start <= device_logins(spark, source).first().dw_create_ts <= utc_now()


def test_published_catalog_describes_models_in_each_target(spark, awkward_dir):
    catalog_df = year_end.published_catalog(spark, awkward_dir)
    database = create_raw_database(awkward_dir)
    expected = []
    for environment, tag in (("prod", "tag:warehouse"), ("dev", "tag:revenue")):
        for model in select_models([tag]):
            as_of = (
                year_end.AS_OF if environment == "prod" else year_end.HALF_YEAR_AS_OF
            )
            result = database.sql(
                load_definition(model.name).replace(str(year_end.AS_OF), str(as_of))
            )
            rows = result.fetchall()
            for index, column in enumerate(result.columns):
                null_count = sum(row[index] is None for row in rows)
                expected.append(
                    (
                        environment,
                        model.name,
                        column,
                        model.materialized,
                        len(rows),
                        null_count,
                    )
                )
    assert_rows_equal(catalog_df.drop("data_type"), expected)
    plan_columns_df = catalog_df.where("model_name = 'rate_increase_plans'")
    assert (
        collect_by_key(plan_columns_df, "column_name", "data_type")["rate"]
        == "decimal(5,2)"
    )
