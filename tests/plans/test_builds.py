"""Tests for model selection, build order and failure handling."""

from pathlib import Path

import pytest

from guildhall import Sources, Target
from guildhall.models.model import Model
from guildhall.plans.build import BuildError, build_models
from guildhall.plans.runs import full_refresh_run, selected_models_run
from guildhall.plans.selection import MODELS, UnknownModelError, select_models
from tests.support.results import assert_rows_equal


def get_selection_reasons(*selectors):
    return {model.name: reason for model, reason in select_models(selectors).items()}


def list_view_names(session):
    return {table.name for table in session.catalog.listTables()}


def test_plus_selector_adds_ancestors_without_overriding_explicit_selection():
    assert get_selection_reasons("person_directory") == {"person_directory": "selected"}
    assert get_selection_reasons("+person_directory")["org_directory"] == "ancestor"
    assert (
        get_selection_reasons("+person_directory", "org_directory")["org_directory"]
        == "selected"
    )
    assert (
        get_selection_reasons("org_directory", "+person_directory")["org_directory"]
        == "selected"
    )


def test_marts_and_staging_tags_cover_all_models():
    assert list(get_selection_reasons("tag:marts")) == ["client_quality_mart"]
    assert len(get_selection_reasons("tag:staging")) == 21


def test_unknown_model_is_rejected_before_build(spark, awkward_dir, target):
    with pytest.raises(UnknownModelError, match="offer_facts"):
        selected_models_run(spark, awkward_dir, target, ["offer_fact", "offer_facts"])
    assert not Path(target.root).exists()


def test_unselected_upstream_model_is_not_published(spark, awkward_dir):
    session = spark.newSession()
    selected_models_run(session, awkward_dir, select=["user_login_dates"])
    assert list_view_names(session) == {"scratch_user_login_dates"}


def test_full_refresh_overwrites_outputs_in_target_environment(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    prod = Target(session, str(tmp_path), "prod")
    prod.publish_table("offer_fact", session.range(3))
    report = full_refresh_run(session, awkward_dir, prod)
    assert list_view_names(session) == {f"prod_{model.name}" for model in MODELS}
    assert [path.name for path in tmp_path.iterdir()] == ["prod"]
    row_counts = [
        (name, prod.table(name).read().count()) for name in prod.table_names()
    ]
    assert_rows_equal(
        report.where("materialized = 'table'").select("model_name", "row_count"),
        row_counts,
    )


def test_build_reports_failed_model_and_skips_only_downstream_models(
    spark, empty_dir, target
):
    broken = Model(
        "broken", lambda _: spark.sql("SELECT 1 / 0 AS x"), materialized="table"
    )
    child = Model("child", lambda _, df: df, parents=(broken,))
    grandchild = Model("grandchild", lambda _, df: df, parents=(child,))
    independent = Model("sound", lambda _: spark.range(2), materialized="table")
    with pytest.raises(BuildError, match="broken failed") as error:
        build_models(
            [grandchild, child, broken, independent],
            Sources(spark, empty_dir),
            target,
            {},
        )
    assert sorted(error.value.skipped) == ["child", "grandchild"]
    assert target.table_names() == ["sound"]


def test_model_reads_materialized_parent_table(spark, empty_dir, target):
    parent = Model("parent", lambda _: spark.range(2), materialized="table")
    child = Model("child", lambda _, df: df, parents=(parent,))
    for models in ([child, parent], [child]):
        built_model = build_models(models, Sources(spark, empty_dir), target, {})[0]
        assert target.path("parent") in built_model.rows.inputFiles()[0]
