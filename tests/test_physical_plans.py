"""Tests for the physical plan properties that let models scale to large tables."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from guildhall import Sources
from guildhall.models.directory import ORG_DIRECTORY, PERSON_DIRECTORY
from guildhall.models.logins import device_logins
from guildhall.models.opening_attributes import opening_locations
from guildhall.operators import hot_groups
from guildhall.operators.joins import salted_left_join, join_summary
from guildhall.operators.ranking import get_first_per_key, flag_first
from guildhall.operators.sequences import rank_within
from guildhall.plans.selection import MODELS
from guildhall.quality.source_checks import check_unique_keys
from guildhall.quality.source_guarantees import check_source_guarantees
from guildhall.quality.suite import data_test_run
from tests.support.sessions import count_rows_read, settings

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.name)
def test_model_avoids_python_udfs_cross_joins_and_single_partition(
    spark, sample_dir, plan, model
):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan_text = plan(model.compute(Sources(spark, sample_dir), {}))
    assert re.findall("Python|Cartesian|NestedLoop|SinglePartition", plan_text) == []
    assert plan_text.count("parseJson") <= 1


def test_skew_handling_is_deterministic_for_safe_task_retries(
    spark, crowded, plan, as_if_large
):
    parents_df = spark.range(60_000).selectExpr("id AS key")
    ranked_df = rank_within(crowded, ["key"], ["id"], "rank")
    plan_text = plan(salted_left_join(parents_df, ranked_df, "key", "id"))
    assert "_piece" in plan_text
    assert (
        re.findall(
            r"(?i)\brand\(|sample|monotonically|partition_id|roundrobin", plan_text
        )
        == []
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan):
    plan_text = plan(device_logins(spark, sample_dir).select("id"))
    assert "EqualTo(src,device), EqualTo(event_code,2)" in plan_text
    assert "ReadSchema: struct<id:bigint,src:string,event_code:int>" in plan_text


def test_org_descriptions_are_shuffled_once_and_only_if_needed(spark, sample_dir, plan):
    sources = Sources(spark, sample_dir)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        exchanges = re.findall(
            r"\) Exchange\nInput.*", plan(ORG_DIRECTORY.compute(sources, {}))
        )
        assert (
            sum(
                "description" in columns or "first#" in columns for columns in exchanges
            )
            == 1
        )
        assert "first(" not in plan(PERSON_DIRECTORY.compute(sources, {}))


def test_data_tests_share_activity_log_scan(spark, raw):
    source = raw(story=[{}] * 5_000)
    tests = [check_source_guarantees, check_unique_keys]
    rows_read_separately = sum(
        count_rows_read(spark, partial(test, spark, source)) for test in tests
    )
    assert (
        count_rows_read(spark, lambda: data_test_run(spark, source, tests=tests))
        < rows_read_separately - 4_500
    )


def test_location_lookup_avoids_shuffle(spark, sample_dir, plan):
    assert "hashpartitioning" not in plan(opening_locations(spark, sample_dir))


def test_first_per_key_applies_partial_limit_before_shuffle(crowded, plan):
    assert "row_number(), 1, Partial" in plan(
        get_first_per_key(crowded, ["key"], [F.asc("id")])
    )


def test_ranking_distributes_hot_key_across_partitions(
    crowded, as_if_large, monkeypatch
):
    monkeypatch.setattr(hot_groups, "MAX_CUTS", 500)
    ranked_df = rank_within(crowded, ["key"], ["id"], "rank")
    assert max_partition_fraction(ranked_df.where("rank > 0")) < 0.2


def test_ranking_without_skew_uses_single_shuffle(crowded, plan):
    ranked_df = rank_within(crowded.where("key > 0"), ["key"], ["id"], "rank")
    assert plan(ranked_df).count("hashpartitioning") == 1


def test_flag_first_distributes_hot_key_across_partitions(spark, crowded):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        flagged_df = flag_first(crowded, ["key"], [], ["id"], "is_first")
        assert max_partition_fraction(flagged_df.where("is_first OR key = 0")) < 0.2


def test_salted_join_distributes_hot_key_across_partitions(spark, crowded, as_if_large):
    parents_df = spark.range(60_000).selectExpr("id AS key")
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert (
            max_partition_fraction(salted_left_join(parents_df, crowded, "key", "id"))
            < 0.2
        )


def test_aqe_splits_skewed_partition_in_lookup_join(spark, crowded, as_if_large):
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | skew_join_conf):
        joined_df = join_summary(crowded, crowded.groupBy("key").count(), ["key"])
        assert max_partition_fraction(joined_df.where("count + id > 0")) < 0.2
