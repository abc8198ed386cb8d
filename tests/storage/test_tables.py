"""Table storage: writes are atomic, and replaying a batch is a no-op."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from guildhall import Target
from guildhall.loads.increments import merge_aggregates
from guildhall.operators.frames import create_literal_df
from guildhall.storage import tables
from tests.support.results import assert_rows_equal
from tests.support.sessions import count_rows_read, settings
from tests.support.stops import stop_at_write


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_df(spark, records, "key int, value string")


def test_failed_replace_preserves_existing_data(target, rows):
    target.table("t").replace(rows((1, "old")))
    with stop_at_write("t", 2):
        target.table("t").replace(rows((1, "lost")))
    snapshot_df = target.table("t").read()
    target.table("t").replace(rows((2, "new")).withColumnRenamed("value", "renamed"))
    assert_rows_equal(snapshot_df, [(1, "old")])
    assert_rows_equal(target.table("t").read().select("key", "renamed"), [(2, "new")])
    superseded_df = target.spark.read.parquet(*target.table("t").superseded_folders())
    assert_rows_equal(superseded_df, [(1, "old"), (1, "lost")])


def test_uncommitted_first_write_does_not_create_table(target, rows):
    with stop_at_write("t"):
        target.table("t").replace(rows((1, "lost")))
    assert target.table_names() == []
    with pytest.raises(FileNotFoundError):
        target.table("t").read()


def test_append_preserves_existing_files_and_skips_replayed_batch(target, rows):
    table = target.table("t")
    table.append(rows((1, "a")), batch=0)
    initial_files = {
        path: path.read_bytes() for path in Path(table.path).rglob("*.parquet")
    }
    for _ in range(2):
        table.append(rows((2, "b")), batch=1)
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])
    assert all(path.read_bytes() == content for path, content in initial_files.items())


def test_range_read_scans_only_overlapping_appends(spark, target):
    table = target.table("t", sorted_by="id")
    for batch_id, bounds in enumerate(
        [(-20, -10), (-10, 0), (0, 0), (5, 10), (10, 20)]
    ):
        table.append(spark.range(*bounds), batch_id)
    ranges = [(-12, -11), (9, 10)]
    expected = [(-12,), (-11,), (9,), (10,)]
    assert_rows_equal(table.read_within(ranges), expected)
    assert (
        len({Path(file).parent for file in table.read_within(ranges).inputFiles()}) == 3
    )
    assert_rows_equal(table.read_within([(20, 30)]), [])
    table.compact()
    assert_rows_equal(table.read_within(ranges), expected)


def test_other_sessions_see_latest_committed_version_in_catalog(spark, tmp_path, rows):
    catalog_target = Target(
        spark, str(tmp_path / "with space"), "prod", schema="analytics"
    )
    catalog_target.publish_table("t", rows((1, "old")))
    for value in ("renamed", "new"):
        catalog_target.publish_table(
            "t", rows((2, value)).withColumnRenamed("value", "Record_ID#")
        )
    with stop_at_write("t", 4):
        catalog_target.publish_table("t", rows((3, "lost")))
    result_df = spark.newSession().sql("SELECT key, `Record_ID#` FROM analytics_prod.t")
    assert_rows_equal(result_df, [(2, "new")])


def test_merge_handles_upserts_deletes_and_null_keys(target, rows):
    table = target.table("t", keys=["key"])
    batches = [
        rows((1, "a"), (2, "b"), (None, "c"), (9, None)),
        rows((1, "changed"), (2, None), (3, "added")),
        rows((2, "back"), (3, None), (None, "changed")),
    ]
    for batch_id, df in enumerate(batches):
        table.merge(
            df.selectExpr("*", "value IS NULL AS gone"), batch_id, deleted_flag="gone"
        )
    expected = [(1, "changed"), (2, "back"), (None, "changed")]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(target.table("t").read(), expected)
    keys_df = rows(*((key, "ignored") for key in (2, 2, 3, None, 4)))
    assert_rows_equal(table.read_keys(keys_df), expected[1:])


def test_compaction_preserves_data_and_latest_batch_id(target, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_MERGES", 2)
    table = target.table("t", keys=["key"])
    for batch_id in range(3):
        table.merge(rows((batch_id, "new"), (-1, f"batch {batch_id}")), batch_id)
    assert len(table.superseded_folders()) == 3
    table.merge(rows((-1, "repeated")), batch=2)
    assert_rows_equal(
        table.read(), [(-1, "batch 2"), (0, "new"), (1, "new"), (2, "new")]
    )


def test_small_merge_avoids_full_table_scan_and_rewrite(spark, target, monkeypatch):
    def merge_counts(ids_df):
        counts_df = ids_df.withColumn("n", F.lit(1).cast("long"))
        merge_aggregates(table, counts_df, [F.sum("n").alias("n")], table.next_batch())

    monkeypatch.setattr(tables, "MAX_PENDING_MERGES", 3)
    table = target.table("t", keys=["id"], sorted_by="id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        merge_counts(spark.range(800_000))
    initial_files = set(table.read().inputFiles())
    for _ in range(2 * tables.MAX_PENDING_MERGES):
        assert (
            count_rows_read(
                spark, lambda: merge_counts(spark.range(5, 1_500_000, 500_000))
            )
            < 50_000
        )
    assert initial_files < set(table.read().inputFiles()) and table.superseded_folders()
    assert_rows_equal(
        table.read().where("n > 1"), [(5, 7), (500_005, 7), (1_000_005, 6)]
    )
    assert table.read().count() == 800_001


def test_append_rejects_keyed_table_and_merge_requires_keys(target, rows):
    with pytest.raises(ValueError, match="has keys"):
        target.table("t", keys=["key"]).append(rows(), batch=0)
    with pytest.raises(ValueError, match="no keys"):
        target.table("t").merge(rows(), batch=0)


def test_environments_have_isolated_files_and_views(spark, target, rows):
    target.publish_table("t", rows((1, "dev")))
    Target(spark, target.root, "prod").publish_table("t", rows((1, "prod")))
    assert_rows_equal(target.table("t").read(), [(1, "dev")])
    assert_rows_equal(spark.table("dev_t"), [(1, "dev")])
    assert_rows_equal(spark.table("prod_t"), [(1, "prod")])
    with pytest.raises(ValueError, match="unknown environment"):
        Target(spark, target.root, "../prod")
