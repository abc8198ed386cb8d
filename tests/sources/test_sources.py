"""Tests for schema validation, logical source names and reading from paths or a catalog."""

from pathlib import Path

import pytest

from guildhall import Sources
from guildhall.definitions import load_definition
from guildhall.models.verifications import email_verified_times
from guildhall.sources.catalog import source_catalog_load
from guildhall.sources.reader import SourceSchemaError
from guildhall.sources.schemas import RAW_TABLES, SOURCE_COLUMN
from guildhall.streaming.device_logins import device_logins_stream
from tests.support.raw_tables import deliver, write_parquet_file
from tests.support.results import assert_matches_sql, assert_rows_equal, collect_by_key


def test_sources_are_counted_and_registered_by_name(spark, raw):
    source = raw(ledger=[dict(id=1), dict(id=2)], lookups=[dict(src="undeclared")])
    counts = collect_by_key(
        source_catalog_load(spark, source), "source_name", "row_count"
    )
    assert (counts["ledger"], counts["undeclared"], counts["offers"]) == (2, 1, 0)
    assert "term" not in counts
    assert_rows_equal(spark.sql("SELECT id FROM source_ledger"), [(1,), (2,)])


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark, tmp_path):
    contracts_schema = RAW_TABLES["contracts"].columns | {"status": "int"}
    persons_schema = {
        name: dtype
        for name, dtype in RAW_TABLES["persons"].columns.items()
        if name != "zip"
    }
    write_parquet_file(tmp_path / "contracts.parquet", contracts_schema, [])
    write_parquet_file(tmp_path / "persons.parquet", persons_schema, [])
    with pytest.raises(SourceSchemaError) as error:
        source_catalog_load(spark, deliver(tmp_path))
    assert str(error.value) == (
        "persons.zip is missing, expected string; contracts.status is int, expected string"
    )


def test_schema_error_names_missing_table(spark, tmp_path):
    with pytest.raises(SourceSchemaError, match="account_records cannot be read"):
        Sources(spark, str(tmp_path), checked=True)["user"]


def test_batch_jobs_and_streams_read_tables_partitioned_by_source(
    spark, awkward_dir, tmp_path
):
    for table in ("account_events", "account_records"):
        path = str(tmp_path / f"{table}.parquet")
        Sources(spark, awkward_dir)[table].write.partitionBy(SOURCE_COLUMN).parquet(
            path
        )
    for job in (email_verified_times, device_logins_stream):
        assert_matches_sql(
            job(spark, str(tmp_path)), load_definition(job.__name__), awkward_dir
        )


def test_batch_jobs_and_streams_read_from_a_catalog(spark, awkward_dir):
    spark.sql("CREATE SCHEMA marketplace_raw")
    for table in ("account_events", "account_records"):
        path = str(Path(awkward_dir, f"{table}.parquet"))
        spark.catalog.createTable(f"marketplace_raw.{table}", path, "parquet")
    for job in (email_verified_times, device_logins_stream):
        result = job(spark, "catalog:marketplace_raw")
        assert_matches_sql(result, load_definition(job.__name__), awkward_dir)
