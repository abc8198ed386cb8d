"""Tests for pass-through views of source tables."""

from pathlib import Path

import pytest

from guildhall.models import copies
from guildhall.sources.schemas import RAW_TABLES, SOURCE_TO_TABLE
from tests.support.raw_tables import write_parquet_file
from tests.support.results import assert_rows_equal


@pytest.mark.parametrize(
    ("job", "source_name"),
    [
        (copies.hourly_limits_copy, "hourly_limit"),
        (copies.legacy_agencies_copy, "agency"),
        (copies.legacy_companies_copy, "company"),
        (copies.catalog_projects_copy, "project"),
    ],
)
def test_view_includes_columns_added_by_schema_evolution(spark, raw, job, source_name):
    source = raw(**{source_name: [dict(id=1)]})
    table = SOURCE_TO_TABLE[source_name]
    new_row = {"id": 2, "src": source_name, "note.text": "new"}
    columns = RAW_TABLES[table].columns | {"note.text": "string"}
    write_parquet_file(Path(source, f"{table}.parquet"), columns, [new_row])
    assert_rows_equal(job(spark, source).select("id"), [(1,), (2,)])
    assert_rows_equal(
        spark.sql(f"SELECT `note.text` FROM scratch_{job.__name__}"),
        [(None,), ("new",)],
    )


def test_agency_view_preserves_legacy_id_column_name(spark, raw):
    copies.legacy_agencies_copy(spark, raw(agency=[dict(id=5)]))
    assert_rows_equal(
        spark.sql("SELECT `Record_ID#` FROM scratch_legacy_agencies_copy"), [(5,)]
    )
