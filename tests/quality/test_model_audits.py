"""Tests for the migration audit that reconciles rebuilt models with their legacy tables."""

from collections import Counter

from guildhall.definitions import load_definition
from guildhall.models.model import Model
from guildhall.models.offers import OFFER_FACT
from guildhall.operators.frames import create_literal_df
from guildhall.plans import year_end
from guildhall.plans.build import BuiltModel
from guildhall.plans.selection import MODELS
from guildhall.quality.legacy_outputs import SURROGATE_ID_COLUMNS
from guildhall.quality.model_audits import audit_migration
from tests.support.raw_tables import parse_ts
from tests.support.results import assert_rows_equal, collect_by_key, create_raw_database

SCHEMA = "id int, first string, second string, ts timestamp_ntz"
ROWS = [
    (1, "a", None, parse_ts("2024-01-01")),
    (None, "b", "c", parse_ts("2024-01-01")),
]


def test_sign_off_requires_matching_columns_and_rows(spark, target):
    df = create_literal_df(spark, ROWS, SCHEMA)
    changed_rows = [
        (1, None, "a", ROWS[0][3]),
        (*ROWS[1][:3], parse_ts("2024-01-01 00:00:00.000001")),
    ]
    legacy_tables = {
        "same": df.select("ts", "id", "first"),
        "loaded_earlier": df.selectExpr("*", "ts AS dw_create_ts"),
        "changed": create_literal_df(spark, changed_rows, SCHEMA),
        "repeated": create_literal_df(spark, [*ROWS, ROWS[0]], SCHEMA),
        "retyped": df.selectExpr("string(id) AS id", "first", "1 AS dropped"),
        "nothing_shared": df.selectExpr("id AS other"),
    }
    rebuilt_models = [
        BuiltModel(Model(name, None, key=("id",)), df, 2)
        for name in (*legacy_tables, "new")
    ]
    audit_migration(rebuilt_models, legacy_tables, target)
    audit_df = target.table("model_migration_audit").read()
    assert collect_by_key(
        audit_df, "model_name", "verdict", "lost_columns", "changed_columns"
    ) == {
        "same": ("identical", "", ""),
        "loaded_earlier": ("identical", "", ""),
        "changed": ("rows_differ", "", "first, second, ts"),
        "repeated": ("rows_differ", "", ""),
        "retyped": ("columns_lost", "id, dropped", ""),
        "nothing_shared": ("columns_lost", "other", ""),
        "new": ("no_legacy_table", "", ""),
    }
    signed_off = collect_by_key(
        audit_df.where("signed_off"), "model_name", "matching_share"
    )
    assert signed_off == {"same": 1.0, "loaded_earlier": 1.0}


def test_model_without_key_is_matched_on_entity_id(spark, target):
    schema = "offer_id int, job_type_name string, weekly_payment_amount int"
    df = create_literal_df(
        spark, [(1, "Hourly", 0), (2, "Fixed", 5), (2, "Hourly", 5)], schema
    )
    legacy_tables = {"offer_fact": df.replace(0, None, subset="weekly_payment_amount")}
    audit_df = audit_migration([BuiltModel(OFFER_FACT, df, 3)], legacy_tables, target)
    assert_rows_equal(
        audit_df.select("matching_rows", "changed_columns"),
        [(2, "weekly_payment_amount")],
    )


def test_audit_counts_match_reference_sql_on_sample_data(spark, sample_dir):
    database = create_raw_database(sample_dir)
    expected = {}
    for name in (model.name for model in MODELS):
        rebuilt = database.sql(load_definition(name))
        columns = ", ".join(
            SURROGATE_ID_COLUMNS[name][0] if c == "id" else c for c in rebuilt.columns
        )
        legacy_sql = f"SELECT {columns} FROM '{sample_dir}/legacy_outputs.parquet' WHERE src = '{name}'"
        old, new = Counter(database.sql(legacy_sql).fetchall()), Counter(
            rebuilt.fetchall()
        )
        if name == "device_logins":
            old, new = (
                Counter(row[:-2] for row in rows.elements()) for rows in (old, new)
            )
        expected[name] = (old.total(), new.total(), (old & new).total(), "", old == new)
    audit_df = year_end.model_migration_audit(spark, sample_dir)
    audit_columns = [
        "legacy_rows",
        "rebuilt_rows",
        "matching_rows",
        "lost_columns",
        "signed_off",
    ]
    assert collect_by_key(audit_df, "model_name", *audit_columns) == expected
