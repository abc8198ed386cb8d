"""Audits of the built models: reconciliation with the legacy tables, and join fan-out."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.codes import case_when
from guildhall.models.billing import INVOICE_GEOGRAPHY
from guildhall.models.contracts import CONTRACT_SERVICE_FEES, RATE_INCREASE_PLANS
from guildhall.models.directory import ORG_DIRECTORY, PERSON_DIRECTORY
from guildhall.models.logins import DEVICE_LOGINS
from guildhall.models.model import Model
from guildhall.models.offers import OFFER_FACT
from guildhall.models.openings import OPENINGS_STAGING
from guildhall.operators.comparison import (
    compare_columns,
    compare_rows,
    fingerprint,
    diff_by_checksum,
    summarize_comparison,
)
from guildhall.operators.frames import create_literal_df, quoted, union_all
from guildhall.plans.build import BuiltModel, build_models, read_model
from guildhall.plans.selection import MODELS
from guildhall.quality.legacy_outputs import read_legacy_outputs
from guildhall.session import run_concurrently
from guildhall.sources.reader import Sources
from guildhall.storage.scratch import shuffles_freed_early
from guildhall.storage.target import Target

# Columns that record when and by whom a row was loaded. They differ between loads.
LOAD_AUDIT_COLUMNS = ("dw_create_ts", "dw_create_user_id")

# Maximum concurrent rebuilds or comparisons. Each retains its plans and shuffle files as it runs.
AUDIT_THREADS = 3

# Entity keys of the models whose joins may fan out.
AUDIT_KEYS = {
    ORG_DIRECTORY: ("org_uid",),
    PERSON_DIRECTORY: ("person_id",),
    OPENINGS_STAGING: ("uid",),
    OFFER_FACT: ("offer_id",),
    CONTRACT_SERVICE_FEES: ("contract_id",),
    INVOICE_GEOGRAPHY: ("client_id", "freelancer_id"),
}
# Entity keys of the models with no unique key whose sources already contain duplicates.
_UNJOINED_AUDIT_KEYS = {
    DEVICE_LOGINS: ("id",),
    RATE_INCREASE_PLANS: ("plan_domain", "domain_id"),
}

_FINDINGS_SCHEMA = (
    "model_name string, legacy_rows bigint, rebuilt_rows bigint, matching_rows bigint, "
    "matching_share double, lost_columns string, changed_columns string"
)


def _compare_model(
    legacy_df: DataFrame, rebuilt_df: DataFrame, key: Sequence[str]
) -> tuple[Any, ...]:
    """Return a model's row match statistics, missing or retyped columns, and changed columns."""
    types = dict(rebuilt_df.dtypes)
    is_preserved = {
        c: types.get(c) == dtype
        for c, dtype in legacy_df.drop(*LOAD_AUDIT_COLUMNS).dtypes
    }
    columns, lost_columns = (
        [c for c in is_preserved if is_preserved[c] == flag] for flag in (True, False)
    )
    key = key if set(key) <= set(columns) else ()

    old_df, new_df, equal_rows = diff_by_checksum(
        legacy_df, rebuilt_df, key or columns, columns
    )
    row_hash = fingerprint(old_df, columns).alias("row")
    comparison = compare_rows(old_df.select(row_hash), new_df.select(row_hash), ["row"])
    stats = summarize_comparison(comparison, equal_rows).first()
    value_columns = [column for column in columns if column not in key]
    may_have_changed = key and value_columns and stats.matching_share < 1
    changed_columns = (
        _find_changed_columns(old_df, new_df, key, value_columns)
        if may_have_changed
        else []
    )
    return (*stats, ", ".join(lost_columns), ", ".join(changed_columns))


def _find_changed_columns(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
) -> list[str]:
    """Return the columns that differ between rows with the same key, using null-safe matching.

    Rows are first aggregated to each column's min and max per key, so duplicate keys cause
    neither join fan-out nor false mismatches.
    """
    join_key = fingerprint(old_df, key).alias("_key")
    min_max_exprs = [
        F.expr("array(min({0}), max({0})) AS {0}".format(quoted(c)))
        for c in value_columns
    ]
    old_df, new_df = (
        df.groupBy(join_key).agg(*min_max_exprs) for df in (old_df, new_df)
    )
    outcomes = compare_columns(
        old_df, new_df, ["_key"], value_columns, grouped=True
    ).collect()
    changed_columns = {
        row.column_name for row in outcomes if row.outcome == "different"
    }
    return [column for column in value_columns if column in changed_columns]


def rebuild_for_audit(
    sources: Sources,
    target: Target,
    variables: Mapping[str, Any],
    models: Sequence[Model] = MODELS,
) -> list[BuiltModel]:
    """Materialize the models as tables so that the audited data is retained."""
    table_models = [replace(model, materialized="table") for model in models]
    with shuffles_freed_early(target.spark):
        return build_models(table_models, sources, target, variables, AUDIT_THREADS)


def audit_migration(
    built_models: Sequence[BuiltModel],
    legacy_tables: Mapping[str, DataFrame],
    target: Target,
) -> DataFrame:
    """Compare each rebuilt model with the legacy table of the same name and publish the results.

    A model is signed off if it has every legacy column with the same type, and the same rows
    including duplicates. Extra columns are allowed. Identical tables are detected without
    shuffling their rows. To identify changed columns, rows are matched on the model's key,
    falling back to its entity key.
    """
    entity_keys = {
        model.name: columns
        for model, columns in (AUDIT_KEYS | _UNJOINED_AUDIT_KEYS).items()
    }

    def audit_model(built: BuiltModel) -> tuple[Any, ...]:
        name = built.model.name
        if name not in legacy_tables:
            return (name, None, built.row_count, 0, 0.0, "", "")
        key = built.model.key or entity_keys.get(name, ())
        return (name, *_compare_model(legacy_tables[name], built.rows, key))

    status = case_when(
        [
            (F.isnull("legacy_rows"), "no_legacy_table"),
            (F.col("lost_columns") != "", "columns_lost"),
            (
                F.col("matching_rows") < F.greatest("legacy_rows", "rebuilt_rows"),
                "rows_differ",
            ),
        ],
        otherwise="identical",
    )
    with shuffles_freed_early(target.spark):
        findings = run_concurrently(
            target.spark, audit_model, built_models, AUDIT_THREADS
        )
    findings_df = create_literal_df(target.spark, findings, _FINDINGS_SCHEMA)
    audit_df = findings_df.withColumns(
        {"verdict": status, "signed_off": status == "identical"}
    )
    return target.publish_table("model_migration_audit", audit_df.coalesce(1))


def model_migration_audit(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Compare every rebuilt model with the legacy script's output and sign off those that match."""
    target = target or Target.scratch(spark)
    built_models = rebuild_for_audit(
        Sources(spark, source_dir), target, {"as_of": as_of}
    )
    return audit_migration(
        built_models, read_legacy_outputs(spark, source_dir, built_models), target
    )


def model_fan_out(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Measure how often join fan-out duplicates an organization, person, opening or contract.

    The models keep every lookup match, so summing over a model counts duplicated entities
    more than once.
    """
    sources, target = Sources(spark, source_dir), target or Target.scratch(spark)

    def measure_fan_out(model: Model) -> DataFrame:
        row_count = F.col("count")
        key_counts = (
            read_model(model, sources, target, {}).groupBy(*AUDIT_KEYS[model]).count()
        )
        return key_counts.agg(
            F.lit(model.name).alias("model_name"),
            F.count("*").alias("subjects"),
            F.zeroifnull(F.sum(row_count)).alias("row_count"),
            F.count_if(row_count > 1).alias("repeated_subjects"),
            F.zeroifnull(F.max(row_count)).alias("most_rows"),
        )

    return target.publish_table(
        "model_fan_out", union_all(run_concurrently(spark, measure_fan_out, AUDIT_KEYS))
    )
