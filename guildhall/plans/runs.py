"""Entry points for full refreshes and selective model builds."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from guildhall.operators.frames import create_literal_df
from guildhall.plans.build import build_models
from guildhall.plans.selection import MODELS, select_models
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# User directory and login models, which are refreshed most often.
USER_MODELS = ("+person_directory", "+user_login_dates", "+org_directory")


def full_refresh_run(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    as_of: date | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Build and publish every model, overwriting previous outputs, and return a build report."""
    built = build_models(
        MODELS,
        Sources(spark, source_dir, checked=True),
        target or Target.scratch(spark),
        {"as_of": as_of, "load_ts": load_ts},
    )
    return create_literal_df(
        spark,
        [
            (b.model.name, b.model.layer, b.model.materialized, b.row_count)
            for b in built
        ],
        "model_name string, layer string, materialized string, row_count bigint",
    )


def selected_models_run(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    select: Sequence[str] = USER_MODELS,
    as_of: date | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Build and publish only the selected models, leaving all others untouched."""
    reason_by_model = select_models(select)
    built = build_models(
        reason_by_model,
        Sources(spark, source_dir, checked=True),
        target or Target.scratch(spark),
        {"as_of": as_of, "load_ts": load_ts},
    )
    return create_literal_df(
        spark,
        [
            (b.model.name, reason_by_model[b.model], b.model.level, b.row_count)
            for b in built
        ],
        "model_name string, reason string, build_level int, row_count bigint",
    )
