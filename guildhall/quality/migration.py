"""Company migration validation: reconcile the legacy table with its replacement."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.operators.comparison import (
    compare_columns,
    compare_rows,
    summarize_comparison,
)
from guildhall.operators.ranking import get_first_per_key
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

log = logging.getLogger(__name__)

COMPANY_KEY = ["company_rid"]
COMPANY_VALUE_COLUMNS = ["title", "country"]


def _get_old_and_new_companies(sources: Sources) -> tuple[DataFrame, DataFrame]:
    """Return the latest record per legacy company, and the organizations that replace them."""
    latest_first = [F.desc_nulls_last("created_ts"), F.desc("id")]
    old_df = get_first_per_key(
        sources["company"].dropna(subset=COMPANY_KEY), COMPANY_KEY, latest_first
    )
    new_df = (
        sources["organizations"]
        .where((F.col("org_type") == 1) & (F.col("legacy_ref") != 0))
        .withColumnsRenamed({"legacy_ref": "company_rid", "org_name": "title"})
    )
    return old_df, new_df


def report_row_comparison(
    old_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    target: Target,
    name: str,
) -> DataFrame:
    """Compare two DataFrames on the given columns, then publish and return the comparison.

    The row match rate is logged and published as the ``<name>_summary`` view.
    """
    published_df = target.publish_table(name, compare_rows(old_df, new_df, columns))
    summary = target.publish_view(f"{name}_summary", summarize_comparison(published_df))
    log.info("%s: %.2f%% of the rows match", name, 100 * summary.first().matching_share)
    return published_df


def legacy_row_comparison(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Compare the legacy company table with its replacement row by row."""
    old_df, new_df = _get_old_and_new_companies(Sources(spark, source_dir))
    columns = COMPANY_KEY + COMPANY_VALUE_COLUMNS
    target = target or Target.scratch(spark)
    return report_row_comparison(
        old_df, new_df, columns, target, "legacy_row_comparison"
    )


def legacy_column_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize per-column differences between the legacy company table and its replacement."""
    old_df, new_df = _get_old_and_new_companies(Sources(spark, source_dir))
    return compare_columns(old_df, new_df, COMPANY_KEY, COMPANY_VALUE_COLUMNS)
