"""Generic data quality checks for any DataFrame. They report bad data rather than raising."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.operators.frames import create_literal_df, stack
from guildhall.storage.target import Target

log = logging.getLogger(__name__)


class RuleResult(NamedTuple):
    """The result of one rule. A rule with a tolerance may pass despite having violations."""

    rule_name: str
    violations: int
    passed: bool


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` per ``column_name`` in a single pass."""
    row_count = F.count("*")
    counts = {
        column: {"row_count": row_count, "null_count": row_count - F.count(column)}
        for column in columns
    }
    return df.select(stack("column_name", counts))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, treating nulls as equal."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("occurrences"))
    return key_counts.where(F.col("occurrences") > 1)


def find_unaccepted_values(
    df: DataFrame, accepted: Mapping[str, Iterable[Any]]
) -> DataFrame:
    """Return each column's unaccepted values as ``bad_value`` strings with their ``row_count``."""
    invalid_values = {
        column: {
            "bad_value": F.when(
                ~F.col(column).isin(*values), F.col(column).cast("string")
            )
        }
        for column, values in accepted.items()
    }
    return (
        df.select(stack("column_name", invalid_values))
        .dropna()
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def find_missing_parents(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return each orphaned foreign key as ``missing_id`` with its ``child_rows`` count."""
    return (
        child_df.dropna(subset=foreign_key)
        .groupBy(F.col(foreign_key).alias("missing_id"))
        .agg(F.count("*").alias("child_rows"))
        .join(
            parent_df.select(F.col(key).alias("missing_id")), "missing_id", "left_anti"
        )
    )


def publish_rule_results(
    target: Target, check_name: str, results: Iterable[RuleResult]
) -> None:
    """Log a check's rule results and publish them as the ``<check_name>_verdicts`` view."""
    results = list(results)
    for name, violations, passed in results:
        level, status = (
            (logging.INFO, "passed") if passed else (logging.WARNING, "failed")
        )
        log.log(
            level, "%s: %s %s with %d violations", check_name, name, status, violations
        )
    schema = "rule_name string, violations bigint, passed boolean"
    target.publish_view(
        f"{check_name}_verdicts", create_literal_df(target.spark, results, schema)
    )


def read_rule_results(target: Target, check_name: str) -> DataFrame:
    """Read the rule results from the check's latest run in this session."""
    return target.spark.table(target.view_name(f"{check_name}_verdicts"))


def report_violations(
    target: Target,
    check_name: str,
    violations: DataFrame,
    rule_names: Iterable[str],
    rule: Column | str = "rule_name",
) -> DataFrame:
    """Publish and return a check's violations. A rule passes if it has none."""
    published_df = target.publish_table(check_name, violations)
    counts = dict(published_df.groupBy(rule).count().collect())
    results = [
        RuleResult(name, counts.get(name, 0), name not in counts) for name in rule_names
    ]
    publish_rule_results(target, check_name, results)
    return published_df


def report_summary(
    target: Target,
    check_name: str,
    summary: DataFrame,
    rule: Column | str,
    violations_column: str,
) -> DataFrame:
    """Publish and return a check's summary, which has one row per rule and a ``passed`` flag."""
    published_df = target.publish_table(check_name, summary)
    results = published_df.select(rule, violations_column, "passed").collect()
    publish_rule_results(target, check_name, (RuleResult(*row) for row in results))
    return published_df
