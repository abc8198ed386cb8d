"""The full data test suite, run as a quality gate before a build."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from guildhall.operators.frames import union_tagged
from guildhall.quality import offer_rules, source_checks, source_guarantees
from guildhall.quality.checks import read_rule_results
from guildhall.session import run_concurrently
from guildhall.sources.reader import Sources
from guildhall.storage.scratch import intermediates
from guildhall.storage.target import Target

DATA_TESTS = (
    source_guarantees.check_source_guarantees,
    source_checks.check_relationships,
    source_checks.check_unique_keys,
    source_checks.check_not_null,
    source_checks.check_accepted_values,
    source_checks.check_value_ranges,
    offer_rules.check_offer_rules,
)
# Both tests group the largest tables by id, so they share that aggregation when run together.
_UNIQUENESS_TESTS = {
    source_guarantees.check_source_guarantees,
    source_checks.check_unique_keys,
}


def data_test_run(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    tests: Sequence[Callable[..., DataFrame]] = DATA_TESTS,
) -> DataFrame:
    """Run all data tests and report each rule's violation count and pass/fail status.

    Detailed results are stored in the target, in a table named after each test.
    """
    target = target or Target.scratch(spark)
    grouped_tests = _UNIQUENESS_TESTS if _UNIQUENESS_TESTS <= set(tests) else set()
    tasks = [_test_ids_together] * bool(grouped_tests) + [
        test for test in tests if test not in grouped_tests
    ]
    run_concurrently(spark, lambda task: task(spark, source_dir, target), tasks)
    results = {
        test.__name__: read_rule_results(target, test.__name__) for test in tests
    }
    return target.publish_table(
        "data_test_run", union_tagged(results, "check_name").coalesce(1)
    )


def _test_ids_together(spark: SparkSession, source_dir: str, target: Target) -> None:
    sources = Sources(spark, source_dir)
    with intermediates(spark) as materialize:
        duplicates = {
            table: materialize(source_guarantees.find_duplicate_ids(sources, table))
            for table in source_guarantees.AT_LEAST_ONCE_TABLES
        }
        run_concurrently(
            spark,
            lambda test: test(spark, source_dir, target, known_repeats=duplicates),
            _UNIQUENESS_TESTS,
        )
