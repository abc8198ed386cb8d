"""Release models using the write-audit-publish pattern."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.times import timestamp
from guildhall.models.client_quality import CLIENT_QUALITY_MART
from guildhall.models.directory import ORG_DIRECTORY, PERSON_DIRECTORY
from guildhall.models.model import Model
from guildhall.models.offers import OFFER_FACT
from guildhall.operators.frames import create_literal_df
from guildhall.session import run_concurrently
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

log = logging.getLogger(__name__)

PASSED = "passed"
WARNED = "warned"
REJECTED = "rejected"
SKIPPED = "skipped"

_REPORT_SCHEMA = (
    "model_name string, violations bigint, outcome string, published_release int, "
    "published_rows bigint"
)


@dataclass(frozen=True)
class ModelTest:
    """A data quality test. Any violation rejects the model or warns, depending on ``severity``."""

    violations: Callable[[DataFrame], DataFrame]
    severity: Literal["error", "warn"] = "error"


def unique(column: str, severity: Literal["error", "warn"] = "error") -> ModelTest:
    """Create a test that reports each duplicated non-null value of ``column``."""
    return ModelTest(
        lambda df: df.dropna(subset=column).groupBy(column).count().where("count > 1"),
        severity,
    )


def not_null(column: str, severity: Literal["error", "warn"] = "error") -> ModelTest:
    """Create a test that reports rows where ``column`` is null."""
    return ModelTest(lambda df: df.where(F.isnull(column)), severity)


RELEASE_TESTS = {
    ORG_DIRECTORY: [unique("org_uid")],
    PERSON_DIRECTORY: [unique("person_id")],
    OFFER_FACT: [unique("offer_id")],
    CLIENT_QUALITY_MART: [not_null("post_date", severity="warn")],
}
# The first release contains the organizations and offers created before this time.
FIRST_RELEASE_CUTOFF = datetime(2024, 10, 1)
_CREATION_TIME_COLUMNS = {"organizations": "created_on", "offers": "created_ts"}


def release_models(
    tests: Mapping[Model, Sequence[ModelTest]],
    sources: Sources,
    target: Target,
    release: int,
) -> DataFrame:
    """Publish each model as a table unless its tests reject it, and return a per-model report.

    A model's files are staged, tested, and published in an atomic commit that also records the
    release number. A rejected model and its downstream models keep their previous release.
    """
    outcomes: dict[Model, str] = {}

    def read_parent(parent: Model) -> DataFrame:
        return (
            target.table(parent.name).read()
            if parent in tests
            else parent.compute(sources, {})
        )

    def release_model(model: Model) -> tuple:
        table = target.table(model.name)
        violation_count = None
        outcome = SKIPPED
        if not any(outcomes.get(ancestor) == REJECTED for ancestor in model.ancestors):
            draft = table.draft(
                model.compute(sources, {}, [*map(read_parent, model.parents)]), release
            )
            violation_count, outcome = _run_model_tests(draft.rows, tests[model])
            if outcome != REJECTED:
                target.publish_draft(model.name, draft)
        outcomes[model] = outcome
        log.info("release %d of %s: %s", release, model.name, outcome)
        published_row_count = table.read().count() if table.exists() else 0
        return (
            model.name,
            violation_count,
            outcome,
            table.last_batch(),
            published_row_count,
        )

    report = []
    for _, level_models in groupby(
        sorted(tests, key=lambda m: m.level), key=lambda m: m.level
    ):
        report += run_concurrently(sources.spark, release_model, list(level_models))
    return create_literal_df(sources.spark, report, _REPORT_SCHEMA)


def _run_model_tests(df: DataFrame, tests: Sequence[ModelTest]) -> tuple[int, str]:
    counts = [test.violations(df).count() for test in tests]
    failed_severities = {
        test.severity for test, count in zip(tests, counts, strict=True) if count
    }
    return sum(counts), (
        REJECTED
        if "error" in failed_severities
        else WARNED if failed_severities else PASSED
    )


def tested_release_run(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    tests: Mapping[Model, Sequence[ModelTest]] = RELEASE_TESTS,
    first_cutoff: datetime | None = FIRST_RELEASE_CUTOFF,
) -> DataFrame:
    """Publish the next release of each model that passes its tests, leaving the others unchanged.

    A target with no releases is first seeded with an untested one as of ``first_cutoff``, if set.
    """
    sources, target = Sources(spark, source_dir), target or Target.scratch(spark)
    release = max(target.table(model.name).next_batch() for model in tests)
    if release == 1 and first_cutoff:
        cutoff_filters = {
            t: F.col(time_col) < timestamp(first_cutoff)
            for t, time_col in _CREATION_TIME_COLUMNS.items()
        }
        release_models(
            dict.fromkeys(tests, ()),
            sources.restricted(cutoff_filters),
            target,
            release,
        )
        release += 1
    return release_models(tests, sources, target, release)
