"""Temporary changes to the session and to the library's thresholds."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from guildhall.operators import components, hot_groups, ranking


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Change settings of the session, and restore them afterwards."""
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def few_rows_as_many(spark: SparkSession) -> Iterator[None]:
    """Cut even groups of a few rows into pieces, and keep small partitions apart."""
    with (
        settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        patch.multiple(hot_groups, ROWS_PER_PIECE=3, DRAWS_PER_PIECE=2, MAX_CUTS=12),
        patch.multiple(components, EDGES_WORTH_SETTING_ASIDE=3),
        patch.multiple(ranking, HEATS=4),
    ):
        yield


def count_rows_read(spark: SparkSession, work: Callable[[], object]) -> int:
    """Do the work, and count the rows that Spark's tasks read from files meanwhile."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job = context.dagScheduler().numTotalJobs()
    work()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job, context.dagScheduler().numTotalJobs())
    )
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )
