"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from guildhall.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder := configured_folder or spark.sparkContext.getCheckpointDir():
        return folder
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, parent)


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, valid until the application exits."""
    return f"{_get_application_folder(spark, get_shared_folder(spark))}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write the DataFrame to the shared folder as Parquet and read it back.

    This truncates lineage like ``checkpoint()``. Unlike a checkpoint, the output is compressed,
    supports column pruning and gives the optimizer accurate size statistics. A checkpoint's size
    estimate compounds with every join in an iterative job.
    """
    return _write_and_read_back(df, make_scratch_path(df.sparkSession, label))


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames. Their files are deleted on context exit."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda df: _write_and_read_back(df, f"{folder}/{uuid4().hex}")


@contextmanager
def shuffles_freed_early(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    A chain of materialized steps then needs only as much shuffle space as its largest step.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
