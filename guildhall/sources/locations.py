"""Raw table locations: a directory of Parquet data, or a schema in the session's catalog."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from guildhall.sources.schemas import Columns, to_ddl
from guildhall.storage import files

CATALOG_PREFIX = "catalog:"
# Maximum files per micro-batch, so that a stream interrupted during a backlog loses little work.
DEFAULT_FILES_PER_BATCH = 10_000
_GLOB_METACHARACTER = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class ParquetFolder:
    """A location where each table is a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self._path(table))

    def read(self, table: str, columns: Columns) -> DataFrame:
        """Read the given columns lazily. No file is opened until an action runs."""
        return self.spark.read.schema(to_ddl(columns)).parquet(self._path(table))

    def read_as_stored(self, table: str) -> DataFrame:
        """Read with the merged schema of all files, which executors infer from the footers."""
        return self.spark.read.parquet(self._path(table), mergeSchema=True)

    def files(self, table: str) -> DataFrame:
        """List each file's ``path`` and ``version`` (size and mtime) without opening it."""
        files_df = self.spark.read.load(self._path(table), "binaryFile")
        return files_df.selectExpr(
            "path", "length || '@' || unix_millis(modificationTime) AS version"
        )

    def read_files(
        self, table: str, columns: Columns, paths: Sequence[str]
    ) -> DataFrame:
        """Read the given columns from a subset of the table's files."""
        reader = self.spark.read.schema(to_ddl(columns))
        if not files.is_file(self.spark, self._path(table)):
            reader = reader.option("basePath", self._path(table))
        return reader.parquet(
            *(_GLOB_METACHARACTER.sub(r"\\\g<0>", path) for path in paths)
        )

    def sql_name(self, table: str) -> str:
        """Return a SQL identifier for the table that works in any session."""
        return f"parquet.`{files.qualify_path(self.spark, self._path(table))}`"

    def stream(
        self, table: str, columns: Columns, files_per_batch: int | None
    ) -> DataFrame:
        """Read the given columns as a stream."""
        return stream_files(self.spark, self._path(table), columns, files_per_batch)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


@dataclass(frozen=True)
class CatalogSchema:
    """A location where each table is ``<schema>.<table>``, in any format the catalog supports."""

    spark: SparkSession
    schema: str

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(f"{self.schema}.{table}")

    def read(self, table: str, columns: Columns) -> DataFrame:
        """Read the given columns."""
        return self.read_as_stored(table).select(*columns)

    def read_as_stored(self, table: str) -> DataFrame:
        """Read the table with the schema registered in the catalog."""
        return self.spark.read.table(f"{self.schema}.{table}")

    def files(self, table: str) -> DataFrame:
        """List the table as one pseudo-file with a fresh version; catalogs don't track changes."""
        return self.spark.sql(
            "SELECT :table AS path, uuid() AS version", {"table": table}
        )

    def read_files(
        self, table: str, columns: Columns, paths: Sequence[str]
    ) -> DataFrame:
        """Read the given columns from the whole table, ignoring ``paths``."""
        return self.read(table, columns)

    def sql_name(self, table: str) -> str:
        """Return a SQL identifier for the table that works in any session."""
        return f"{self.schema}.{table}"

    def stream(
        self, table: str, columns: Columns, files_per_batch: int | None
    ) -> DataFrame:
        """Read the given columns as a stream."""
        reader = _create_stream_reader(self.spark, files_per_batch)
        return reader.table(f"{self.schema}.{table}").select(*columns)


def open_location(spark: SparkSession, location: str) -> ParquetFolder | CatalogSchema:
    """Resolve ``catalog:<schema>`` as a schema, and anything else as a directory path or URL."""
    if location.startswith(CATALOG_PREFIX):
        return CatalogSchema(spark, location.removeprefix(CATALOG_PREFIX))
    return ParquetFolder(spark, location.rstrip("/"))


def stream_files(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if files.is_file(spark, path):
        # Spark streams only directories and globs, so use a glob that matches just this file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(to_ddl(columns))
        .parquet(path)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores late-arriving files that are over a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", f"{timedelta.max.days}d")
    return reader.option(
        "maxFilesPerTrigger", files_per_batch or DEFAULT_FILES_PER_BATCH
    )
