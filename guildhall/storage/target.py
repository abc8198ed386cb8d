"""The target environment that a job publishes to."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from guildhall.storage import files
from guildhall.storage.scratch import make_scratch_path
from guildhall.storage.tables import StagedWrite, StoredTable

ENVIRONMENTS = ("dev", "prod")


@dataclass(frozen=True)
class Target:
    """Publishes files to ``<root>/<environment>/<name>`` and temp views as ``<environment>_<name>``.

    If ``schema`` is set, models and fully overwritten tables are also registered in the catalog as
    ``<schema>_<environment>.<name>``, so later sessions can query them without this library.
    ``prefix`` replaces the environment in temp view names to avoid collisions between roots.
    """

    spark: SparkSession
    root: str
    environment: str = "dev"
    schema: str | None = None
    prefix: str | None = None

    def __post_init__(self) -> None:
        if self.environment not in ENVIRONMENTS:
            raise ValueError(
                f"unknown environment {self.environment!r}; use one of {ENVIRONMENTS}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty target that is deleted on application exit. All jobs default to this."""
        return cls(spark, make_scratch_path(spark, "target"), prefix="scratch")

    def path(self, name: str) -> str:
        """Return the storage path of an output."""
        return f"{self.root.rstrip('/')}/{self.environment}/{name}"

    def view_name(self, name: str) -> str:
        """Return the temp view name of an output."""
        return f"{self.prefix or self.environment}_{name}"

    def catalog_name(self, name: str) -> str:
        """Return the qualified catalog name of an output. Requires ``schema``."""
        return f"{self.schema}_{self.environment}.{name}"

    def table(
        self, name: str, keys: Sequence[str] = (), sorted_by: str | None = None
    ) -> StoredTable:
        """Return a handle to a stored table in this target. The table need not exist yet."""
        return StoredTable(self.spark, self.path(name), keys, sorted_by)

    def table_names(self) -> list[str]:
        """List the names of stored tables with at least one completed commit."""
        names = files.list_names(self.spark, self.path(""))
        return [name for name in names if self.table(name).exists()]

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Register the DataFrame as a temp view without evaluating it."""
        df.createOrReplaceTempView(self.view_name(name))
        return df

    def publish_lasting_view(self, name: str, sql: str) -> None:
        """Create or replace a persistent view in the target's schema."""
        if self._listed_as(name) == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.catalog_name(name)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {sql}")

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the stored table, register it and return the stored data."""
        return self.publish_draft(name, self.table(name).draft(df))

    def publish_draft(self, name: str, staged_write: StagedWrite) -> DataFrame:
        """Commit a staged write, register the table and return the stored data."""
        self.table(name).accept(staged_write)
        if self.schema:
            self._list_table(name, staged_write)
        return self.publish_view(name, staged_write.rows)

    def _list_table(self, name: str, staged_write: StagedWrite) -> None:
        """Point an external table at the commit folder, atomically unless its schema changed."""
        qualified_name = self.catalog_name(name)
        table_type = self._listed_as(name)
        location = self._location(staged_write.commit.path)
        if (
            table_type == "EXTERNAL"
            and self.spark.table(qualified_name).dtypes == staged_write.rows.dtypes
        ):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
            return
        if table_type in ("EXTERNAL", "VIEW"):
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {qualified_name}"
            )
        self.spark.sql(
            f"CREATE TABLE {qualified_name} USING parquet LOCATION {location}"
        )

    def _listed_as(self, name: str) -> str | None:
        """Create the schema if needed and return the catalog table type of ``name``, if any."""
        qualified_name = self.catalog_name(name)
        catalog = self.spark.catalog
        schema = qualified_name.rpartition(".")[0]
        location = self._location(self.path(""))
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
        return (
            catalog.getTable(qualified_name).tableType
            if catalog.tableExists(qualified_name)
            else None
        )

    def _location(self, path: str) -> str:
        escaped = (
            files.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"'{escaped}'"
