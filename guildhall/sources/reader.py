"""Access to the raw data by logical name."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from functools import cache
from threading import Lock
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.operators.frames import quoted
from guildhall.session import run_concurrently
from guildhall.sources.locations import open_location
from guildhall.sources.schemas import RAW_TABLES, SOURCE_COLUMN, SOURCE_TO_TABLE


class SourceSchemaError(Exception):
    """Raised when a declared table or column is missing, or a column has the wrong type."""


class Sources:
    """The raw tables at one location: a directory of ``<table>.parquet``, or ``catalog:<schema>``.

    ``sources["offers"]`` is a whole raw table. ``sources["ledger"]`` is one source of a multi-source
    table, with only its own columns. A table's files are listed on first access, so later reads
    see the same rows. With ``checked``, its schema is also validated on first access.
    """

    def __init__(
        self, spark: SparkSession, location: str, checked: bool = False
    ) -> None:
        self.spark = spark
        self._location = open_location(spark, str(location))
        self._checked = checked
        self._as_stored = _memoize_per_table(self._location.read_as_stored)
        self._as_declared = _memoize_per_table(self._read_as_declared)

    def __getitem__(self, name: str) -> DataFrame:
        return _select_source(self._as_declared(SOURCE_TO_TABLE.get(name, name)), name)

    def with_undeclared_columns(self, name: str) -> DataFrame:
        """Read the source, including any table columns that are not in the declared schema."""
        table = SOURCE_TO_TABLE.get(name, name)
        if self._checked:
            _raise_on_schema_mismatches(self._problems(table))
        df = self._as_stored(table)
        declared_cols = RAW_TABLES[table].columns
        return _select_source(
            df, name, [quoted(c) for c in df.columns if c not in declared_cols]
        )

    def restricted(self, conditions: Mapping[str, Column]) -> Self:
        """Return a copy for models to read, with each named raw table filtered by its condition."""

        def with_filter(read: Callable[[str], DataFrame]) -> Callable[[str], DataFrame]:
            return lambda table: read(table).where(conditions.get(table, "true"))

        filtered_sources = copy(self)
        filtered_sources._as_stored = with_filter(self._as_stored)
        filtered_sources._as_declared = with_filter(self._as_declared)
        return filtered_sources

    def files(self, name: str) -> DataFrame:
        """List the ``path`` and ``version`` of each file that may contain rows of the source."""
        return self._location.files(SOURCE_TO_TABLE.get(name, name))

    def in_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the source's rows from the given files."""
        table = SOURCE_TO_TABLE.get(name, name)
        df = self._location.read_files(table, RAW_TABLES[table].columns, paths)
        return _select_source(df, name)

    def sql(self, name: str, with_undeclared_columns: bool = False) -> str:
        """Build a SQL query that reads the source, as of execution time, in any session."""
        df = (
            self.with_undeclared_columns(name)
            if with_undeclared_columns
            else self[name]
        )
        table = self._location.sql_name(SOURCE_TO_TABLE.get(name, name))
        where_clause = (
            f" WHERE {SOURCE_COLUMN} = '{name}'" if name in SOURCE_TO_TABLE else ""
        )
        return f"SELECT {', '.join(map(quoted, df.columns))} FROM {table}{where_clause}"

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table or source as a stream of incoming files."""
        table = SOURCE_TO_TABLE.get(name, name)
        df = self._location.stream(table, RAW_TABLES[table].columns, files_per_batch)
        return _select_source(df, name)

    def verify(self, tables: Iterable[str] = RAW_TABLES) -> None:
        """Validate the schemas, raising ``SourceSchemaError`` with all missing or mistyped columns.

        Without this check Spark would read a missing column as all nulls.
        """
        errors_per_table = run_concurrently(self.spark, self._problems, tables)
        _raise_on_schema_mismatches(
            [error for errors in errors_per_table for error in errors]
        )

    def register(self, prefix: str = "source") -> None:
        """Register every raw table and source as a temp view named ``<prefix>_<name>``."""
        for name in (*RAW_TABLES, *SOURCE_TO_TABLE):
            self[name].createOrReplaceTempView(f"{prefix}_{name}")

    def _read_as_declared(self, table: str) -> DataFrame:
        columns = RAW_TABLES[table].columns
        if not self._checked:
            return self._location.read(table, columns)
        _raise_on_schema_mismatches(self._problems(table))
        return self._as_stored(table).select(*columns)

    def _problems(self, table: str) -> list[str]:
        try:
            return _find_schema_mismatches(table, self._as_stored(table))
        except AnalysisException as error:
            return [f"{table} cannot be read ({error.getCondition()})"]


def _memoize_per_table(read: Callable[[str], DataFrame]) -> Callable[[str], DataFrame]:
    """Memoize each table's DataFrame. Concurrent calls for a table block on the first read."""
    cached_read = cache(read)
    locks = {table: Lock() for table in RAW_TABLES}

    def read_once(table: str) -> DataFrame:
        with locks[table]:
            return cached_read(table)

    return read_once


def _find_schema_mismatches(table: str, df: DataFrame) -> list[str]:
    actual_types = dict(df.dtypes)
    return [
        f"{table}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in RAW_TABLES[table].columns.items()
        if actual_types.get(column) != expected_type
    ]


def _raise_on_schema_mismatches(errors: list[str]) -> None:
    if errors:
        raise SourceSchemaError("; ".join(errors))


def _select_source(
    df: DataFrame, name: str, extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Select one source's rows and columns, or return ``df`` as is if ``name`` is a raw table."""
    if name in RAW_TABLES:
        return df
    table = RAW_TABLES[SOURCE_TO_TABLE[name]]
    source_df = df.where(F.col(SOURCE_COLUMN) == name)
    return source_df.select(*table.shared, *table.sources[name], *extra_columns)
