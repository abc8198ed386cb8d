"""Synthetic texts and small tables for testing the corpus operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.operators.frames import create_literal_df
from tests.support.results import assert_rows_equal

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Different seeds produce texts with no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def create_texts_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a ``doc_id``/``text`` DataFrame with extra columns named like an operator's internal ones."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string"), *extra_columns
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add extra columns that the operator under test must not modify."""
    return df.withColumns({name: F.lit("extra") for name in column_names})


def create_corpus_database(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "labels", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{Path(corpus_dir, table)}.parquet'"
        )
    return connection


def assert_matches_corpus_sql(actual_df: DataFrame, sql: str, corpus_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = create_corpus_database(corpus_dir).sql(sql)
    assert actual_df.columns == expected.columns
    assert_rows_equal(actual_df, expected.fetchall())
