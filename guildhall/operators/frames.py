"""Helpers for creating, combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, prepending a tag column that identifies each row's source."""
    return union_all(
        df.select(F.lit(tag).alias(tag_column), "*") for tag, df in dfs.items()
    )


def stack(
    tag_column: str, columns_by_tag: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a ``select`` expression that unpivots to one row per tag, with that tag's columns."""
    structs = [
        F.struct(
            F.lit(tag).alias(tag_column),
            *(c.alias(name) for name, c in columns.items())
        )
        for tag, columns in columns_by_tag.items()
    ]
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def make_unique_column_name(candidate: str, df: DataFrame) -> str:
    """Append underscores to a lowercase name until it does not collide with a column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
