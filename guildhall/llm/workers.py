"""Run the operators' Python functions on executors that may not have this library installed."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import guildhall
from guildhall.storage import files
from guildhall.storage.scratch import make_scratch_path

# Approximate batch size for converting rows to Python objects and returning results to Spark.
BATCH_BYTES = 1 << 21

Batches = Iterator[pa.RecordBatch]


@cache
def _ship_to_executors(context: SparkContext) -> None:
    spark = SparkSession.active()
    package_dir = Path(guildhall.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.qualify_path(
        spark, f"{make_scratch_path(spark, package_dir.name)}.zip"
    )
    files.write_new_file(spark, path, buffer.getvalue())
    context.addPyFile(path)


def ship_library() -> None:
    """Ship the library to the executors once, unless it was already submitted as an archive."""
    _ship_to_executors(SparkSession.active().sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def portions(batch: pa.RecordBatch, size: int = BATCH_BYTES) -> Batches:
    """Split a batch into consecutive slices of at most ``size`` bytes, or of one oversized row."""
    if batch.nbytes > size and len(batch) > 1:
        midpoint = len(batch) // 2
        yield from portions(batch.slice(0, midpoint), size)
        yield from portions(batch.slice(midpoint), size)
    elif len(batch):
        yield batch


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Convert Arrow batches to Python tuples, one slice at a time."""
    for batch in batches:
        for batch_slice in portions(batch):
            yield from zip(
                *(column.to_pylist() for column in batch_slice.columns), strict=True
            )


def rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows into Arrow batches of approximately ``BATCH_BYTES``."""

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)

    variable_width_indices = [
        i for i, dtype in enumerate(schema.types) if not pa.types.is_primitive(dtype)
    ]
    buffer, size, fixed_size = [], 0, 8 * len(schema)
    for row in rows:
        buffer.append(row)
        size += fixed_size
        for index in variable_width_indices:
            size += 0 if row[index] is None else len(row[index])
        if size >= BATCH_BYTES:
            yield build_batch(buffer)
            buffer, size = [], 0
    if buffer:
        yield build_batch(buffer)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    ship_library()
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, transferred in Arrow batches."""
    output_schema = arrow_schema(schema)
    return map_batches(
        df,
        lambda batches: rows_to_batches(func(batches_to_rows(batches)), output_schema),
        schema,
    )


def map_values(
    column: Column | str, func: Callable[[Any], Any], result_type: str
) -> Column:
    """Apply ``func`` to each value of a column using an Arrow UDF."""
    ship_library()
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply_func(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    return apply_func(column)
