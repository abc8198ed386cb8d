"""Helpers for writing test rows to raw Parquet tables."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from hashlib import md5
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from guildhall.sources.schemas import (
    RAW_TABLES,
    SOURCE_COLUMN,
    SOURCE_TO_TABLE,
    TIMESTAMP,
    Columns,
)

Row = Mapping[str, Any]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(18,8)": pa.decimal128(18, 8),
}
_id_counter = count(1_000_000)
_file_counter = count()


def parse_ts(text: str) -> datetime:
    """Parse an ISO timestamp without a time zone."""
    return datetime.fromisoformat(text)


def make_address_key(country: str, state: str, city: str) -> str:
    """Return the MD5 lookup key for an address in the address map."""
    return md5(f"{country}~!~{state}~!~{city}".encode()).hexdigest()


def _coerce_value(value: Any, data_type: str) -> Any:
    if value is not None and data_type.startswith("decimal"):
        return Decimal(str(value))
    return (
        parse_ts(value) if data_type == TIMESTAMP and isinstance(value, str) else value
    )


def write_parquet_file(folder: Path, columns: Columns, rows: Iterable[Row]) -> None:
    """Write a new Parquet file to the folder. Columns missing from a row default to null."""
    typed_rows = [
        {name: _coerce_value(value, columns[name]) for name, value in row.items()}
        for row in rows
    ]
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()
    )
    folder.mkdir(parents=True, exist_ok=True)
    name = f"part-{next(_file_counter):06d}.parquet"
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), folder / name)


def deliver(folder: Path, **sources: Iterable[Row]) -> str:
    """Append one file to each raw table with new rows, and create other missing tables empty.

    Rows are passed by source name. Rows of a multi-source table get a unique ID if they have none.
    """
    rows_by_table: dict[str, list[Row]] = {name: [] for name in RAW_TABLES}
    for source, rows in sources.items():
        if source in SOURCE_TO_TABLE:
            rows = [
                {"id": next(_id_counter), SOURCE_COLUMN: source, **row} for row in rows
            ]
        rows_by_table[SOURCE_TO_TABLE.get(source, source)] += rows
    for name, rows in rows_by_table.items():
        table_folder = folder / f"{name}.parquet"
        if rows or not table_folder.exists():
            write_parquet_file(table_folder, RAW_TABLES[name].columns, rows)
    return str(folder)
