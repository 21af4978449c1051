"""Test data builders. Tests specify only the relevant columns; the rest get default values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from seatsweep.policy import SNAPSHOT_RULE
from seatsweep.schema import COST, DATE, SCHEMAS, STORED_TABLES, TEXT, TIME

Record = Mapping[str, Any]

AS_OF = SNAPSHOT_RULE.as_of


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def records(columns: str, *rows: Sequence[Any]) -> list[Record]:
    """Build records from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def values(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Collect rows as tuples in their existing order, with decimals as strings for readability."""
    table = (df.select(columns.split()) if columns else df).toArrow()
    return [
        tuple(str(cell) if isinstance(cell, Decimal) else cell for cell in row.values())
        for row in table.to_pylist()
    ]


def sorted_values(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Return `values` sorted in ascending order, nulls first."""
    return sorted(
        values(df, columns), key=lambda row: [(c is not None, c) for c in row]
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, records(" ".join(schema.names), *rows)), schema
    )


def write_rows(path: Path, name: str, rows: Iterable[Record]) -> None:
    """Write one Parquet file with the schema of the named table or raw input."""
    filled_rows = [
        {**_required_defaults(name, row_number), **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[name], filled_rows), path)


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write every table and raw input to a folder. Omitted tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def _required_defaults(name: str, row_number: int) -> Record:
    """Return valid defaults for the required columns of the table's nth row."""
    if name == "team_roster":
        return {}
    if name not in STORED_TABLES:
        timestamps = {
            field.name: "2024-07-01"
            for field in SCHEMAS[name]
            if field.dataType == TIME
        }
        return {SCHEMAS[name].names[0]: row_number, **timestamps}
    table = STORED_TABLES[name]
    defaults_by_type = {COST: "100.00", DATE: "2023-12-30"}
    return {
        field.name: (
            (field.default or f"{field.name}-{row_number}")
            if field.dtype == TEXT
            else defaults_by_type.get(
                field.dtype,
                row_number if field.name in (table.primary_key, "tool_id") else 1,
            )
        )
        for field in table.fields
        if field.required
    }


def _to_arrow_table(schema: StructType, rows: Sequence[Record]) -> pa.Table:
    def cast_value(value: Any, dtype: Any) -> Any:
        if not isinstance(value, str) or dtype == TEXT:
            return value
        if isinstance(dtype, DecimalType):
            return Decimal(value)
        return date.fromisoformat(value) if dtype == DATE else utc(value)

    assert all(set(row) <= set(schema.names) for row in rows)
    columns = {
        f.name: [cast_value(row.get(f.name), f.dataType) for row in rows]
        for f in schema
    }
    return pa.table(columns, schema=to_arrow_schema(schema))
