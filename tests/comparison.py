"""Helpers to compare Spark results with DuckDB or each other, and to inspect query plans."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from seatsweep.schema import SCHEMAS
from seatsweep.sources.tables import Tables


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(result: pa.Table, sql: str, folder: str | Path) -> None:
    """Assert that schema and rows match the query, in any row order. Floats use a tolerance."""
    actual = _normalise_table(result)
    with connect(folder) as connection:
        expected = _normalise_table(connection.sql(sql).to_arrow_table())
    assert (
        actual.schema == expected.schema
    ), f"\n{actual.schema}\n-- is not --\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for field in actual.schema:
        actual_values, expected_values = (
            actual[field.name].to_pylist(),
            expected[field.name].to_pylist(),
        )
        if pa.types.is_floating(field.type):
            expected_values = [
                pytest.approx(value, rel=1e-9) for value in expected_values
            ]
        for row_index, (value, expected_value) in enumerate(
            zip(actual_values, expected_values)
        ):
            assert (
                value == expected_value
            ), f"{actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"


def assert_same_tables(actual: Tables, expected: Tables) -> None:
    """Assert that all six stored tables have matching schemas and rows."""
    for name, expected_df in expected.stored().items():
        assert _normalise_table(actual.read(name).toArrow()) == _normalise_table(
            expected_df.toArrow()
        ), name


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _normalise_table(table: pa.Table) -> pa.Table:
    def normalise_type(dtype: pa.DataType) -> pa.DataType:
        return pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype

    schema = pa.schema(
        [(field.name, normalise_type(field.type)) for field in table.schema]
    )
    sort_columns = [
        field.name for field in schema if not pa.types.is_floating(field.type)
    ]
    return table.cast(schema).sort_by([(name, "ascending") for name in sort_columns])
