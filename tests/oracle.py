"""Helpers for comparing a Spark result with reference SQL run by DuckDB on the same files."""

import hashlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careledger.sources.schemas import SCHEMAS


def pseudonym(text: str, charset: str = "UTF-8") -> str:
    return hashlib.sha512(text.encode(charset)).hexdigest()[:32].upper()


def connect(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    connection.create_function(
        "pseudonym", pseudonym, ["VARCHAR", "VARCHAR"], "VARCHAR"
    )
    for table in SCHEMAS:
        path = Path(source_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str | Path) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order. Only floats use a tolerance."""
    with connect(source_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows} on {source_dir}"

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        error_message = f"{field.name} differs on {source_dir}"
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), error_message
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                err_msg=error_message,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), error_message


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]
