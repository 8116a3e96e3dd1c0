"""Helpers for building small source tables. Unspecified columns default to null."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from careledger.sources.schemas import SCHEMAS

LOG_START = datetime(2024, 10, 16, tzinfo=UTC)


def day(text: str) -> int:
    """Convert an ISO date to a day number (days since 1801-01-01)."""
    return (date.fromisoformat(text) - date(1801, 1, 1)).days


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def change(change_id: int, op: str, hour: float = 0, **values) -> dict:
    """Build a change log record whose event and arrival times are `hour` hours after `LOG_START`."""
    timestamp = LOG_START + timedelta(hours=hour)
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": timestamp,
        "arrived_at": timestamp,
        **values,
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def table(
    spark: SparkSession, table_name: str, columns: str, *rows: tuple
) -> DataFrame:
    """Build a source DataFrame from space-separated column names and row tuples."""
    return make_dataframe(spark, table_name, make_records(columns, *rows))


def write_tables(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table to the directory. Unspecified tables are written empty."""
    for table_name in SCHEMAS:
        deliver(source_dir, table_name, tables.get(table_name, []))
    return str(source_dir)


def deliver(source_dir: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(source_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def read_stored_text(directory: Path | str) -> str:
    """Read all files under a directory as text, decoding Parquet, to check that a value is never persisted."""
    files = [path for path in Path(directory).rglob("*") if path.is_file()]
    return "".join(
        str(
            pq.read_table(path, partitioning=None).to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
        for path in files
    )
