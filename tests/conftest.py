import os
import re
from collections import Counter
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

from careledger.operators import skew
from careledger.quality import rules
from careledger.session import build_session, run_concurrently
from careledger.storage.tables import StoredTable
from tests.messy import generate_messy_tables
from tests.oracle import assert_matches_sql
from tests.tables import write_tables
from tests.task_sizes import (
    ROWS_PER_TASK,
    SCAN_BYTES,
    make_skewed_tables,
    count_rows_per_partition,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Physical plan operators that must not appear in queries on large tables.
UNSCALABLE_PLAN_PATTERN = re.compile("CartesianProduct|Broadcast|EvalPython")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with nulls, duplicates, hot keys and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch):
    """Force the large-table code paths: disable broadcast joins and treat every frequent key as hot."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture
def compare_everywhere(
    spark: SparkSession,
    samples: Path,
    messy: str,
    empty: str,
    monkeypatch: pytest.MonkeyPatch,
):
    """Check a query against its reference SQL on the sample, empty and messy datasets, treating the last as large."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)

    def check_dataset(query: Callable, reference_sql: str, source_dir: str) -> None:
        session = spark.newSession()
        if source_dir == messy:
            session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
        result = query(session, source_dir)
        assert_matches_sql(result, reference_sql, source_dir)
        if source_dir == messy:
            assert not UNSCALABLE_PLAN_PATTERN.findall(
                result._jdf.queryExecution().executedPlan().toString()
            )

    def check_all_datasets(query: Callable, reference_sql: str) -> None:
        source_dirs = str(samples / "sf0.01"), messy, empty
        run_concurrently(
            spark,
            *[
                partial(check_dataset, query, reference_sql, source_dir)
                for source_dir in source_dirs
            ],
        )

    return check_all_datasets


@pytest.fixture(scope="session")
def busy_practice(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write skewed tables with valid keys and enough rows to span many small tasks."""
    return write_tables(tmp_path_factory.mktemp("busy"), **make_skewed_tables())


@pytest.fixture
def largest_file(as_if_large, monkeypatch: pytest.MonkeyPatch) -> dict[str, int]:
    """Record the max rows written by one task in each table's latest overwrite. Skip exports, which do not sort."""
    max_rows_by_table: dict[str, int] = {}
    original_replace = StoredTable.replace

    def replace_and_count(table: StoredTable, *args) -> None:
        original_replace(table, *args)
        if Path(table.path).parent.name != "marts":
            files = Path(table.locations()[0].removeprefix("file:")).glob("*.parquet")
            max_rows_by_table[Path(table.path).name] = max(
                pq.read_metadata(file).num_rows for file in files
            )

    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(StoredTable, "replace", replace_and_count)
    return max_rows_by_table


@pytest.fixture
def keys_per_task(as_if_large, monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the number of distinct keys aggregated by each task of a data quality check."""
    distinct_key_counts: list[int] = []
    original_occurrences = rules._occurrences

    def count_and_record(df: DataFrame, column: str) -> DataFrame:
        counts = original_occurrences(df, column)
        distinct_key_counts.extend(
            Counter(counts.select(spark_partition_id()).collect()).values()
        )
        return counts

    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(rules, "_occurrences", count_and_record)
    return distinct_key_counts


@pytest.fixture
def thin_sample(as_if_large, monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the sample fraction so that skew detection misses low-frequency keys, as it does on large tables."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.05)


@pytest.fixture
def largest_scan(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> dict[str, int]:
    """Record the max rows one task read from an input file during each fact table's latest build."""
    max_rows_by_table: dict[str, int] = {}
    original_write = DataFrameWriter.parquet

    def count_and_write(writer: DataFrameWriter, path: str) -> None:
        if fact_match := re.search(r"/core/(fct_\w+)/", path):
            max_rows_by_table[fact_match[1]] = max(
                n
                for file in writer._df.inputFiles()
                for n in count_rows_per_partition(spark.read.parquet(file))
            )
        original_write(writer, path)

    monkeypatch.setattr("careledger.session.SCAN_BYTES", SCAN_BYTES)
    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return max_rows_by_table
