"""Test that full table scans use small input partitions, so each task's shuffle data fits in memory."""

from threading import Event

import pyarrow.parquet as pq
import pytest

from careledger import registry
from careledger.plans.reporting import FACT
from careledger.session import (
    SCAN_BYTES,
    MAX_PARTITION_BYTES_KEY,
    run_concurrently,
    small_scans,
)
from tests.oracle import assert_matches_sql
from tests.tables import write_tables
from tests.task_sizes import MAX_ROWS_PER_TASK, make_skewed_tables

QUERIES = registry.queries()
SQL = registry.get_reference_sql()


def test_dashboard_scans_appointments_in_small_partitions(
    spark, largest_scan, tmp_path
):
    source_dir = write_tables(tmp_path, **make_skewed_tables())
    for file in tmp_path.glob("termin.parquet/*.parquet"):
        pq.write_table(pq.read_table(file), file, row_group_size=100)
    assert_matches_sql(
        QUERIES["refresh_dashboard"](spark, source_dir),
        SQL["refresh_dashboard"],
        source_dir,
    )
    assert 0 < largest_scan[FACT] <= MAX_ROWS_PER_TASK


@pytest.mark.parametrize("chosen", [None, "1g"])
def test_small_scans_respects_session_config_and_restores_it_on_failure(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(MAX_PARTITION_BYTES_KEY, chosen)
    with pytest.raises(OSError), small_scans(session):
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == (chosen or str(SCAN_BYTES))
        raise OSError
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) == chosen


def test_small_scans_stays_active_after_concurrent_job_finishes(spark):
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    def run_first_job() -> None:
        with small_scans(spark):
            first_started.set()
            assert second_started.wait(60)
        first_finished.set()

    def run_second_job() -> str:
        assert first_started.wait(60)
        with small_scans(spark):
            second_started.set()
            assert first_finished.wait(60)
            return spark.conf.get(MAX_PARTITION_BYTES_KEY)

    assert run_concurrently(spark, run_first_job, run_second_job) == [
        None,
        str(SCAN_BYTES),
    ]
