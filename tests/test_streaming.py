"""Test that streaming results are unaffected by batch boundaries, duplicate delivery and restarts."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from careledger import registry
from careledger.storage.files import Journal
from careledger.streaming import queries
from careledger.streaming.feeds import read_feed
from careledger.streaming.landing import AppointmentLanding
from careledger.streaming.sinks import RunningTotals
from tests import practice
from tests.messy import generate_messy_tables
from tests.oracle import assert_matches_sql
from tests.tables import (
    change,
    deliver,
    collect_row_counts,
    read_stored_text,
    write_tables,
)

# Number of tables each job commits to per micro-batch.
COMMITS_PER_BATCH = {
    "stream_hourly_quality": 1,
    "stream_monthly_revenue": 2,
    "stream_bookings_by_payer": 2,
    "stream_billing_match": 2,
    "stream_dunning_alerts": 1,
}


class Feeds:
    """Test harness with messy snapshots whose change logs arrive in three parts, out of order and with duplicates."""

    def __init__(self, spark, base_dir, job):
        tables = generate_messy_tables(seed=2)
        self._logs = {
            name: tables.pop(name) for name in list(tables) if name.endswith("_changes")
        }
        self._spark = spark
        self._job = job
        self._state = str(base_dir / "state")
        self._source = write_tables(base_dir / "source", **tables)

    def deliver(self, part):
        for name, rows in self._logs.items():
            deliver(self._source, name, rows[part::3])

    def catch_up(self):
        return registry.queries()[self._job](self._spark, self._source, self._state)

    def assert_current(self):
        assert_matches_sql(
            self.catch_up(), registry.get_reference_sql()[self._job], self._source
        )


@pytest.mark.parametrize(
    ("job", "commits"),
    [
        (job, i + 1)
        for job, num_commits in COMMITS_PER_BATCH.items()
        for i in range(num_commits)
    ],
)
def test_exactly_once_recovery_from_crash_after_any_commit(
    spark, tmp_path, monkeypatch, job, commits
):
    feeds = Feeds(spark, tmp_path, job)
    feeds.deliver(0)
    feeds.assert_current()

    original_write = Journal.write
    commit_counter = count(1)

    def write_and_crash(*args):
        original_write(*args)
        if next(commit_counter) == commits:
            raise InterruptedError

    feeds.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "write", write_and_crash)
        feeds.catch_up()

    feeds.deliver(2)
    feeds.assert_current()


def test_landing_deduplicates_across_restarts(spark, tmp_path):
    feeds = Feeds(spark, tmp_path, "stream_land_appointments")
    for part in (0, 1, 0, 2):
        feeds.deliver(part)
        feeds.assert_current()


def test_landing_quarantines_null_keys_and_does_not_persist_notes(spark, tmp_path):
    changes = [
        change(1, "I", nr=5, text=practice.NOTE),
        *[change(2, "U", nr=None, text=practice.NOTE)] * 2,
    ]
    source_dir = write_tables(tmp_path / "source", termin_changes=changes)
    job = AppointmentLanding(spark, str(tmp_path / "state"))

    assert [
        row.change_id
        for row in job.catch_up(
            read_feed(spark, source_dir, "termin_changes")
        ).collect()
    ] == [1]
    assert [row.change_id for row in job.quarantined().collect()] == [2]
    assert practice.NOTE not in read_stored_text(tmp_path / "state")


def test_running_query_ingests_new_files(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source")
    job = AppointmentLanding(spark, str(tmp_path / "state"))
    query = job.start(
        read_feed(spark, source_dir, "termin_changes"), every="100 milliseconds"
    )
    try:
        for i in (1, 2):
            deliver(source_dir, "termin_changes", [change(i, "I", nr=i)])
            query.processAllAvailable()
            assert job.result().count() == i
    finally:
        query.stop()


def test_late_arriving_prescription_updates_booking_payer(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source",
        termin_changes=[change(1, "I", nr=5, rez_nr=9, brutto=30.0)],
    )

    def collect_payer_totals():
        return collect_row_counts(
            queries.stream_bookings_by_payer(
                spark, source_dir, str(tmp_path / "state")
            ).drop("window_start")
        )

    assert collect_payer_totals() == {("unknown", 1, 30): 7}
    deliver(source_dir, "rezept_changes", [change(2, "U", nr=9, art="P")])
    assert collect_payer_totals() == {("PKV", 1, 30): 7}
    deliver(source_dir, "rezept_changes", [change(1, "I", nr=9, art="K")])
    assert collect_payer_totals() == {("PKV", 1, 30): 7}


@pytest.mark.parametrize("compact_after", [1, 24])
def test_running_totals_are_idempotent_and_drop_empty_groups(
    spark, tmp_path, compact_after
):
    totals = RunningTotals(spark, str(tmp_path), ["name"], compact_after)
    batches = [
        [("a", 1, 10), ("b", 1, 5), (None, 2, 7)],
        [("a", -1, -10), ("b", -1, -5), ("b", 1, 6)],
    ]
    for batch_id in (0, 0, 1, 1):
        totals.add(
            spark.createDataFrame(
                batches[batch_id], "name string, count long, value long"
            ),
            batch_id,
        )

    assert collect_row_counts(totals.read()) == {("b", 1, 6): 1, (None, 2, 7): 1}
    assert len(list((tmp_path / "data").iterdir())) == min(compact_after, 2)
