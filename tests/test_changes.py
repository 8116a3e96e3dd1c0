from datetime import date, timedelta

from pyspark.sql.functions import col

from careledger.changes import edits, queries
from careledger.changes.appointments import LiveAppointments
from careledger.changes.diff import compare_snapshots
from careledger.changes.history import invoice_history
from careledger.changes.log import apply_changes, split_by_arrival_time
from careledger.changes.treatment_fact import IncrementalTreatmentFact, LoggedTable
from careledger.registry import get_reference_sql
from careledger.sources.parquet import read_tables
from careledger.storage.tables import StoredTable
from tests import practice
from tests.oracle import assert_matches_sql
from tests.tables import (
    LOG_START,
    change,
    day,
    deliver,
    make_dataframe,
    collect_row_counts,
    read_stored_text,
    table,
    write_tables,
)


def test_merge_is_order_independent_and_idempotent(spark, messy, tmp_path):
    snapshot, change_log = read_tables(spark, messy, "termin", "termin_changes")
    batches = split_by_arrival_time(change_log, 3)
    appointments = LiveAppointments(spark, str(tmp_path))
    appointments.load(snapshot)
    for batch in [*reversed(batches), batches[0]]:
        appointments.merge(batch)

    assert_matches_sql(
        appointments.read(), get_reference_sql()["upsert_appointments"], messy
    )
    null_key_changes = change_log.filter("nr IS NULL").select("change_id").distinct()
    assert collect_row_counts(
        appointments.quarantined().select("change_id")
    ) == collect_row_counts(null_key_changes)
    assert "roe, jo" not in read_stored_text(tmp_path)


def test_upsert_into_existing_destination_does_not_reload_snapshot(
    spark, messy, tmp_path
):
    first_run = queries.upsert_appointments(spark, messy, str(tmp_path), batches=1)
    second_run = queries.upsert_appointments(spark, messy, str(tmp_path), batches=1)
    assert set(first_run.inputFiles()) <= set(second_run.inputFiles())
    assert collect_row_counts(second_run) == collect_row_counts(first_run)


def test_fact_refresh_rewrites_only_affected_prescriptions(spark, tmp_path):
    receipt_log = [change(1, "I", nr=9), change(2, "D", hour=5, nr=5)]
    appointment_log = [change(1, "U", hour=5, nr=41, rez_nr=3)]
    receipts = LoggedTable(
        make_dataframe(spark, "rezept", practice.RECEIPTS),
        make_dataframe(spark, "rezept_changes", receipt_log),
    )
    appointments = LoggedTable(
        make_dataframe(spark, "termin", practice.APPOINTMENTS),
        make_dataframe(spark, "termin_changes", appointment_log),
    )
    fact = IncrementalTreatmentFact(spark, str(tmp_path))
    fact.load(receipts.snapshot, appointments.snapshot)

    def collect_key_pairs():
        return set(
            collect_row_counts(
                fact.read()
                .filter("receipt_id > 2")
                .select("receipt_id", "appointment_id")
            )
        )

    fact.refresh(receipts, appointments, since=LOG_START + timedelta(hours=5))
    rewritten = spark.read.parquet(fact.table.storage.locations()[-1])
    assert {row.receipt_id for row in rewritten.collect()} == {3, 4, 5}
    assert collect_key_pairs() == {(3, 41), (4, None)}

    fact.refresh(receipts, appointments)
    assert collect_key_pairs() == {(3, 41), (4, None), (9, 99)}
    assert fact.read().count() == 10


def test_incremental_fact_refresh_matches_full_rebuild(spark, messy, tmp_path):
    def read_logged_table(table_name, cutoff):
        snapshot, change_log = read_tables(
            spark, messy, table_name, f"{table_name}_changes"
        )
        return LoggedTable(snapshot, change_log.filter(col("arrived_at") < cutoff))

    fact = IncrementalTreatmentFact(spark, str(tmp_path))
    fact.load(*read_tables(spark, messy, "rezept", "termin"))
    first_cutoff = LOG_START + timedelta(days=3)
    final_cutoff = LOG_START + timedelta(days=99)
    for since, cutoff in [(None, first_cutoff), (first_cutoff, final_cutoff)]:
        fact.refresh(
            read_logged_table("rezept", cutoff),
            read_logged_table("termin", cutoff),
            since,
        )
    assert_matches_sql(
        fact.read(), get_reference_sql()["incremental_fact_refresh"], messy
    )


def test_fact_refresh_writes_only_changes_since_last_refresh(spark, tmp_path):
    walk_ins = [
        {"nr": appointment_id, "rez_nr": 1}
        for appointment_id in [None, *range(10, 300)]
    ]
    source_dir = write_tables(
        tmp_path / "source", rezept=[{"nr": 1}, {"nr": 2}], termin=walk_ins
    )
    fact_table = StoredTable(spark, tmp_path / "fact")

    def refresh_and_count_written_rows(*changes):
        deliver(source_dir, "termin_changes", changes)
        count_before = fact_table.read().count() if fact_table.exists() else 0
        fact = queries.incremental_fact_refresh(spark, source_dir, fact_table.path)
        assert_matches_sql(
            fact, get_reference_sql()["incremental_fact_refresh"], source_dir
        )
        return fact_table.read().count() - count_before

    assert refresh_and_count_written_rows() == 292
    assert (
        refresh_and_count_written_rows(
            change(1, "U", hour=5, nr=10, rez_nr=1, brutto=9.0)
        )
        == 2
    )
    assert refresh_and_count_written_rows() == 0 and fact_table.version().number == 2
    # The remainder of a partially processed batch, with the same arrival time.
    assert refresh_and_count_written_rows(change(2, "U", hour=5, nr=11, rez_nr=2)) == 5


def test_history_orders_by_change_id_and_handles_duplicates_and_deletes(spark):
    snapshot = [
        {"id": 1, "zustand": "O", "teilzahlung": 0.0},
        {"id": 2, "zustand": "O"},
        {"id": 2, "zustand": "O"},
    ]
    change_log = [
        change(5, "I", id=1, zustand="M"),
        change(1, "U", id=1, zustand="O", teilzahlung=None),
        change(2, "U", id=1, zustand="M"),
        change(2, "U", id=1, zustand="M"),
        change(3, "D", id=1, zustand="M"),
        change(4, "D", id=1, zustand="M"),
        change(6, "U", id=2, zustand="O"),
        change(7, "U", id=None, zustand="B"),
    ]
    history = invoice_history(
        make_dataframe(spark, "rechnung", snapshot),
        make_dataframe(spark, "rechnung_changes", change_log),
    )
    assert sorted(
        collect_row_counts(
            history.select(
                "invoice_id", "version", "invoice_status", "opened_by", "closed_by"
            )
        )
    ) == [
        (1, 1, "O", None, 2),
        (1, 2, "M", 2, 3),
        (1, 3, "M", 5, None),
        (2, 1, "O", 6, None),
    ]


def test_history_rerun_adds_no_versions(spark, messy, tmp_path):
    first_run = collect_row_counts(queries.invoice_history(spark, messy, str(tmp_path)))
    assert (
        collect_row_counts(queries.invoice_history(spark, messy, str(tmp_path)))
        == first_run
    )
    assert len(list((tmp_path / "data").iterdir())) == 1


def test_snapshot_diff_is_exact_but_ignores_duplicates_and_audit_columns(spark):
    schema = "nr long, a string, b string, changedate int"
    old = [
        (1, "x", "y", 1),
        (2, "x", None, 1),
        (3, "", "y", 1),
        (4, "x", "y", 1),
        (6, "p", "q", 1),
        (6, "r", "s", 1),
    ]
    new = [
        (1, "x", "y", 2),
        (1, "x", "y", 3),
        (2, None, "x", 1),
        (3, None, "y", 1),
        (5, "x", "y", 1),
    ]
    new += [(6, "p", "s", 1), (6, "r", "q", 1), (None, "x", "y", 1)]
    actual = compare_snapshots(
        spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "nr"
    )
    expected = [
        (2, "edited", "a,b"),
        (3, "edited", "a"),
        (4, "removed", None),
        (5, "added", None),
    ]
    assert sorted(collect_row_counts(actual)) == expected


def test_snapshot_diff_matches_python_set_comparison(spark, messy, as_if_large):
    old, change_log = read_tables(spark, messy, "rezept", "rezept_changes")
    new = apply_changes(old, change_log, "nr")
    snapshots = old.collect(), new.collect()

    expected = []
    for key in {row.nr for rows in snapshots for row in rows} - {None}:
        before, after = ([row for row in rows if row.nr == key] for rows in snapshots)
        compared_cols = sorted(set(old.columns) - {"changedate", "changetime"})
        changed_cols = [
            name
            for name in compared_cols
            if {row[name] for row in before} != {row[name] for row in after}
        ]
        if not before or not after:
            expected.append((key, "added" if after else "removed", None))
        elif changed_cols:
            expected.append((key, "edited", ",".join(changed_cols)))
    assert sorted(map(tuple, compare_snapshots(old, new, "nr").collect())) == sorted(
        expected
    )


def test_rescheduled_appointment_restates_both_months(spark):
    august = day("2024-08-30")
    september = day("2024-09-02")
    snapshot = table(
        spark,
        "termin",
        "nr datum ausgefallen brutto",
        *[(nr, august, 0, 30.0) for nr in (1, 2, 3)],
    )
    change_log = [
        change(1, "U", nr=1, datum=september, ausgefallen=0, brutto=30.0),
        change(2, "U", nr=2, datum=august, ausgefallen=0, brutto=35.0),
        change(3, "U", nr=3, datum=august - 1, ausgefallen=0, brutto=30.0),
    ]
    assert sorted(
        collect_row_counts(
            edits.revenue_restatements(
                snapshot, make_dataframe(spark, "termin_changes", change_log)
            )
        )
    ) == [
        (date(2024, 8, 1), 90, 2, 5, -30, 65),
        (date(2024, 9, 1), 0, 1, 30, 0, 30),
    ]


def test_cancellation_notice_is_measured_from_first_cancellation(spark):
    cancelled = {"datum": day("2024-10-18"), "ausgefallen": 1, "brutto": 30.0}
    change_log = [
        change(2, "U", hour=48, nr=1, **cancelled),
        change(1, "U", hour=23, nr=1, **cancelled),
        change(3, "U", hour=72, nr=2, **cancelled),
        change(4, "U", nr=3, **cancelled),
    ]
    snapshot = table(spark, "termin", "nr ausgefallen", (1, 0), (3, 1))
    notices = edits.cancellation_notice(
        snapshot, make_dataframe(spark, "termin_changes", change_log)
    )
    assert sorted(collect_row_counts(notices)) == [(-1, 1, 30), (2, 1, 30)]
