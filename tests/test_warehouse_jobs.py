"""Tests for the load, build, export and resume jobs, using the small practice dataset."""

import logging
import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from careledger.models import queries as models
from careledger.models.marts import MARTS
from careledger.models.raw import RAW_TABLES
from careledger.operators.conform import MissingColumnsError
from careledger.plans import build, queries, reporting, sync
from careledger.reports import queries as reports
from careledger.sources.parquet import ParquetSource
from careledger.storage.tables import StoredTable
from careledger.storage.warehouse import Warehouse
from tests import oracle, practice
from tests.tables import (
    make_arrow_table,
    day,
    deliver,
    collect_row_counts,
    read_stored_text,
    write_tables,
)

FACT = "fct_receipts_to_appointments"
SUMMARY = "dim_receipts"
ACCOUNTING = "fct_accounting_documents"


@pytest.fixture
def folder(tmp_path):
    return write_tables(tmp_path / "source", **practice.TABLES)


@pytest.fixture
def source(spark, folder):
    return ParquetSource(spark, folder)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def warehouse(spark, output):
    return Warehouse(spark, f"{output}/warehouse", name="tested")


@pytest.fixture
def layer(spark, output):
    return reporting.ReportingLayer(spark, f"{output}/reporting")


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_sync_is_idempotent_and_stores_no_plaintext_identifiers(
    spark, source, warehouse, layer, output
):
    first_run = collect_row_counts(
        sync.describe_sync(
            warehouse, layer, sync.sync_and_build(source, warehouse, layer)
        )
    )
    second_run = collect_row_counts(
        sync.describe_sync(
            warehouse, layer, sync.sync_and_build(source, warehouse, layer)
        )
    )
    assert first_run == second_run
    assert ("export", FACT, "built", 11) in second_run
    assert (
        spark.table(f"tested_core.{FACT}").count()
        == spark.table("tested_staging.stg_appointments").count()
        == 11
    )

    stored_text = read_stored_text(output)
    assert oracle.pseudonym(practice.PATIENT) in stored_text
    for pii_value in (
        practice.PATIENT,
        practice.NOTE,
        practice.INSURANCE_NUMBER,
        f": {practice.BIRTH_DAY}",
    ):
        assert pii_value not in stored_text


def test_failed_key_checks_preserve_last_good_marts_and_export(
    folder, source, warehouse, layer, caplog
):
    sync.sync_and_build(source, warehouse, layer)
    last_good_fact = collect_row_counts(warehouse.scan_table(FACT))
    deliver(folder, "termin", practice.APPOINTMENTS[:2])
    deliver(folder, "mitarbeiter", [{"nr": None}])
    deliver(folder, "rechnung", [{"id": 3, "nummer": "INV9"}])

    with caplog.at_level(logging.WARNING):
        result = sync.sync_and_build(source, warehouse, layer)

    assert result.marts == {FACT: "skipped", SUMMARY: "skipped", ACCOUNTING: "built"}
    assert (
        collect_row_counts(warehouse.scan_table(FACT))
        == collect_row_counts(layer.mart(FACT).read())
        == last_good_fact
    )
    assert warehouse.scan_table(ACCOUNTING).count() == 4
    assert "stg_appointments.appointment_id.unique: error, 2 failures" in caplog.text


@pytest.mark.parametrize(
    "stop_at", ["raw/raw_invoices", f"core/{SUMMARY}", f"marts/{SUMMARY}"]
)
def test_interrupted_sync_resumes_without_redoing_work(
    spark, source, warehouse, layer, output, monkeypatch, stop_at
):
    original_write = StoredTable.write_unpublished

    def write_and_interrupt(table, df):
        name = original_write(table, df)
        if table.path.endswith(stop_at):
            raise InterruptedError
        return name

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "write_unpublished", write_and_interrupt)
        sync.sync_and_build(source, warehouse, layer)
    tables = [*map(warehouse.stored, [*RAW_TABLES, *MARTS]), *layer.tables()]
    expected_attempts = [1 if table.exists() else 2 for table in tables]

    restarted = Warehouse(spark, warehouse.root, name="restarted")
    sync.sync_and_build(source, restarted, layer, resume=True)
    assert [
        sync.get_last_run(restarted).attempt_that_wrote(table) for table in tables
    ] == expected_attempts
    assert [table.read().count() for table in tables] == [
        11,
        2,
        5,
        2,
        3,
        11,
        3,
        4,
        11,
        4,
    ]
    assert spark.table("restarted_raw.raw_appointments").count() == 11

    mtimes_before = get_file_mtimes(output)
    sync.sync_and_build(source, restarted, layer, resume=True)
    assert get_file_mtimes(output) == mtimes_before


def test_query_raises_on_missing_source_column(spark, tmp_path):
    deliver(tmp_path / "100% a b", "rezept", practice.RECEIPTS)
    appointments = make_arrow_table("termin", practice.APPOINTMENTS).drop_columns(
        "ausgefallen"
    )
    pq.write_table(appointments, tmp_path / "100% a b" / "termin.parquet")
    with pytest.raises(MissingColumnsError, match="ausgefallen"):
        reports.appointments_full_month(spark, f"{tmp_path}/100% a b")


@pytest.mark.parametrize(
    ("report", "condition"),
    [
        (
            reports.number_and_value_of_new_receipts_current_month,
            "GreaterThanOrEqual(datum,",
        ),
        (
            reports.top_receipts_without_invoice,
            "Or(IsNull(rec_nummer),EqualTo(rec_nummer,))",
        ),
    ],
)
def test_prescription_filters_are_pushed_down(spark, folder, capsys, report, condition):
    report(spark, folder).explain("formatted")
    assert any(
        condition in line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )


def test_invoice_lines_are_stored_newest_first(spark, folder):
    invoice_lines_df = models.fct_accounting_documents(spark, folder).filter(
        "invoice_id = 1"
    )
    assert [row.line_total_gross for row in invoice_lines_df.collect()] == [40, 90]


def test_replace_snapshot_allows_schema_changes(spark, warehouse):
    warehouse.replace_snapshot("raw_sites", spark.range(2))
    warehouse.replace_snapshot(
        "raw_sites", spark.range(1).selectExpr("id", "'south' AS name")
    )
    assert collect_row_counts(spark.table("tested_raw.raw_sites")) == {(0, "south"): 1}
    warehouse.replace_snapshot(
        "raw_sites", spark.range(1).selectExpr("'north' AS name", "id")
    )
    assert collect_row_counts(spark.table("tested_raw.raw_sites")) == {("north", 0): 1}


def test_replace_snapshot_does_not_overwrite_managed_table(spark, tmp_path):
    spark.sql("CREATE NAMESPACE taken_raw")
    spark.range(3).write.saveAsTable("taken_raw.raw_sites")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path), name="taken").replace_snapshot(
            "raw_sites", spark.sql("SELECT 'north'")
        )
    assert spark.table("taken_raw.raw_sites").count() == 3


def test_warehouse_accepts_relative_root_with_quotes(spark, tmp_path):
    root = os.path.relpath(tmp_path / "Dr. O'Neil's 100% `own` data")
    Warehouse(spark, root, name="quoted").replace_snapshot("raw_sites", spark.range(2))
    assert spark.table("quoted_raw.raw_sites").count() == 2


@pytest.mark.parametrize("target", ["core", "x; DROP", "../up"])
def test_warehouse_rejects_unsafe_targets(spark, tmp_path, target):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), target)


def test_dashboard_refreshes_for_new_date_and_rejects_exports_from_different_builds(
    source, warehouse, layer
):
    sync.sync_and_build(source, warehouse, layer)
    for as_of, expected_row in [
        (date(2024, 6, 15), (3, 2.0)),
        (date(2024, 5, 31), (2, None)),
    ]:
        assert reporting.refresh_dashboard(layer, as_of).count() == 12
        assert collect_row_counts(
            layer.report("appointments_month_to_date").read()
        ) == {expected_row: 1}
        assert collect_row_counts(
            layer.spark.table("careledger_reporting.appointments_month_to_date")
        ) == {expected_row: 1}

    build.refresh_warehouse(warehouse)
    reporting.export_marts(warehouse, layer, [FACT])
    with pytest.raises(RuntimeError, match="different builds"):
        reporting.refresh_dashboard(layer, date(2024, 6, 15))


def test_stored_facts_are_sorted_within_each_file(spark, messy, as_if_large):
    def read_input_files(fact_df, *columns):
        paths = [Path(uri.removeprefix("file:")) for uri in fact_df.inputFiles()]
        return [pq.read_table(path, columns=list(columns)) for path in paths]

    for table in read_input_files(
        models.fct_receipts_to_appointments(spark, messy),
        "receipt_id",
        "appointment_date",
    ):
        assert table == table.sort_by(
            [(name, "ascending") for name in table.column_names],
            null_placement="at_start",
        )
    for table in read_input_files(
        models.fct_accounting_documents(spark, messy), "invoice_id"
    ):
        assert table == table.sort_by([("invoice_id", "descending")])
