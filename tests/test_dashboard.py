"""Tests for the marts and reports, using the sample practice data and hand-calculated expected values."""

from collections import Counter
from datetime import date

import pytest
from careledger.models import direct, marts
from careledger.models import queries as models
from careledger.reports import dashboard, queries
from tests import oracle, practice
from tests.tables import collect_row_counts, write_tables

AS_OF = date(2024, 6, 15)
LAST_DECEMBER = date(2023, 12, 1)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
DECEMBER = date(2024, 12, 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("practice"), **practice.TABLES)


@pytest.fixture(scope="module")
def fact(spark, folder):
    return models.fct_receipts_to_appointments(spark, folder)


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_treatment_fact_keeps_prescriptions_without_appointments_and_drops_orphans(
    fact,
):
    rows = fact.collect()
    assert Counter(row.receipt_id for row in rows) == {1: 4, 2: 3, 3: 1, 4: 1, 5: 2}
    assert [row.appointment_id for row in rows if row.receipt_id == 3] == [None]
    assert {row.receipt_id for row in rows if row.is_receipt_incomplete} == {1}


def test_accounting_fact_keeps_invoices_without_lines_and_drops_orphans(spark, folder):
    columns = [
        "invoice_number",
        "is_cancellation",
        "recipient_name",
        "total_gross",
        "line_total_gross",
        "patient_age",
    ]
    patient_pseudonym = oracle.pseudonym(practice.PATIENT)
    assert sorted(
        collect_tuples(models.fct_accounting_documents(spark, folder).select(columns))
    ) == [
        ("INV1", False, patient_pseudonym, 130, 40, 44),
        ("INV1", False, patient_pseudonym, 130, 90, 44),
        ("INV2", True, "Some Insurer", -130, None, None),
    ]


def test_receipt_summary_and_average_days_between_appointments(spark, folder):
    summary = models.dim_receipts(spark, folder)
    assert sorted(
        (*row[:2], row.appointment_count, *row[-2:]) for row in summary.collect()
    ) == [
        (1, "AA", 3, 30, 10),
        (1, "BB", 1, 0, 0),
        (2, "BB", 2, 14, 7),
        (4, "AA", 0, None, None),
    ]
    assert collect_tuples(
        dashboard.average_days_between_appointments_per_employee(summary)
    ) == [("AA", 30), ("BB", 14)]


def test_kpis(fact):
    assert collect_tuples(dashboard.appointments_month_to_date(fact, AS_OF)) == [
        (3, 2.0)
    ]
    assert collect_tuples(
        dashboard.sum_gross_value_appointments_current_month(fact, AS_OF)
    ) == [(120, 3.0)]
    assert collect_tuples(dashboard.appointments_full_month(fact, AS_OF)) == [(4, 1.0)]
    assert collect_tuples(
        dashboard.sum_gross_value_open_appointments_without_invoice(fact, AS_OF)
    ) == [(160,)]
    assert collect_tuples(
        dashboard.number_and_value_of_new_receipts_current_month(fact, AS_OF)
    ) == [(2, 230)]


def test_kpi_with_zero_lag_reports_current_month(fact):
    assert collect_tuples(
        dashboard.appointments_month_to_date(fact, date(2024, 4, 15), lag=0)
    ) == [(3, 2.0)]


def test_monthly_reports(fact):
    groups = [
        (LAST_DECEMBER, None),
        (MARCH, "AA"),
        (APRIL, "AA"),
        (APRIL, "BB"),
        (DECEMBER, None),
        (None, "AA"),
    ]
    for report, values in [
        (
            dashboard.appointment_gross_value_by_employee_by_month,
            [10, 60, 30, 140, 10, 20],
        ),
        (dashboard.appointments_per_month_per_employee, [1, 2, 1, 3, 1, 1]),
    ]:
        assert collect_row_counts(report(fact)) == Counter(
            (*group, value) for group, value in zip(groups, values, strict=True)
        )
    assert set(collect_tuples(dashboard.appointment_type_share_per_month(fact))) == {
        (LAST_DECEMBER, "GKV", 1),
        (MARCH, "GKV", 2),
        (APRIL, "GKV", 2),
        (APRIL, "PKV", 2),
        (DECEMBER, "GKV", 1),
        (None, "unknown", 1),
    }


def test_late_december_falls_into_iso_week_one(fact):
    weeks = set(
        collect_tuples(dashboard.number_of_appointments_per_week_this_year(fact, AS_OF))
    )
    assert weeks == {
        ("AA", 10, 1),
        ("AA", 12, 1),
        ("AA", 14, 1),
        ("BB", 15, 2),
        ("BB", 17, 1),
        (None, 1, 1),
    }


def test_ranked_reports_are_sorted(fact):
    averages = dashboard.average_appointment_gross_value_by_employee_by_month(
        fact, date(2024, 1, 1)
    )
    assert collect_tuples(averages) == [("BB", 140 / 3), ("AA", 30), (None, 10)]
    assert collect_tuples(dashboard.top_receipts_without_invoice(fact)) == [
        (2, "BB", date(2024, 4, 29), 4, 3),
        (3, "AA", None, 6, 0),
        (4, "BB", None, 0, 1),
    ]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, folder, capsys):
    queries.appointments_month_to_date(spark, folder, AS_OF).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<nr:bigint,rez_nr:bigint,datum:int,ausgefallen:int>" in plan
    )
    assert all(
        predicate in plan
        for predicate in (
            "EqualTo(ausgefallen,0)",
            "GreaterThanOrEqual(datum,",
            "LessThan(datum,",
        )
    )


def test_duplicate_prescriptions_weight_appointments_without_join_fan_out(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        rezept=practice.RECEIPTS[:1] * 50,
        termin=practice.APPOINTMENTS[:1] * 40,
    )
    assert direct.read_held_treatments(spark, folder).count() == 40
    assert collect_tuples(
        queries.appointments_per_month_per_employee(spark, folder)
    ) == [(MARCH, "AA", 2000)]
