"""Tests for the billing analyses, using small inputs and hand-calculated expected values."""

from datetime import date
from decimal import Decimal

from careledger.billing import claims, prescriptions, receivables, reconciliation
from tests.tables import day, collect_row_counts, table

AS_OF = date(2024, 6, 15)


def test_reconciliation_includes_prescription_referenced_only_by_cancelled_appointment(
    spark,
):
    receipts = table(spark, "rezept", "nr termine brutto", (1, 2, 60.0), (1, 1, 70.0))
    appointment_rows = [
        (1, 0, 30.0),
        (1, 0, None),
        (2, 1, 30.0),
        (3, None, 5.0),
        (0, 0, 9.0),
    ]
    appointments = table(
        spark, "termin", "rez_nr ausgefallen brutto", *appointment_rows
    )
    lines = table(spark, "rechnzeile", "rez_nr brutto", (1, 20.0), (4, -10.0))
    assert sorted(
        collect_row_counts(
            reconciliation.treatment_billing_reconciliation(
                receipts, appointments, lines
            )
        )
    ) == [
        (1, 2, 70, 2, 30, 20, 10),
        (2, None, None, 0, 0, 0, 0),
        (3, None, None, 0, 0, 0, 0),
        (4, None, None, 0, 0, -10, 10),
    ]


def test_aging_buckets_include_upper_bound_and_exclude_cancelled_invoices(spark):
    today = day("2024-06-15")
    invoices = table(
        spark,
        "rechnung",
        "nummer stornonummer faelligkeitsdatum betrag teilzahlung",
        *[
            (f"R{days_overdue}", "", today - days_overdue, 100.0, 40.0)
            for days_overdue in (0, 1, 30, 31, 91)
        ],
        ("undated", None, 0, 5.0, None),
        ("settled", "", today, 5.0, 5.0),
        ("wrong", "", today, 5.0, 0.0),
        ("correction", "wrong", today, 5.0, 0.0),
    )
    assert set(
        collect_row_counts(
            receivables.receivables_aging(invoices, AS_OF).drop("recipient_id")
        )
    ) == {
        ("not_due", 1, 60, 0),
        ("1-30", 2, 120, 30),
        ("31-60", 1, 60, 31),
        ("over_90", 1, 60, 91),
        ("no_due_date", 1, 5, None),
    }


def test_daily_balance_has_no_gaps_and_excludes_invoices_from_payment_date(spark):
    invoices = table(
        spark,
        "rechnung",
        "datum eingangsdatum betrag",
        (day("2024-06-11"), day("2024-06-11"), 1.0),
        (day("2024-06-12"), day("2024-06-14"), 10.0),
        (day("2024-06-12"), 0, 100.0),
    )
    balances = sorted(
        collect_row_counts(receivables.receivables_daily_balance(invoices, AS_OF))
    )
    assert [
        (balance_date.day, count, amount) for balance_date, count, amount in balances
    ] == [
        (11, 0, 0),
        (12, 2, 110),
        (13, 2, 110),
        (14, 1, 100),
        (15, 1, 100),
    ]


def test_payment_curve_right_censors_recent_open_invoices(spark):
    issue_day = day("2024-05-01")
    invoices = table(
        spark,
        "rechnung",
        "art betrag datum eingangsdatum",
        ("P", 1.0, issue_day, issue_day + 5),
        ("P", 1.0, issue_day, issue_day + 20),
        ("P", 1.0, issue_day, day("2024-07-01")),
        ("P", 1.0, day("2024-06-05"), 0),
    )
    curve = receivables.payment_curve(invoices, AS_OF)
    assert sorted(collect_row_counts(curve)) == [
        ("PKV", 5, 4, 1, 0.25),
        ("PKV", 20, 2, 1, 0.625),
    ]


def test_flat_fee_is_deducted_once_per_claim(spark):
    lines = table(
        spark,
        "rechnzeile",
        "kas_ik rec_nummer rez_nr rez_datum brutto netto pauschale",
        ("100", "R1", 1, day("2024-03-05"), 50.0, 45.0, 10.0),
        ("100", "R1", 1, day("2024-03-05"), 20.0, 18.0, 10.0),
        ("100", "R1", 2, day("2024-03-31"), 30.0, 27.0, 10.0),
    )
    assert collect_row_counts(claims.insurer_net_billing(lines)) == {
        ("100", date(2024, 3, 1), 2, 100, 90, 20, 70): 1
    }

    headers = table(spark, "rechnung", "nummer betrag", ("R1", 70.01), ("R2", 1.0))
    assert sorted(
        collect_row_counts(reconciliation.invoice_line_reconciliation(headers, lines))
    ) == [
        ("R1", 1, 3, Decimal("70.01"), 70, "match"),
        ("R2", 1, 0, 1, None, "no_lines"),
    ]


def test_growth_is_split_into_volume_and_price_effects(spark):
    lines = table(
        spark,
        "rechnzeile",
        "lei_nummer rez_datum anzahl brutto",
        ("massage", day("2021-05-01"), 10, 200.0),
        ("massage", day("2022-05-01"), 15, 330.0),
        ("massage", day("2024-05-01"), 1, 25.0),
    )
    effects = claims.price_volume_mix(lines).select(
        "receipt_year", "volume_effect", "price_effect"
    )
    assert sorted(collect_row_counts(effects)) == [
        (2021, None, None),
        (2022, 100, 30),
        (2024, None, None),
    ]


def test_correction_chains_accumulate_amounts_and_flag_cycles(spark):
    invoices = table(
        spark,
        "rechnung",
        "nummer stornonummer rec_nummer betrag",
        ("R1", "", "", 100.0),
        ("S1", "R1", "", -100.0),
        ("R2", "", "S1", 90.0),
        ("S2", "deleted", "", -5.0),
        ("L", "L", "", 1.0),
    )
    assert sorted(
        collect_row_counts(reconciliation.invoice_correction_chains(invoices))
    ) == [
        ("L", None, None, None, True),
        ("R1", "R1", 0, 100, False),
        ("R2", "R1", 2, 90, False),
        ("S1", "R1", 1, 0, False),
        ("S2", "S2", 0, -5, False),
    ]


def test_late_starts_distinguish_missed_deadlines_from_late_bookings(spark):
    past = day("2024-06-01")
    future = day("2024-06-20")
    deadlines = [
        (1, "K", past),
        (2, "K", past),
        (3, "K", past),
        (4, "K", future),
        (5, "K", future),
        (6, "P", past),
    ]
    appointments = table(
        spark,
        "termin",
        "rez_nr datum ausgefallen brutto",
        (1, past, 0, 30.0),
        (2, past, 1, 30.0),
        (2, past + 3, 0, 30.0),
        (2, past + 9, 0, 30.0),
        (4, future + 1, 0, 30.0),
    )
    receipts = table(spark, "rezept", "nr art ablaufdatum", *deadlines)
    late_starts = prescriptions.late_treatment_starts(receipts, appointments, AS_OF)
    assert sorted(
        collect_row_counts(
            late_starts.select("receipt_id", "days_late", "status", "value_at_risk")
        )
    ) == [
        (2, 3, "started_late", 60),
        (3, 14, "not_started", 0),
        (4, 1, "booked_late", 30),
    ]
