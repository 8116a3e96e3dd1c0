"""Tests for the care analyses, using small synthetic inputs and hand-calculated expected values."""

from datetime import date

from careledger.care import courses, identity, patients, staff
from careledger.models.raw import extract_receipts
from tests.tables import day, collect_row_counts, table

START = day("2024-01-01")


def held(spark, *visits):
    """Build attended 10-euro appointments for one employee from (prescription ID, days after `START`) pairs."""
    rows = [
        (index, receipt_id, START + offset, "AA", 0, 10.0)
        for index, (receipt_id, offset) in enumerate(visits)
    ]
    return table(
        spark, "termin", "nr rez_nr datum mit_kurzname ausgefallen brutto", *rows
    )


def test_interruption_requires_gap_of_at_least_15_days(spark):
    interruptions = courses.treatment_interruptions(
        held(spark, (1, 0), (1, 14), (1, 29), (1, 29), (2, 20))
    )
    assert collect_row_counts(interruptions) == {
        (1, date(2024, 1, 15), date(2024, 1, 30), 15, False): 1
    }


def test_progress_skips_unknown_prescriptions_and_does_not_fan_out_on_duplicates(spark):
    receipts = table(spark, "rezept", "nr soll", (1, 1), (1, 2), (2, None), (3, 6))
    progress = courses.receipt_progress(
        held(spark, (1, 7), (1, 0), (1, 7), (2, 0), (9, 0)), receipts
    )
    assert sorted(collect_row_counts(progress.drop("appointment_date"))) == [
        (1, 1, 1, 10, False),
        (1, 2, 0, 20, False),
        (1, 3, 2, 30, True),
        (2, 1, 3, 10, False),
    ]


def test_episode_gaps_are_measured_across_prescriptions(spark):
    receipts = table(spark, "rezept", "nr pat_adr_nr", (1, 7), (2, 7))
    episodes = patients.patient_episodes(
        held(spark, (1, 0), (2, 84), (1, 168), (1, 253)), receipts
    )
    assert sorted(
        collect_row_counts(episodes.select("episode_number", "visits", "receipts"))
    ) == [(1, 3, 2), (2, 1, 1)]


def test_single_shared_day_counts_as_overlap(spark):
    receipts = table(spark, "rezept", "nr pat_adr_nr", (1, 7), (2, 7), (3, 7), (4, 8))
    visits = held(spark, (2, 0), (2, 100), (1, 100), (1, 110), (3, 111), (4, 100))
    overlap_date = date(2024, 4, 10)
    assert collect_row_counts(courses.overlapping_receipts(visits, receipts)) == {
        (1, 2, 7, overlap_date, overlap_date, 1): 1
    }


def test_rolling_workload_uses_28_day_window(spark):
    workload = staff.rolling_workload(held(spark, (1, 0), (2, 27), (2, 28), (0, 28)))
    assert [row[2:] for row in sorted(collect_row_counts(workload))] == [
        (1, 1, 1),
        (1, 2, 2),
        (2, 3, 1),
    ]


def test_short_names_match_case_insensitively_and_ties_share_rank(spark):
    appointment_rows = [(" straße ", 0, 30.0), ("STRASSE", 1, 30.0), ("bb", 0, 30.0)]
    employees = table(
        spark, "mitarbeiter", "nr kurzname", (1, "Strasse"), (2, "Strasse"), (3, "CC")
    )
    appointments = table(
        spark, "termin", "mit_kurzname ausgefallen brutto", *appointment_rows
    )
    assert sorted(
        collect_row_counts(staff.employee_scorecard(appointments, employees))
    ) == [
        ("BB", None, 1, 0, 0.0, 30, 1),
        ("CC", 3, 0, 0, None, 0, 3),
        ("STRASSE", 2, 2, 1, 0.5, 30, 1),
    ]


def test_identity_clusters_link_records_transitively_and_ignore_placeholders(spark):
    receipts = table(
        spark,
        "rezept",
        "nr pat_adr_nr pat_versichertennummer pat_name pat_geburtsdatum",
        (1, 10, "V1", "Roe, Jo", 60000),
        (2, 11, "V1", "Doe, Jo", 60000),
        (3, 12, "V2", "Doe, Jo", 60000),
        (4, 0, "", "Doe, Jo", 0),
        (5, 0, "", "Doe, Jo", 0),
    )
    clusters = identity.patient_identity_clusters(extract_receipts(receipts))
    assert sorted(collect_row_counts(clusters)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]
