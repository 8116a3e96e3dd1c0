"""Edge case tests for the audits and analyses, with hand-calculated expected values. All names are synthetic."""

from datetime import date

import pytest

from careledger import registry
from tests.tables import day, make_records, collect_row_counts, write_tables

MARCH, MAY = date(2024, 3, 1), date(2024, 5, 1)
D = day("2024-03-01")
BIRTH_DAY = day("1984-12-31")

TREATMENT_TABLES = {
    "rezept": make_records(
        "nr art datum pat_adr_nr",
        (1, "K", D, 7),
        (1, "K", D, 8),
        (2, "k", D, 9),
        (3, "P", 0, 0),
    ),
    "termin": make_records(
        "nr rez_nr datum ausgefallen brutto",
        (1, 1, D + 2, 0, 10.0),
        (2, 2, D + 9, 0, None),
        (3, 2, D, None, 99.0),
        (None, 3, 69999, 0, 5.0),
    ),
}
KEY_CHECK_TABLES = {
    "termin": make_records("nr", (0,), (0,), (None,), (None,), (1,)),
    "rechnung": make_records("id rez_nr", (1, 0), (2, 0), (2, 0), (None, 5)),
}


def test_date_sentinel_audit_classifies_boundary_values(spark, tmp_path):
    day_numbers = [None, 0, -1, 69999, 70000, day("2024-10-15"), day("2024-10-16")]
    source_dir = write_tables(
        tmp_path, termin=[{"datum": day_number} for day_number in day_numbers]
    )
    audit = collect_row_counts(
        registry.queries()["date_sentinel_audit"](spark, source_dir)
    )
    assert audit.total() == 19
    assert (
        "termin",
        "datum",
        1,
        1,
        2,
        1,
        2,
        date(1992, 8, 27),
        date(2024, 10, 15),
    ) in audit
    assert ("rezept", "datum", 0, 0, 0, 0, 0, None, None) in audit
