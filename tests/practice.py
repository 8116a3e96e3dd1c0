"""Sample practice data small enough to verify by hand. All personal data and credentials are synthetic."""

from tests.tables import day, make_records

PATIENT = "Muster, Erika"
INSURANCE_NUMBER = "X123456789"
BIRTH_DAY = day("1980-12-31")
NOTE = "ring the daughter first"

RECEIPTS = [
    row
    | {
        "pat_name": PATIENT,
        "pat_versichertennummer": INSURANCE_NUMBER,
        "pat_geburtsdatum": BIRTH_DAY,
    }
    for row in make_records(
        "nr rec_nummer art datum soll termine mit_kurzname",
        (1, "INV1", "K", day("2024-03-01"), 6, 4, "AA"),
        (2, "", "P", day("2024-04-02"), 4, 3, "BB"),
        (3, "", "Z", day("2024-05-01"), 6, 0, "AA"),
        (4, "", "X", day("2024-02-29"), 0, 1, "BB"),
        (5, "", "K", day("2023-12-01"), 2, 2, ""),
    )
]

APPOINTMENTS = [
    row | {"text": NOTE}
    for row in make_records(
        "nr rez_nr datum mit_kurzname ausgefallen brutto",
        (11, 1, day("2024-03-05"), "AA", 0, 30.0),
        (12, 1, day("2024-03-20"), "AA", 0, 30.0),
        (13, 1, day("2024-04-04"), "AA", 0, 30.0),
        (14, 1, day("2024-04-10"), "BB", 0, 40.0),
        (21, 2, day("2024-04-08"), "BB", 0, 50.0),
        (22, 2, day("2024-04-22"), "BB", 0, 50.0),
        (23, 2, day("2024-04-29"), "BB", 1, 50.0),
        (41, 4, 69999, "AA", 0, 20.0),
        (51, 5, day("2023-12-28"), "", 0, 10.0),
        (52, 5, day("2024-12-30"), "", 0, 10.0),
        (99, 9, day("2024-04-01"), "AA", 0, 999.0),
    )
]

INVOICES = make_records(
    "id nummer stornonummer rez_nr kas_ik name betrag",
    (1, "INV1", "", 1, "", PATIENT, 130.0),
    (2, "INV2", "INV1", 1, "100", "Some Insurer", -130.0),
)

LINES = [
    row
    | {
        "pat_name": PATIENT,
        "pat_versichertennummer": INSURANCE_NUMBER,
        "pat_geburtsdatum": BIRTH_DAY,
    }
    for row in make_records(
        "nr rec_nummer rez_nr rez_datum brutto",
        (1, "INV1", 1, day("2024-03-01"), 90.0),
        (2, "INV1", 1, day("2024-03-01"), 40.0),
        (3, "INV9", 1, day("2024-03-01"), 5.0),
    )
]

EMPLOYEES = make_records(
    "nr kurzname passwort", (1, "AA", "made-up"), (2, "BB", "made-up")
)

TABLES = {
    "termin": APPOINTMENTS,
    "rezept": RECEIPTS,
    "rechnung": INVOICES,
    "rechnzeile": LINES,
    "mitarbeiter": EMPLOYEES,
}
