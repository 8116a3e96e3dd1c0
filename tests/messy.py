"""Random source tables sampled from small value sets to produce nulls, duplicates, ties and boundary values.

All names, numbers and malformed strings are synthetic.
"""

import random
from datetime import timedelta

from careledger.sources.schemas import SCHEMAS
from tests.tables import LOG_START, day

TABLE_ROW_COUNTS = {
    "termin": 900,
    "rezept": 120,
    "rechnung": 120,
    "rechnzeile": 250,
    "mitarbeiter": 15,
    "termin_changes": 200,
    "rezept_changes": 60,
    "rechnung_changes": 120,
    "termin_untyped": 150,
}

BOUNDARY_DATES = """
    2020-10-31 2021-01-01 2023-12-31 2024-01-01 2024-02-29 2024-06-30 2024-07-01 2024-07-15 2024-07-16 2024-07-17
    2024-08-15 2024-08-16 2024-08-31 2024-09-01 2024-09-14 2024-09-15 2024-10-15 2024-10-16 2024-12-30 2025-01-02
""".split()
DAYS = [
    0,
    0,
    0,
    -5,
    69999,
    70000,
    *map(day, BOUNDARY_DATES),
    *(81000 + gap for gap in (0, 14, 27, 28, 29, 113, 198)),
]
EMPLOYEES = ["AA", "AA", "AA", "BB", "bb", " AA ", "Öß", "", " "]
NAMES = [
    "Müller, Ada",
    "müller, ada ",
    "Müller, Ada",
    "MÜLLER, ADA",
    "Roe, Jo",
    "a.*",
    "",
    " ",
]
NUMBER_TEXTS = ["7"] * 40 + [
    "12.0",
    " 3 ",
    "-0",
    "007",
    "1.5",
    "",
    "NaN",
    "None",
    "45,10",
    "1e3",
    "+1",
    "٣",
    "4\n",
]
NUMBER_TEXTS += ["2147483648", "9223372036854775808", "12.00", ".5", "5.", "nan", "\t1"]
VALUES_BY_TYPE = {
    "int": [0, 0, 1, 2, 6, 10, -1],
    "bigint": [0, 1, 2, 3],
    "double": [
        0.0,
        10.0,
        23.0,
        40.0,
        0.1 + 0.2,
        28.003333333333334,
        -12.5,
        100.01,
        10.01,
        0.00004,
    ],
    "string": ["", "a", "a", "A", "b ", "😀"],
}


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all source tables. A third of the foreign keys reference a single prescription or invoice."""
    rng = random.Random(seed)
    return {
        table: _rows(rng, table, num_rows)
        for table, num_rows in TABLE_ROW_COUNTS.items()
    }


def _rows(rng: random.Random, table: str, num_rows: int) -> list[dict]:
    candidates = {
        field.name: _get_candidate_values(
            table, field.name, field.dataType.simpleString()
        )
        for field in SCHEMAS[table]
    }
    rows = [
        {
            name: None if rng.random() < 0.08 else rng.choice(values)
            for name, values in candidates.items()
        }
        for _ in range(num_rows)
    ]
    if table.endswith("_changes"):
        for index, row in enumerate(rows):
            changed_at = LOG_START + timedelta(
                hours=rng.randrange(0, 120, 12), seconds=rng.choice([0, 0, 0.5])
            )
            arrived_at = changed_at + timedelta(hours=rng.choice([0, 1, 24, 25, 300]))
            row.update(
                change_id=index * 9000,
                op=rng.choice("IIUUUD"),
                changed_at=changed_at,
                arrived_at=arrived_at,
            )
    rows += rng.sample(rows, num_rows // 10)
    rng.shuffle(rows)
    return rows


def _get_candidate_values(table: str, column: str, data_type: str) -> list:
    receipt_ids = [0, *range(2, 70), *[1] * 35]
    invoice_numbers = ["", "r2", *(f"R{n}" for n in range(2, 60)), *["R1"] * 30]
    if table == "termin_untyped":
        return NUMBER_TEXTS
    match column:
        case "nr" if table.startswith("rezept"):
            return [*range(80), 1, 1, 1]
        case "nr":
            return [*range(0, 600_000, 1000), *[1000] * 40]
        case "rez_nr" | "id":
            return receipt_ids
        case "nummer":
            return invoice_numbers
        case "rec_nummer" | "stornonummer":
            return invoice_numbers + [""] * (300 if column == "stornonummer" else 50)
        case "pat_adr_nr":
            return [*range(90), *[7] * 20]
        case "pat_versichertennummer":
            return ["", *(f"V{n}" for n in range(200))]
        case "mit_kurzname" | "kurzname":
            return EMPLOYEES
        case "pat_name" | "name":
            return NAMES
        case "text":
            return ["", "call MüLLER, ADA first", "roe, jo", "abc"]
        case "art":
            return ["K", "K", "P", "Z", "k", "P ", ""]
        case "land":
            return ["D", "DE", "d", ""]
        case "zustand":
            return ["O", "O", "B", "S"]
        case "ausgefallen":
            return [0, 0, 0, 0, 1, 2]
        case "teilzahlung":
            return [0.0, 0.0, 0.0, 0.00004, 10.0]
        case "eingangsdatum":
            return DAYS + [0] * 30
        case _ if column.startswith("mahndatum"):
            return [0, 0, 81500, 81514, 81528]
        case _ if "datum" in column or column in (
            "von",
            "bis",
            "changedate",
            "behandlungsbeginn",
        ):
            return DAYS
        case _:
            return VALUES_BY_TYPE.get(data_type, [None])
