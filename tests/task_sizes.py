"""Small task size settings, and source tables large enough to span many partitions."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.tables import change, day

ROWS_PER_TASK = 200
SCAN_BYTES = 4096

# Allow for uneven partition sizes caused by hashing and sampling.
MAX_ROWS_PER_TASK = 3 * ROWS_PER_TASK


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return list(Counter(df.select(spark_partition_id()).collect()).values())


def make_skewed_tables() -> dict[str, list[dict]]:
    """Build synthetic tables with 3,000 appointments (a third of them walk-ins) and 3,000 invoice lines."""
    visit_defaults = {
        "datum": day("2024-08-01"),
        "ausgefallen": 0,
        "mit_kurzname": "AB",
    }
    expired_receipt = {"nr": 401, "pat_adr_nr": 401, "datum": day("2021-03-01")}
    row_ids = range(1, 3001)
    receipt_ids = range(1, 401)
    return {
        "termin": [
            {"nr": nr, "rez_nr": nr % 400 + 1 if nr % 3 else 1, **visit_defaults}
            for nr in row_ids
        ],
        "rezept": [{"nr": nr, "pat_adr_nr": nr} for nr in receipt_ids]
        + [expired_receipt],
        "rechnung": [{"id": nr, "nummer": str(nr)} for nr in receipt_ids],
        "rechnzeile": [
            {"nr": nr, "rez_nr": nr % 400 + 1, "rec_nummer": str(nr % 400 + 1)}
            for nr in row_ids
        ],
        "termin_changes": [
            change(nr, "U", nr=nr, rez_nr=nr % 399 + 2, **visit_defaults)
            for nr in range(1, 51)
        ],
    }


def make_tables_with_hot_invoice_number() -> dict[str, list[dict]]:
    """Add eight invoices and 1,000 lines sharing one invoice number to the skewed tables. Primary keys stay unique."""
    tables = make_skewed_tables()
    tables["rechnung"] += [{"id": nr, "nummer": ""} for nr in range(401, 409)]
    tables["rechnzeile"] += [{"nr": nr, "rec_nummer": ""} for nr in range(3001, 4001)]
    return tables
