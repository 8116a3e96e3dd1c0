"""The raw layer: all rows of each source table, without plaintext patient identifiers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from careledger.functions.hashing import pseudonym
from careledger.operators.privacy import (
    generalize_birth_year,
    pseudonymize,
    pseudonymize_where,
    suppress_columns,
)
from careledger.sources import schemas

RECEIPT_IDENTIFIERS = (
    "pat_name",
    "pat_geburtsdatum",
    "pat_versichertennummer",
    "arz_name",
)

INVOICE_LINE_COLUMNS = [
    name for name in schemas.INVOICE_LINES.names if name != "pat_versichertennummer"
]


def pseudonymize_notes(appointments: DataFrame) -> DataFrame:
    """Pseudonymise the free-text notes of appointments or their change records, as notes may contain names."""
    # Most notes are empty, and Spark hashes a constant only once.
    hashed = when(col("text") == "", pseudonym(lit(""))).otherwise(pseudonym("text"))
    return appointments.withColumn("text", hashed)


def extract_appointments(appointments: DataFrame) -> DataFrame:
    """Extract appointments, pseudonymising their notes."""
    return pseudonymize_notes(
        suppress_columns(appointments, schemas.APPOINTMENTS.names)
    )


def extract_employees(employees: DataFrame) -> DataFrame:
    """Extract employee records unchanged. They include passwords and bank details, which staging drops."""
    return suppress_columns(employees, schemas.EMPLOYEES.names)


def extract_receipts(receipts: DataFrame) -> DataFrame:
    """Extract prescriptions, pseudonymising patient name, birth date, insurance number and doctor name."""
    return pseudonymize(
        suppress_columns(receipts, schemas.RECEIPTS.names), RECEIPT_IDENTIFIERS
    )


def extract_invoices(invoices: DataFrame) -> DataFrame:
    """Extract invoices, pseudonymising private recipients (those with a blank insurer number)."""
    return pseudonymize_where(
        suppress_columns(invoices, schemas.INVOICES.names),
        ["name"],
        col("kas_ik") == "",
    )


def extract_invoice_line_items(lines: DataFrame) -> DataFrame:
    """Extract invoice lines with a pseudonymised patient name, only the year of birth and no insurance number."""
    return (
        suppress_columns(lines, INVOICE_LINE_COLUMNS)
        .transform(pseudonymize, ["pat_name"])
        .transform(generalize_birth_year, "pat_geburtsdatum", "pat_geburtsjahr")
    )


@dataclass(frozen=True)
class RawTable:
    """A raw table definition: its source table, the columns to read and the extract function."""

    source_table: str
    source_columns: list[str]
    extract: Callable[[DataFrame], DataFrame]


RAW_TABLES = {
    "raw_appointments": RawTable(
        "termin", schemas.APPOINTMENTS.names, extract_appointments
    ),
    "raw_employees": RawTable(
        "mitarbeiter", schemas.EMPLOYEES.names, extract_employees
    ),
    "raw_receipts": RawTable("rezept", schemas.RECEIPTS.names, extract_receipts),
    "raw_invoices": RawTable("rechnung", schemas.INVOICES.names, extract_invoices),
    "raw_invoice_line_items": RawTable(
        "rechnzeile", INVOICE_LINE_COLUMNS, extract_invoice_line_items
    ),
}
