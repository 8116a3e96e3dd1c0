"""Column helpers for sentinel values, flags and codes. The source uses '' or 0 for missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, when

type ColumnOrName = Column | str

UNKNOWN = "unknown"

# Payer codes on prescriptions: private insurance, statutory insurance, other payers.
PAYER_LABELS = {"P": "PKV", "K": "GKV", "Z": "Sonstige"}

# Country codes on invoices and their ISO 3166 equivalents.
COUNTRY_CODES = {"D": "DE"}


def column(value: ColumnOrName) -> Column:
    """Resolve a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace is significant and is not trimmed."""
    return nullif(text, lit(""))


def zero_to_null(number: ColumnOrName) -> Column:
    """Replace the sentinel value 0 with null."""
    return nullif(number, lit(0))


def to_boolean(number: ColumnOrName) -> Column:
    """Convert a numeric flag to a boolean: false for 0 and true for nonzero. Nulls are preserved."""
    return column(number) != 0


def payer(code: ColumnOrName) -> Column:
    """Map a payer code to its reporting label by exact match. Unmapped codes and null return 'unknown'."""
    code = column(code)
    return coalesce(
        *[when(code == key, label) for key, label in PAYER_LABELS.items()], lit(UNKNOWN)
    )
