"""Audits of the personal data that remains exposed after pseudonymisation.

These audits read the cleartext source tables. Names are hashed before any shuffle and never appear in the output.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, contains, count, translate, trim

from careledger.functions.days import year_of
from careledger.functions.hashing import pseudonym
from careledger.functions.values import blank_to_null
from careledger.operators.skew import salted_join


def clear_name_audit(receipts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Find records that would leak a patient's name into the warehouse in cleartext.

    These are invoices addressed to a patient but not marked as personal, and prescriptions whose
    free text contains their own patient's name.
    """
    named_receipts = receipts.filter(trim("pat_name") != "")
    patients = named_receipts.select(
        pseudonym(_normalize_text("pat_name")).alias("person")
    ).distinct()
    unmasked_invoices = invoices.filter(~col("kas_ik").eqNullSafe(""))
    recipients = unmasked_invoices.select(
        "id", pseudonym(_normalize_text("name")).alias("person")
    )
    invoice_leaks = salted_join(recipients, patients, "person", "left_semi")
    receipt_leaks = named_receipts.filter(
        (col("text") != "")
        & contains(_normalize_text("text"), _normalize_text("pat_name"))
    )
    return invoice_leaks.selectExpr(
        "'rechnung.name' AS source_column", "id AS record_id"
    ).unionByName(
        receipt_leaks.selectExpr("'rezept.text' AS source_column", "nr AS record_id")
    )


def reidentification_risk(invoice_lines: DataFrame) -> DataFrame:
    """Count how many patients share each profile of birth year, insurance status, insurer and diagnosis.

    Returns one row per profile size. A patient in a profile of size 1 can be linked to their pseudonym
    by anyone who knows these four quasi-identifiers. `cumulative_share` is the fraction of invoice lines
    in profiles of that size or smaller.
    """
    quasi_identifiers = {
        name: blank_to_null(name) for name in ("pat_status", "kas_ik", "dia_diagnose")
    }
    quasi_identifiers["birth_year"] = year_of("pat_geburtsdatum")
    size_distribution = (
        invoice_lines.filter(col("pat_name") != "")
        .withColumns(quasi_identifiers)
        .groupBy(*quasi_identifiers, pseudonym("pat_name"))
        .count()
        .groupBy(*quasi_identifiers)
        .agg(count("*").alias("profile_size"), F.sum("count").alias("line_rows"))
        .groupBy("profile_size")
        .agg(count("*").alias("profiles"), F.sum("line_rows").alias("line_rows"))
    )
    # An unpartitioned window is safe: n lines yield fewer than sqrt(2n) distinct sizes, which fit in one task.
    cumulative_window = Window.orderBy("profile_size")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("line_rows").over(cumulative_window) / F.sum(
        "line_rows"
    ).over(total_window)
    return size_distribution.withColumn("cumulative_share", cumulative_share)


def _normalize_text(column: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    return translate(trim(column), ascii_uppercase, ascii_lowercase)
