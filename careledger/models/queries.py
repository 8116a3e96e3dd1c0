"""Queries that build each staging model and mart directly from a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from careledger.checkpoints import create_work_folder
from careledger.models import marts
from careledger.models.direct import read_held_treatments, read_staging_model
from careledger.storage.tables import StoredTable


def stg_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return typed appointments, with placeholder dates replaced by null."""
    return read_staging_model(spark, source_dir, "stg_appointments")


def stg_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return typed employee records without passwords or bank details."""
    return read_staging_model(spark, source_dir, "stg_employees")


def stg_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return typed prescriptions with their invoice, payer, counts, amounts and co-payment."""
    return read_staging_model(spark, source_dir, "stg_receipts")


def stg_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return typed invoices with pseudonymised private recipients and repaired reminder dates."""
    return read_staging_model(spark, source_dir, "stg_invoices")


def stg_invoice_line_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return typed invoice lines with the patient's pseudonym and age."""
    return read_staging_model(spark, source_dir, "stg_invoice_line_items")


def fct_receipts_to_appointments(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Write prescriptions joined to their appointments and return the stored table."""
    fact = marts.fct_receipts_to_appointments(
        stg_receipts(spark, source_dir), stg_appointments(spark, source_dir)
    )
    return _write_table(fact, destination)


def fct_accounting_documents(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Write invoices joined to their line items and return the stored table."""
    fact = marts.fct_accounting_documents(
        stg_invoices(spark, source_dir), stg_invoice_line_items(spark, source_dir)
    )
    return _write_table(fact, destination)


def dim_receipts(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the visit count and first and last date per prescription and employee, and return the stored table."""
    return _write_table(
        marts.dim_receipts(
            read_held_treatments(spark, source_dir, marts.SUMMARY_COUNTS)
        ),
        destination,
    )


def _write_table(df: DataFrame, destination: str | None) -> DataFrame:
    table = StoredTable(
        df.sparkSession, destination or create_work_folder(df.sparkSession, "mart")
    )
    return table.overwrite(df)
