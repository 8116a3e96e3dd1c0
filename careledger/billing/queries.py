"""Entry points that run the billing analyses on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careledger.billing import (
    claims,
    journal,
    prescriptions,
    receivables,
    reconciliation,
)
from careledger.checkpoints import create_work_folder
from careledger.defaults import REPORTING_DATE
from careledger.models.raw import extract_invoice_line_items
from careledger.sources.parquet import read_table, read_tables
from careledger.storage.tables import StoredTable


def receivables_aging(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return unpaid invoice amounts per recipient and ageing bucket."""
    return receivables.receivables_aging(
        read_table(spark, source_dir, "rechnung"), as_of
    )


def receivables_daily_balance(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the count and amount of unpaid invoices at the end of each day."""
    return receivables.receivables_daily_balance(
        read_table(spark, source_dir, "rechnung"), as_of
    )


def dunning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count invoices that reached each reminder level and those paid after a reminder."""
    return receivables.dunning_funnel(read_table(spark, source_dir, "rechnung"))


def insurer_payment_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return days to payment and the deduction rate per insurer and year."""
    return receivables.insurer_payment_scorecard(
        read_table(spark, source_dir, "rechnung")
    )


def payment_curve(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate each payer's cumulative share of invoices paid by days since issue, accounting for open invoices."""
    return receivables.payment_curve(read_table(spark, source_dir, "rechnung"), as_of)


def copayments_outstanding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return patients with outstanding co-payments."""
    return receivables.copayments_outstanding(read_table(spark, source_dir, "rezept"))


def invoice_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each invoice number's header total against its lines."""
    return reconciliation.invoice_line_reconciliation(
        *read_tables(spark, source_dir, "rechnung", "rechnzeile")
    )


def invoice_receipt_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how often the prescription ID on an invoice header matches the invoice's lines."""
    return reconciliation.invoice_receipt_link_audit(
        *read_tables(spark, source_dir, "rechnung", "rechnzeile")
    )


def treatment_billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare recorded, delivered and billed value per prescription to detect under- or overbilling."""
    tables = read_tables(spark, source_dir, "rezept", "termin", "rechnzeile")
    return reconciliation.treatment_billing_reconciliation(*tables)


def invoice_correction_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace each cancellation and reissued invoice back to the original invoice."""
    return reconciliation.invoice_correction_chains(
        read_table(spark, source_dir, "rechnung")
    )


def insurer_net_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the net amount billed per insurer and month, deducting each flat fee once."""
    return claims.insurer_net_billing(read_table(spark, source_dir, "rechnzeile"))


def price_volume_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each service's year-over-year growth into price and volume effects."""
    return claims.price_volume_mix(read_table(spark, source_dir, "rechnzeile"))


def billing_by_age_and_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the case mix: patients, prescriptions and billed value by age band and diagnosis."""
    invoices, lines = read_tables(spark, source_dir, "rechnung", "rechnzeile")
    return claims.billing_by_age_and_diagnosis(
        invoices, extract_invoice_line_items(lines)
    )


def approx_frequent_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most frequently billed combinations of diagnosis, service and insurer."""
    return claims.frequent_diagnoses(read_table(spark, source_dir, "rechnzeile"))


def service_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sets of services frequently billed on the same prescription."""
    return claims.service_bundles(read_table(spark, source_dir, "rechnzeile"))


def prescription_to_cash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track prescriptions from issue through treatment and invoicing to payment."""
    return prescriptions.prescription_to_cash(
        *read_tables(spark, source_dir, "rezept", "termin", "rechnung")
    )


def incomplete_receipts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how often prescriptions are billed before all their treatments are completed."""
    return prescriptions.incomplete_receipts_by_month(
        read_table(spark, source_dir, "rezept")
    )


def late_treatment_starts(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return statutory prescriptions that insurers may reject because treatment did not start on time."""
    return prescriptions.late_treatment_starts(
        *read_tables(spark, source_dir, "rezept", "termin"), as_of
    )


def top_referrers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three doctors by prescription value per site and year."""
    return prescriptions.top_referrers(read_table(spark, source_dir, "rezept"))


def accounting_journal(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the double-entry journal table and return each account's monthly turnover and balance."""
    journal_table = StoredTable(
        spark, destination or create_work_folder(spark, "journal")
    )
    return journal.account_balances(
        journal_table.overwrite(
            journal.postings(read_table(spark, source_dir, "rechnung"))
        )
    )
