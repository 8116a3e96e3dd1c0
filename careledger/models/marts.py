"""The mart layer: the treatment and accounting fact tables and the prescription summary."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, isnotnull, lit, when, zeroifnull

from careledger.functions import sql
from careledger.functions.money import rounded_ratio
from careledger.functions.values import ColumnOrName
from careledger.operators.skew import salted_join

DAYS_TYPE = "decimal(12,4)"

# Columns of the two fact tables, in schema order.
TREATMENT_COLUMNS = """
    receipt_id appointment_id invoice_number receipt_date appointment_date receipt_employee_short
    appointment_employee_short insurance_name receipt_type number_of_treatments number_of_appointments
    number_of_cancellations is_receipt_incomplete appointment_type is_cancelled is_house_call
    is_retirement_home appointment_gross_value appointment_supplementary_value receipt_gross_value
    receipt_net_value receipt_supplementary_value receipt_flat_rate
""".split()

ACCOUNTING_INVOICE_COLUMNS = """
    invoice_id invoice_number is_cancellation cancellation_invoice_number invoice_date due_date
    first_dunning_date second_dunning_date third_dunning_date invoice_recipient_type recipient_name
    invoice_status total_gross partial_payment deduction
""".split()

ACCOUNTING_LINE_COLUMNS = """
    receipt_id patient_name patient_year_of_birth patient_age insurance_name line_total_gross supplement
    total_net own_share flat_rate
""".split()

# Sort order within each file of the treatment fact. Null appointment dates sort first.
TREATMENT_ORDER = ("receipt_id", "appointment_date")

# Prescription columns that the summary groups by, in addition to `receipt_id`.
SUMMARY_COUNTS = ("number_of_treatments", "number_of_appointments")

# Row weight used when duplicate prescriptions are counted instead of fanning out the join.
DUPLICATE_COUNT_COLUMN = "copies"


def select_receipt_fact_columns(receipts: DataFrame) -> DataFrame:
    """Select the treatment fact columns that come from staged prescriptions."""
    billed_early = (
        "invoice_number IS NOT NULL AND number_of_appointments < number_of_treatments"
    )
    return receipts.selectExpr(
        *[name for name in receipts.columns if name in TREATMENT_COLUMNS],
        f"({billed_early}) IS TRUE AS is_receipt_incomplete",
        f"{sql.blank_to_null('employee_short')} AS receipt_employee_short",
        "gross_amount AS receipt_gross_value",
        "net_amount AS receipt_net_value",
        "supplementary_payment AS receipt_supplementary_value",
        "flat_rate AS receipt_flat_rate",
    )


def select_appointment_fact_columns(appointments: DataFrame) -> DataFrame:
    """Select the treatment fact columns that come from staged appointments."""
    return appointments.selectExpr(
        *[name for name in appointments.columns if name in TREATMENT_COLUMNS],
        f"{sql.blank_to_null('employee_short')} AS appointment_employee_short",
        "gross_value AS appointment_gross_value",
        "supplementary_value AS appointment_supplementary_value",
    )


def fct_receipts_to_appointments(
    receipts: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Left join staged prescriptions to their appointments, sorted within partitions for storage.

    A prescription without appointments yields one row; appointments without a prescription are dropped.
    `is_receipt_incomplete` flags prescriptions billed before all their treatments took place. The
    `receipt_` amounts repeat on every row of a prescription and must not be summed.
    """
    fact = _join_details(
        select_receipt_fact_columns(receipts),
        select_appointment_fact_columns(appointments),
        "receipt_id",
    )
    return fact.selectExpr(*TREATMENT_COLUMNS).sortWithinPartitions(*TREATMENT_ORDER)


def fct_accounting_documents(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join staged invoices to their line items, sorted newest first within partitions.

    An invoice without lines yields one row. Invoice numbers are matched exactly, including '', and invoices
    that share a number each get all of its lines. `receipt_id` comes from the line because the header value
    is often wrong. Invoice amounts repeat on every line of an invoice, and `flat_rate` on every line of a
    prescription, so they must not be summed.
    """
    invoices = invoices.withColumn(
        "is_cancellation", col("cancellation_invoice_number").isNotNull()
    )
    lines = lines.withColumnRenamed("total_gross", "line_total_gross")
    documents = _join_details(
        invoices.selectExpr(*ACCOUNTING_INVOICE_COLUMNS),
        lines.selectExpr(
            "invoice_number", "invoice_line_item_id", *ACCOUNTING_LINE_COLUMNS
        ),
        "invoice_number",
    )
    ordered = documents.sortWithinPartitions(
        desc("invoice_id"), desc("invoice_line_item_id")
    )
    return ordered.selectExpr(*ACCOUNTING_INVOICE_COLUMNS, *ACCOUNTING_LINE_COLUMNS)


def _join_details(headers: DataFrame, details: DataFrame, join_key: str) -> DataFrame:
    """Left join without broadcasting `details`, the larger side, keeping tasks small enough to sort."""
    return salted_join(
        headers,
        details,
        join_key,
        "left",
        right_repeats=True,
        hint="merge",
        bounded=True,
    )


def held(treatment_fact: DataFrame) -> DataFrame:
    """Filter to non-cancelled appointments. Rows with a null `is_cancelled` are dropped."""
    return treatment_fact.filter(~col("is_cancelled"))


def copies(treatment_fact: DataFrame) -> Column:
    """Return the row weight: the duplicate count column if present, otherwise 1."""
    return (
        col(DUPLICATE_COUNT_COLUMN)
        if DUPLICATE_COUNT_COLUMN in treatment_fact.columns
        else lit(1)
    )


def counted(values: ColumnOrName, weight: Column) -> Column:
    """Return the weighted count of non-null values."""
    return zeroifnull(F.sum(when(isnotnull(values), weight)))


def dim_receipts(treatment_fact: DataFrame) -> DataFrame:
    """Summarise the course of treatment per prescription and treating employee.

    Only dated, non-cancelled appointments count as visits. The average divides the date span by the
    number of visits, not by the number of gaps between them.
    """
    span_days = datediff(F.max("appointment_date"), F.min("appointment_date"))
    visit_count = counted("appointment_date", copies(treatment_fact))
    return (
        held(treatment_fact)
        .filter(col("appointment_employee_short").isNotNull())
        .groupBy("receipt_id", "appointment_employee_short", *SUMMARY_COUNTS)
        .agg(
            visit_count.alias("appointment_count"),
            F.min("appointment_date").alias("first_appointment_date"),
            F.max("appointment_date").alias("last_appointment_date"),
            span_days.alias("days_between_first_and_last_appointment"),
            rounded_ratio(span_days, visit_count, 4)
            .cast(DAYS_TYPE)
            .alias("average_days_between_appointments"),
        )
    )


@dataclass(frozen=True)
class Mart:
    """A mart definition: its input tables or views and its build function."""

    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]


MARTS = {
    "fct_receipts_to_appointments": Mart(
        ("stg_receipts", "stg_appointments"), fct_receipts_to_appointments
    ),
    "fct_accounting_documents": Mart(
        ("stg_invoices", "stg_invoice_line_items"), fct_accounting_documents
    ),
    "dim_receipts": Mart(("fct_receipts_to_appointments",), dim_receipts),
}
