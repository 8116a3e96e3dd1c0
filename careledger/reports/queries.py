"""Compute reports directly from a folder of source tables without materializing a mart.

The report logic is defined once, against the treatment fact table. Each query here builds only the
subset of that table that its report needs.
"""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and

from careledger.defaults import AVERAGE_VALUE_SINCE, HISTORY_START, REPORTING_DATE
from careledger.functions.days import day_number, month_start
from careledger.functions.money import total
from careledger.models import marts
from careledger.models.direct import (
    read_appointment_fact_columns,
    read_held_treatments,
    read_receipt_fact_columns,
)
from careledger.operators import summaries
from careledger.operators.lookups import prefilter_by_keys
from careledger.operators.skew import salted_join
from careledger.reports import dashboard
from careledger.reports.dashboard import REPORTING_LAG


def appointments_month_to_date(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    lag: int = REPORTING_LAG,
) -> DataFrame:
    """Return the reporting month's treatment count to date, with growth over the same days a month earlier."""
    fact = read_held_treatments(
        spark, folder, period=dashboard.get_comparison_period(as_of, lag)
    )
    return dashboard.appointments_month_to_date(fact, as_of, lag)


def sum_gross_value_appointments_current_month(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    lag: int = REPORTING_LAG,
) -> DataFrame:
    """Return the reporting month's revenue to date, with growth over the same days a month earlier."""
    fact = read_held_treatments(
        spark, folder, period=dashboard.get_comparison_period(as_of, lag)
    )
    return dashboard.sum_gross_value_appointments_current_month(fact, as_of, lag)


def appointments_full_month(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    lag: int = REPORTING_LAG,
) -> DataFrame:
    """Return the treatment count for the full reporting month, with month-over-month growth."""
    fact = read_held_treatments(
        spark, folder, period=dashboard.get_comparison_period(as_of, lag)
    )
    return dashboard.appointments_full_month(fact, as_of, lag)


def sum_gross_value_open_appointments_without_invoice(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Sum the gross value of this year's unbilled appointments."""
    current_year_df = read_appointment_fact_columns(
        spark, folder, dashboard.get_calendar_year(as_of)
    )
    fact = _join_aggregated_appointments(
        read_receipt_fact_columns(spark, folder).select("receipt_id", "invoice_number"),
        current_year_df,
    )
    return dashboard.sum_gross_value_open_appointments_without_invoice(fact, as_of)


def number_and_value_of_new_receipts_current_month(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count recently issued prescriptions that have treatments and sum the value of those treatments."""
    start_day = day_number(month_start(as_of, -dashboard.NEW_RECEIPT_MONTHS))
    recent_receipts_df = read_receipt_fact_columns(
        spark, folder, f"datum >= {start_day}"
    ).select("receipt_id", "receipt_date")
    treatments_df = prefilter_by_keys(
        marts.held(read_appointment_fact_columns(spark, folder)),
        recent_receipts_df,
        "receipt_id",
    )
    fact = _join_aggregated_appointments(recent_receipts_df, treatments_df)
    return dashboard.number_and_value_of_new_receipts_current_month(fact, as_of)


def appointment_gross_value_by_employee_by_month(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Sum revenue by month and treating employee."""
    return dashboard.appointment_gross_value_by_employee_by_month(
        read_held_treatments(spark, folder)
    )


def average_appointment_gross_value_by_employee_by_month(
    spark: SparkSession, folder: str, since: date = AVERAGE_VALUE_SINCE
) -> DataFrame:
    """Return each employee's average treatment value from `since` onwards, sorted descending."""
    fact = read_held_treatments(spark, folder, period=(since, date.max))
    return dashboard.average_appointment_gross_value_by_employee_by_month(fact, since)


def appointment_type_share_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count treatments by month and payer type."""
    return dashboard.appointment_type_share_per_month(
        read_held_treatments(spark, folder, ["receipt_type"])
    )


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer type's share of monthly treatments, for the 100% stacked chart."""
    counts_df = appointment_type_share_per_month(spark, folder)
    return summaries.add_share_of_total(
        counts_df, ["appointment_month"], "appointments"
    )


def appointments_per_month_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Count treatments by month and treating employee."""
    return dashboard.appointments_per_month_per_employee(
        read_held_treatments(spark, folder)
    )


def number_of_appointments_per_week_this_year(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count treatments by employee and ISO week since the start of the year."""
    fact = read_held_treatments(
        spark, folder, period=(date(as_of.year, 1, 1), date.max)
    )
    return dashboard.number_of_appointments_per_week_this_year(fact, as_of)


def average_days_between_appointments_per_employee(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Return the average days between a prescription's visits per employee, sorted descending."""
    summary = marts.dim_receipts(
        read_held_treatments(spark, folder, marts.SUMMARY_COUNTS)
    )
    return dashboard.average_days_between_appointments_per_employee(summary)


def top_receipts_without_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Return all unbilled prescriptions with an assigned employee, sorted by descending completion ratio."""
    unbilled_df = read_receipt_fact_columns(
        spark, folder, "(rec_nummer IS NULL OR rec_nummer = '') AND mit_kurzname != ''"
    )
    appointments_df = prefilter_by_keys(
        read_appointment_fact_columns(spark, folder), unbilled_df, "receipt_id"
    )
    fact = _join_aggregated_appointments(unbilled_df, appointments_df, "left")
    return dashboard.top_receipts_without_invoice(fact)


def _join_aggregated_appointments(
    receipts_df: DataFrame,
    appointments_df: DataFrame,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join prescriptions to their appointments, pre-aggregated to total value and latest date.

    Only valid for reports that sum values or take the latest date and would not filter out any row of
    `appointments_df`. The join shuffles one row per prescription, so there are no hot keys.
    """
    aggregated_df = appointments_df.groupBy("receipt_id").agg(
        bool_and("is_cancelled").alias("is_cancelled"),
        F.max("appointment_date").alias("appointment_date"),
        total("appointment_gross_value").alias("appointment_gross_value"),
    )
    return salted_join(receipts_df, aggregated_df, "receipt_id", how)
