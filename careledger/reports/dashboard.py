"""The twelve reports of the practice dashboard.

`fact` is the treatment fact table and `as_of` is the date the dashboard is viewed. The KPIs cover
the reporting month, which is `lag` months (default two) before the month of `as_of`, and compare it
with the previous month. Pass `lag=0` for the current month.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    dayofmonth,
    desc_nulls_last,
    isnotnull,
    isnull,
    trunc,
    try_divide,
    weekofyear,
    when,
)

from careledger.functions.days import Period, month_start
from careledger.functions.money import growth_rate, rounded_ratio, total
from careledger.functions.values import payer
from careledger.models.marts import DAYS_TYPE, copies, counted, held

REPORTING_LAG = 2
NEW_RECEIPT_MONTHS = 3

EMPLOYEE_COLUMN = "appointment_employee_short"
VALUE_COLUMN = "appointment_gross_value"


def get_comparison_period(as_of: date, lag: int = REPORTING_LAG) -> Period:
    """Return the date range covering the reporting month and the month before it."""
    return month_start(as_of, -lag - 1), month_start(as_of, -lag + 1)


def get_calendar_year(as_of: date) -> Period:
    """Return the date range of the calendar year containing `as_of`."""
    return date(as_of.year, 1, 1), date(as_of.year + 1, 1, 1)


def count_treatments(fact: DataFrame) -> Column:
    """Return an aggregate expression that counts appointments with a non-null ID."""
    return counted("appointment_id", copies(fact))


def revenue(fact: DataFrame) -> Column:
    """Return an aggregate expression that sums the gross value of appointments."""
    return total(VALUE_COLUMN, copies(fact))


def filter_unbilled(fact: DataFrame) -> DataFrame:
    """Filter to rows whose prescription has not been invoiced."""
    return fact.filter(isnull("invoice_number"))


def appointments_month_to_date(
    fact: DataFrame, as_of: date, lag: int = REPORTING_LAG
) -> DataFrame:
    """Return one row with the reporting month's treatment count up to `as_of.day` and its growth rate."""
    return _compute_monthly_kpi(
        _filter_month_to_date(fact, as_of), as_of, lag, counted, "appointment_id"
    )


def sum_gross_value_appointments_current_month(
    fact: DataFrame, as_of: date, lag: int = REPORTING_LAG
) -> DataFrame:
    """Return one row with the reporting month's revenue up to `as_of.day` and its growth rate.

    All KPI tiles share the same column names, so the revenue is in `number_of_appointments_current_month`.
    """
    return _compute_monthly_kpi(
        _filter_month_to_date(fact, as_of), as_of, lag, total, VALUE_COLUMN
    )


def appointments_full_month(
    fact: DataFrame, as_of: date, lag: int = REPORTING_LAG
) -> DataFrame:
    """Return one row with the treatment count for the full reporting month and its growth rate."""
    return _compute_monthly_kpi(fact, as_of, lag, counted, "appointment_id")


def sum_gross_value_open_appointments_without_invoice(
    fact: DataFrame, as_of: date
) -> DataFrame:
    """Return one row with the gross value of this year's unbilled appointments, including cancelled ones."""
    current_year_df = _filter_date_range(
        filter_unbilled(fact), *get_calendar_year(as_of)
    )
    return current_year_df.agg(revenue(fact).alias("open_gross_value"))


def number_and_value_of_new_receipts_current_month(
    fact: DataFrame, as_of: date, months: int = NEW_RECEIPT_MONTHS
) -> DataFrame:
    """Return one row with the count and revenue of treated prescriptions issued since the month `months` ago."""
    recent_df = held(fact).filter(col("receipt_date") >= month_start(as_of, -months))
    return recent_df.agg(
        count_distinct("receipt_id").alias("number_of_new_receipts"),
        revenue(fact).alias("gross_value_of_new_receipts"),
    )


def appointment_gross_value_by_employee_by_month(fact: DataFrame) -> DataFrame:
    """Sum revenue by month and treating employee. Null dates and employees form their own groups."""
    return (
        held(fact)
        .groupBy(_appointment_month(), EMPLOYEE_COLUMN)
        .agg(revenue(fact).alias(VALUE_COLUMN))
    )


def average_appointment_gross_value_by_employee_by_month(
    fact: DataFrame, since: date
) -> DataFrame:
    """Return each employee's average treatment value across all months from `since`, sorted descending."""
    output_column = "average_appointment_gross_value"
    avg_value = try_divide(
        revenue(fact).cast("double"), counted(VALUE_COLUMN, copies(fact))
    )
    recent_df = held(fact).filter(col("appointment_date") >= since)
    return (
        recent_df.groupBy(EMPLOYEE_COLUMN)
        .agg(avg_value.alias(output_column))
        .orderBy(desc_nulls_last(output_column), EMPLOYEE_COLUMN)
    )


def appointment_type_share_per_month(fact: DataFrame) -> DataFrame:
    """Count treatments by month and payer type."""
    grouped = held(fact).groupBy(
        _appointment_month(), payer("receipt_type").alias("receipt_type")
    )
    return grouped.agg(count_treatments(fact).alias("appointments"))


def appointments_per_month_per_employee(fact: DataFrame) -> DataFrame:
    """Count treatments by month and treating employee."""
    return (
        held(fact)
        .groupBy(_appointment_month(), EMPLOYEE_COLUMN)
        .agg(count_treatments(fact).alias("number_of_appointments"))
    )


def number_of_appointments_per_week_this_year(
    fact: DataFrame, as_of: date
) -> DataFrame:
    """Count treatments by employee and ISO week from 1 January onwards.

    The grouping key excludes the year, so bookings for next January count towards this January's weeks.
    """
    return (
        held(fact)
        .filter(col("appointment_date") >= date(as_of.year, 1, 1))
        .groupBy(EMPLOYEE_COLUMN, weekofyear("appointment_date").alias("iso_week"))
        .agg(count_treatments(fact).alias("number_of_appointments_per_week"))
    )


def average_days_between_appointments_per_employee(summary: DataFrame) -> DataFrame:
    """Return each employee's pooled average of days between visits from `dim_receipts`, sorted descending.

    A prescription with n visits contributes n - 1 intervals, so one with only undated visits contributes -1.
    """
    output_column = "average_days_between_appointments"
    total_days = F.sum("days_between_first_and_last_appointment")
    interval_count = F.sum(col("appointment_count") - 1)
    averages_df = summary.groupBy(EMPLOYEE_COLUMN).agg(
        rounded_ratio(total_days, interval_count, 4)
        .cast(DAYS_TYPE)
        .alias(output_column)
    )
    return averages_df.orderBy(desc_nulls_last(output_column), EMPLOYEE_COLUMN)


def top_receipts_without_invoice(fact: DataFrame) -> DataFrame:
    """Return all unbilled prescriptions with an assigned employee, sorted by descending completion ratio."""
    completion_ratio = try_divide("appointments_on_receipt", "treatments_on_receipt")
    return (
        filter_unbilled(fact)
        .filter(isnotnull("receipt_employee_short"))
        .groupBy("receipt_id", "receipt_employee_short")
        .agg(
            F.max("appointment_date").alias("last_appointment_date"),
            F.max("number_of_treatments").alias("treatments_on_receipt"),
            F.max("number_of_appointments").alias("appointments_on_receipt"),
        )
        .orderBy(
            completion_ratio.desc_nulls_last(), "receipt_id", "receipt_employee_short"
        )
    )


def pages(
    fact: DataFrame,
    summary: DataFrame,
    as_of: date,
    since: date,
    lag: int = REPORTING_LAG,
) -> dict[str, dict[str, DataFrame]]:
    """Build all dashboard reports, keyed by page and then by report function name."""
    report_args_by_page = {
        "overview": {
            appointments_month_to_date: (fact, as_of, lag),
            sum_gross_value_appointments_current_month: (fact, as_of, lag),
            sum_gross_value_open_appointments_without_invoice: (fact, as_of),
            number_and_value_of_new_receipts_current_month: (fact, as_of),
        },
        "practice": {
            appointment_gross_value_by_employee_by_month: (fact,),
            average_appointment_gross_value_by_employee_by_month: (fact, since),
            appointment_type_share_per_month: (fact,),
        },
        "therapies": {
            appointments_per_month_per_employee: (fact,),
            appointments_full_month: (fact, as_of, lag),
            number_of_appointments_per_week_this_year: (fact, as_of),
        },
        "employees": {average_days_between_appointments_per_employee: (summary,)},
        "billing": {top_receipts_without_invoice: (fact,)},
    }
    return {
        page: {
            report_fn.__name__: report_fn(*args) for report_fn, args in reports.items()
        }
        for page, reports in report_args_by_page.items()
    }


def _compute_monthly_kpi(
    fact: DataFrame,
    as_of: date,
    lag: int,
    agg_fn: Callable[[Column, Column], Column],
    measure: str,
) -> DataFrame:
    in_reporting_month = col("appointment_date") >= month_start(as_of, -lag)
    current = agg_fn(when(in_reporting_month, col(measure)), copies(fact))
    previous = agg_fn(when(~in_reporting_month, col(measure)), copies(fact))
    return _filter_date_range(held(fact), *get_comparison_period(as_of, lag)).agg(
        current.alias("number_of_appointments_current_month"),
        growth_rate(current, previous).alias("compared_to_previous_month"),
    )


def _filter_date_range(fact: DataFrame, start: date, end: date) -> DataFrame:
    return fact.filter(
        (col("appointment_date") >= start) & (col("appointment_date") < end)
    )


def _filter_month_to_date(fact: DataFrame, as_of: date) -> DataFrame:
    return fact.filter(dayofmonth("appointment_date") <= as_of.day)


def _appointment_month() -> Column:
    return trunc("appointment_date", "month").alias("appointment_month")
