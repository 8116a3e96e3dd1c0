"""Date helpers. The source stores dates as day numbers: the number of days since 1801-01-01."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_add,
    date_format,
    expr,
    floor,
    lit,
    trunc,
    when,
)

from careledger.functions.values import ColumnOrName, column

# A half-open date range: [start, end).
type Period = tuple[date, date]

EPOCH = date(1801, 1, 1)

# 1992-08-27. Smaller day numbers are placeholders, not real dates.
FIRST_PLAUSIBLE_DAY = 70000


def day_number(day: date) -> int:
    """Convert a date to a day number. Filtering on stored day numbers allows Parquet predicate pushdown."""
    return (day - EPOCH).days


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def to_date(day: ColumnOrName, epoch: date = EPOCH) -> Column:
    """Convert a day number to a date without checking for placeholders, so 0 maps to the epoch."""
    return date_add(expr(f"DATE '{epoch.isoformat()}'"), column(day))


def is_plausible(day: ColumnOrName) -> Column:
    """Check whether a day number is a real date rather than a placeholder."""
    return column(day) >= FIRST_PLAUSIBLE_DAY


def plausible_day(day: ColumnOrName) -> Column:
    """Return the day number, or null if it is a placeholder."""
    return when(is_plausible(day), column(day))


def month_of(day: ColumnOrName) -> Column:
    """Convert a day number to a date truncated to the start of the month."""
    return trunc(to_date(day), "month")


def year_of(day: ColumnOrName) -> Column:
    """Return the calendar year of a day number."""
    return F.year(to_date(day))


def day_bucket(day: ColumnOrName, bucket_size: int) -> Column:
    """Return the bucket index of a day number, using buckets of `bucket_size` days.

    Days in the same bucket are less than `bucket_size` apart, so finding gaps of at least that length
    requires only the minimum and maximum day of each bucket.
    """
    return floor(column(day) / bucket_size)


def reporting_periods(month: ColumnOrName) -> Column:
    """Return the reporting periods that a month rolls up to, e.g. '2024-08', '2024' and 'all'.

    A null month maps to 'undated' and 'all'.
    """
    month = column(month)
    periods = array(
        date_format(month, "yyyy-MM"), date_format(month, "yyyy"), lit("all")
    )
    return when(month.isNotNull(), periods).otherwise(array(lit("undated"), lit("all")))
