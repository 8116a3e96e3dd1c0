"""Exact monetary arithmetic on the source's floating-point euro amounts.

Every amount is rounded to four decimals (half away from zero) before use. Tables store amounts as
decimals. Large aggregations sum *ticks*, fixed-point integers in units of 0.0001 euro, because Spark
sums integers about ten times faster than wide decimals. A sum of ticks can hold 900 trillion euros.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from careledger.functions.values import ColumnOrName, column

AMOUNT = "decimal(10,4)"
TOTAL = "decimal(20,4)"
TICKS_PER_EURO = 10_000


def amount(value: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used in models. A million euros or more overflows and fails the job."""
    return column(value).cast(AMOUNT)


def ticks(name: str) -> Column:
    """Convert a floating-point euro column to integer ticks (0.0001 euro). Null is treated as 0."""
    value = f"coalesce(`{name}`, 0D)"
    scaled = f"{value} * {TICKS_PER_EURO}"
    # Near a tie, floating-point error could change the rounding, so fall back to the slower decimal cast.
    exact = f"CAST({value} AS DECIMAL(18, 4)) * {TICKS_PER_EURO}"
    return expr(
        f"IF(abs({scaled} - rint({scaled})) < 0.4D, bigint(rint({scaled})), bigint({exact}))"
    )


def ticks_to_euros(total_ticks: ColumnOrName) -> Column:
    """Convert ticks to a decimal euro total."""
    return (column(total_ticks).cast("decimal(20,0)") * expr("0.0001BD")).cast(TOTAL)


def total(amounts: ColumnOrName, weight: Column | int = 1) -> Column:
    """Return the weighted sum of decimal amounts, ignoring nulls. The result is null if there are no values."""
    return ticks_to_euros(
        F.sum((column(amounts) * TICKS_PER_EURO).cast("bigint") * weight)
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Divide counts or totals, rounding half away from zero. Return null if the ratio is undefined.

    Decimal division prevents floating-point error from rounding down an exact tie such as 23 / 40.
    """
    decimal_type = "decimal(23,4)"
    return F.round(
        try_divide(
            column(numerator).cast(decimal_type), column(denominator).cast(decimal_type)
        ),
        decimals,
    )


def growth_rate(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change to two decimals (0.25 is +25%), or null if `previous` is 0 or null."""
    return rounded_ratio(current, previous, 2).cast("double") - 1
