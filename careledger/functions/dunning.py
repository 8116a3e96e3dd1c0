"""Payment reminder expressions. Invoices have three reminder date columns, which staff populate in any order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, array_size, coalesce, expr, lit

from careledger.functions import sql
from careledger.functions.values import zero_to_null

REMINDER_SLOTS = ("mahndatum_1", "mahndatum_2", "mahndatum_3")


def reminder_days(reminder_cols: Sequence[str] = REMINDER_SLOTS) -> list[Column]:
    """Return the day number in each reminder column, or null where it is unset."""
    return [zero_to_null(col_name) for col_name in reminder_cols]


def repaired_reminder_days(
    reminder_cols: Sequence[str] = REMINDER_SLOTS,
) -> list[Column]:
    """Return the day numbers of the first, second and third reminders, using the staging layer's cleaning rules."""
    return [
        expr(day)
        for day in sql.repaired_reminder_days(
            [sql.identifier(col_name) for col_name in reminder_cols]
        )
    ]


def reminder_level(reminder_cols: Sequence[str] = REMINDER_SLOTS) -> Column:
    """Count the distinct reminder dates (0 to 3), regardless of which columns hold them."""
    days = array(*[coalesce(col_name, lit(0)) for col_name in reminder_cols])
    return array_size(array_except(days, array(lit(0))))
