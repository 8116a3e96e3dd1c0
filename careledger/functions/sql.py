"""Data cleansing rules that take and return Spark SQL expression strings.

They use strings because the staging views are built from them, and a catalog stores views as SQL text.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from careledger.functions.days import EPOCH
from careledger.functions.money import AMOUNT
from careledger.functions.values import UNKNOWN


def identifier(name: str) -> str:
    """Quote a column name so that it may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or a typed NULL for None."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def select_list(columns: Mapping[str, str]) -> list[str]:
    """Build aliased expressions for `DataFrame.selectExpr` or a SELECT statement."""
    return [
        f"{expression} AS {identifier(name)}" for name, expression in columns.items()
    ]


def day_to_date(
    day: str,
    min_valid: int | None = None,
    missing: int | None = None,
    epoch: date = EPOCH,
) -> str:
    """Convert a day number to a date. Values below `min_valid` or equal to `missing` become null."""
    if min_valid is not None:
        day = f"IF({day} >= {min_valid:d}, {day}, NULL)"
    if missing is not None:
        day = f"nullif({day}, {missing:d})"
    return f"date_add(DATE '{epoch.isoformat()}', {day})"


def blank_to_null(text: str) -> str:
    """Replace empty strings with null, without trimming whitespace."""
    return f"nullif({text}, '')"


def flag(number: str, default: bool | None = None) -> str:
    """Convert a numeric flag to a boolean: false for 0, true for nonzero and `default` for null."""
    return (
        f"({number} != 0)" if default is None else f"coalesce({number} != 0, {default})"
    )


def amount(value: str, zero_is_null: bool = False) -> str:
    """Cast to a decimal with four decimal places. A million or more overflows and fails the job."""
    if zero_is_null:
        value = f"nullif({value}, 0)"
    return f"CAST({value} AS {AMOUNT})"


def label(code: str, labels: Mapping[str, str], default: str | None = UNKNOWN) -> str:
    """Map a code to its label by exact match. Unmapped codes and null return `default`."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(text)}" for key, text in labels.items()
    )
    return (
        f"CASE {code} {cases} ELSE {literal(default)} END"
        if labels
        else literal(default)
    )


def age(on_date: str, birth_year: str) -> str:
    """Return the age a person reaches in the year of `on_date`."""
    return f"(year({on_date}) - {birth_year})"


def repaired_reminder_days(slots: Sequence[str]) -> list[str]:
    """Backfill empty reminder slots from later ones, and set consecutive duplicates to null.

    Only adjacent slots are compared, so if only the third is set, it ends up as both the first and the third.
    To count reminders, use `careledger.functions.dunning.reminder_level`.
    """
    days = [f"nullif({slot}, 0)" for slot in slots]
    repaired: list[str] = []
    for position in range(len(days)):
        backfilled = f"coalesce({', '.join(days[position:])})"
        repaired.append(
            f"nullif({backfilled}, {repaired[-1]})" if repaired else backfilled
        )
    return repaired
