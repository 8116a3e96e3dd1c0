"""Generic operators that convert source encodings to proper types, replacing the existing columns."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from careledger.functions import sql
from careledger.functions.days import EPOCH, to_date
from careledger.functions.dunning import repaired_reminder_days
from careledger.functions.values import UNKNOWN


def decode_day_numbers(
    rows: DataFrame, columns: Sequence[str], epoch: date = EPOCH
) -> DataFrame:
    """Convert day numbers to dates, including placeholders: 0 becomes the epoch."""
    return _transform_columns(rows, columns, partial(sql.day_to_date, epoch=epoch))


def decode_guarded_dates(
    rows: DataFrame,
    columns: Sequence[str],
    min_valid: int | None = None,
    missing: int | None = None,
) -> DataFrame:
    """Convert day numbers to dates. Values below `min_valid` or equal to `missing` become null."""
    return _transform_columns(
        rows, columns, partial(sql.day_to_date, min_valid=min_valid, missing=missing)
    )


def blanks_to_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null. Whitespace is not trimmed."""
    return _transform_columns(rows, columns, sql.blank_to_null)


def cast_flags(
    rows: DataFrame, columns: Sequence[str], default: bool | None = None
) -> DataFrame:
    """Cast numeric flags to booleans: 0 is false and any other number is true. Null becomes `default`."""
    return _transform_columns(rows, columns, partial(sql.flag, default=default))


def cast_amounts(
    rows: DataFrame, columns: Sequence[str], zero_is_null: bool = False
) -> DataFrame:
    """Cast floating-point amounts to decimals with a scale of 4. Overflow fails the job."""
    return _transform_columns(
        rows, columns, partial(sql.amount, zero_is_null=zero_is_null)
    )


def map_codes(
    rows: DataFrame,
    column: str,
    labels: Mapping[str, str],
    default: str | None = UNKNOWN,
) -> DataFrame:
    """Map codes to their labels. Unmapped codes and nulls become `default`."""
    return _transform_columns(
        rows, [column], partial(sql.label, labels=labels, default=default)
    )


def repair_dunning_dates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert three sparsely populated reminder columns to the first, second and third reminder dates."""
    repaired_days = repaired_reminder_days(columns)
    return rows.withColumns(
        {name: to_date(day) for name, day in zip(columns, repaired_days, strict=True)}
    )


def derive_patient_age(
    rows: DataFrame, on_date: str, birth_year: str, age: str = "patient_age"
) -> DataFrame:
    """Add the age that the patient reaches in the year of `on_date`."""
    return rows.withColumn(
        age, expr(sql.age(sql.identifier(on_date), sql.identifier(birth_year)))
    )


def _transform_columns(
    rows: DataFrame, columns: Sequence[str], build_expr: Callable[[str], str]
) -> DataFrame:
    return rows.withColumns(
        {name: expr(build_expr(sql.identifier(name))) for name in columns}
    )
