"""De-identify personal data. Apply these transforms first, so that plaintext is never shuffled or stored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from careledger.functions import sql
from careledger.functions.days import year_of
from careledger.functions.hashing import pseudonym
from careledger.operators.conform import require_columns


def pseudonymize(
    rows: DataFrame,
    columns: Sequence[str],
    salt: str = "",
    charset: str = "UTF-8",
    bits: int = 512,
) -> DataFrame:
    """Replace the values of `columns` with their pseudonyms."""
    return rows.withColumns(
        {name: pseudonym(name, salt, charset, bits) for name in columns}
    )


def pseudonymize_where(
    rows: DataFrame, columns: Sequence[str], condition: Column
) -> DataFrame:
    """Pseudonymize string columns where `condition` is true. A null condition leaves them in plaintext."""
    return rows.withColumns(
        {
            name: when(condition, pseudonym(name)).otherwise(col(name))
            for name in columns
        }
    )


def generalize_birth_year(
    rows: DataFrame, birth_day: str, birth_year: str
) -> DataFrame:
    """Replace the day-number column `birth_day` with a `birth_year` column in the same position."""
    return rows.withColumn(birth_day, year_of(birth_day)).withColumnRenamed(
        birth_day, birth_year
    )


def suppress_columns(rows: DataFrame, allowed_columns: Sequence[str]) -> DataFrame:
    """Select only the allowed columns, so that new source columns do not leak downstream."""
    require_columns(rows, allowed_columns)
    return (
        rows
        if rows.columns == list(allowed_columns)
        else rows.selectExpr(*map(sql.identifier, allowed_columns))
    )
