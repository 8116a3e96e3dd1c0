"""Cast extracted data to its declared schema instead of inferring types from a sample."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, concat_ws, expr, sort_array
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from careledger.functions import sql

BAD_COLUMNS = "bad_columns"

# String representations of a missing number in text files exported from a data frame.
MISSING_NUMBER_TEXTS = ("", "NaN", "None")

INTEGER_PATTERN = r"\A-?[0-9]+(\.0)?\z"
DOUBLE_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


def require_columns(
    df_or_schema: DataFrame | StructType, columns: Iterable[str]
) -> None:
    """Raise `MissingColumnsError` unless all columns are present (case-insensitive)."""
    present = {
        name.lower()
        for name in (
            df_or_schema.names
            if isinstance(df_or_schema, StructType)
            else df_or_schema.columns
        )
    }
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)}")


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in `schema`, with their declared names, order and types.

    A missing column or a value that cannot be cast fails the job.
    """
    if df.schema == schema:
        return df
    require_columns(df, schema.names)
    casts = {
        field.name: f"CAST({sql.identifier(field.name)} AS {field.dataType.simpleString()})"
        for field in schema
    }
    return df.selectExpr(*sql.select_list(casts))


def flag_bad_numbers(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns, still as strings, and add `bad_columns`.

    `bad_columns` is a sorted, comma-separated list of the numeric columns whose value is neither a
    number of the declared type nor a missing-value marker. It is '' for a valid row.
    """
    require_columns(raw_df, schema.names)
    missing_markers = ", ".join(map(sql.literal, MISSING_NUMBER_TEXTS))

    # One check per type instead of one per column keeps the generated code small enough to compile.
    def find_invalid_columns(data_type: DataType, names: list[str]) -> Column:
        map_entries = ", ".join(
            f"{sql.literal(name)}, trim({sql.identifier(name)})" for name in names
        )
        is_invalid = f"text NOT IN ({missing_markers}) AND {_parse_number_sql('text', data_type)} IS NULL"
        return expr(
            f"map_keys(map_filter(map({map_entries}), (name, text) -> {is_invalid}))"
        )

    invalid_columns = concat(
        array(),
        *[
            find_invalid_columns(data_type, names)
            for data_type, names in _group_numeric_columns_by_type(schema).items()
        ],
    )
    return raw_df.select(
        *schema.names, concat_ws(",", sort_array(invalid_columns)).alias(BAD_COLUMNS)
    )


def parse_numbers(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the strings in columns declared as numeric. Missing and invalid values become null."""
    return raw_df.withColumns(
        {
            name: expr(_parse_number_sql(f"trim({sql.identifier(name)})", data_type))
            for data_type, names in _group_numeric_columns_by_type(schema).items()
            for name in names
        }
    )


def _group_numeric_columns_by_type(schema: StructType) -> dict[DataType, list[str]]:
    columns_by_type: dict[DataType, list[str]] = {}
    for field in schema:
        if isinstance(field.dataType, NumericType):
            columns_by_type.setdefault(field.dataType, []).append(field.name)
    return columns_by_type


def _parse_number_sql(text_sql: str, data_type: DataType) -> str:
    """Build SQL that parses a number strictly. A plain cast would also accept '1e3', '+1' or a leading tab."""
    if isinstance(data_type, IntegralType):
        pattern = INTEGER_PATTERN
        cast_sql = f"try_cast(substring_index({text_sql}, '.', 1) AS {data_type.simpleString()})"
    else:
        # A number with too many digits overflows to infinity instead of failing the cast.
        pattern = DOUBLE_PATTERN
        cast_sql = f"nullif(nullif(try_cast({text_sql} AS {data_type.simpleString()}), double('inf')), double('-inf'))"
    return f"IF({text_sql} RLIKE {sql.literal(pattern)}, {cast_sql}, NULL)"
