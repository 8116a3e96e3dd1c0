"""Column profiling for the undocumented source tables. Each table is scanned once."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)
from pyspark.sql.types import NumericType, StringType, StructField

from careledger.functions import sql
from careledger.functions.days import FIRST_PLAUSIBLE_DAY, day_number, to_date
from careledger.functions.dunning import REMINDER_SLOTS

# The source columns that staging decodes as dates.
DAY_COLUMNS = {
    "termin": ("datum", "changedate"),
    "mitarbeiter": ("changedate",),
    "rezept": ("datum", "behandlungsbeginn", "zuz_datum", "changedate"),
    "rechnung": (
        "datum",
        "von",
        "bis",
        "faelligkeitsdatum",
        *REMINDER_SLOTS,
        "eingangsdatum",
        "changedate",
    ),
    "rechnzeile": ("von", "bis", "rez_datum"),
}

# 2^14 registers give HyperLogLog a standard error of 0.8%.
SKETCH_BITS = 14

# Pre-aggregate the per-partition sketches into this many groups to avoid merging them all in one task.
MERGE_GROUPS = 256


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row, null, placeholder ('' or 0) and approximate distinct counts, and max string length.

    The result contains no source values, so it is safe to share.
    """
    partial_profiles = reduce(
        DataFrame.unionByName,
        [_compute_partial_profiles(name, df) for name, df in tables.items()],
    )
    return partial_profiles.groupBy("table_name", "column_name").agg(
        expr("coalesce(sum(row_count), 0) AS row_count"),
        expr("coalesce(sum(row_count - filled), 0) AS null_rows"),
        expr("coalesce(sum(unset), 0) AS unset_rows"),
        F.max("longest").alias("max_length"),
        hll_sketch_estimate(hll_union_agg("sketch", True)).alias("distinct_estimate"),
    )


def _compute_partial_profiles(table: str, df: DataFrame) -> DataFrame:
    # Sketch aggregates evaluate their arguments in interpreted mode, so project the inputs first to use codegen.
    input_exprs = [
        expression
        for index, field in enumerate(df.schema)
        for expression in _hash_and_size_sql(index, field)
    ]
    metrics_sql = ", ".join(
        _column_metrics_sql(index, field) for index, field in enumerate(df.schema)
    )
    partial_profiles = (
        df.selectExpr(
            f"spark_partition_id() % {MERGE_GROUPS} AS merge_group", *input_exprs
        )
        .groupBy("merge_group")
        .agg(count("*").alias("row_count"), expr(f"array({metrics_sql}) AS measures"))
        .select("row_count", inline("measures"))
    )
    # Add one row per column with null metrics so that the columns of an empty table still appear.
    values_sql = ", ".join(f"({sql.literal(name)})" for name in df.columns)
    column_names_df = df.sparkSession.sql(f"VALUES {values_sql} AS listed(column_name)")
    return partial_profiles.unionByName(
        column_names_df, allowMissingColumns=True
    ).withColumn("table_name", lit(table))


def _hash_and_size_sql(index: int, field: StructField) -> tuple[str, str]:
    """Build null-preserving SQL for a value's hash and size (length for strings, 0 for numeric zero, otherwise 1)."""
    column = sql.identifier(field.name)
    match field.dataType:
        case StringType():
            size_sql = f"char_length({column})"
        case NumericType():
            size_sql = f"int({column} != 0)"
        case _:
            size_sql = f"nvl2({column}, 1, NULL)"
    return (
        f"nvl2({column}, xxhash64({column}), NULL) AS hash_{index}",
        f"{size_sql} AS size_{index}",
    )


def _column_metrics_sql(index: int, field: StructField) -> str:
    """Build a SQL struct of the profiling aggregates for one column.

    Uses SQL because building hundreds of aggregates with the Column API takes longer than running them.
    """
    size_column = f"size_{index}"
    max_length_sql = (
        f"max({size_column})" if isinstance(field.dataType, StringType) else "int(NULL)"
    )
    return f"""struct(
        {sql.literal(field.name)} AS column_name,
        count({size_column}) AS filled,
        count_if({size_column} = 0) AS unset,
        {max_length_sql} AS longest,
        hll_sketch_agg(hash_{index}, {SKETCH_BITS}) AS sketch
    )"""


def date_sentinel_audit(
    tables: Mapping[str, DataFrame],
    as_of: date,
    day_columns: Mapping[str, Sequence[str]] = DAY_COLUMNS,
) -> DataFrame:
    """Count the null, zero, implausibly early, future (after `as_of`) and plausible values in each date column."""
    as_of_day = day_number(as_of)

    def build_metrics_sql(table: str, column: str) -> str:
        plausible_sql = f"{column} >= {FIRST_PLAUSIBLE_DAY} AND {column} <= {as_of_day}"
        return f"""struct(
            '{table}' AS table_name,
            '{column}' AS column_name,
            count_if({column} IS NULL) AS null_rows,
            count_if({column} = 0) AS zero_rows,
            count_if({column} != 0 AND {column} < {FIRST_PLAUSIBLE_DAY}) AS early_rows,
            count_if({column} > {as_of_day}) AS future_rows,
            count_if({plausible_sql}) AS plausible_rows,
            min(IF({plausible_sql}, {column}, NULL)) AS first_date,
            max(IF({plausible_sql}, {column}, NULL)) AS last_date
        )"""

    table_audits = [
        tables[table].selectExpr(
            f"array({', '.join(build_metrics_sql(table, column) for column in columns)}) AS audits"
        )
        for table, columns in day_columns.items()
    ]
    column_audits = reduce(DataFrame.unionByName, table_audits).select(inline("audits"))
    return column_audits.withColumns(
        {name: to_date(name) for name in ("first_date", "last_date")}
    )
