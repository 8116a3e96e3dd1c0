"""Summary tables that report job outcomes."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from careledger.functions import sql

BUILT, SKIPPED = "built", "skipped"


def build_outcome_table(
    spark: SparkSession, labels: list[str], entries: Iterable[tuple]
) -> DataFrame:
    """Build one row per entry: a string for each label, then `row_count` from an int, None or a DataFrame to count."""
    single_row_df = spark.sql("VALUES (1)")

    def build_row(
        label_values: list[str | None], count_source: DataFrame | int | None
    ) -> DataFrame:
        label_exprs = sql.select_list(
            dict(zip(labels, map(sql.literal, label_values), strict=True))
        )
        if isinstance(count_source, DataFrame):
            return count_source.selectExpr(*label_exprs, "count(*) AS row_count")
        return single_row_df.selectExpr(
            *label_exprs,
            f"bigint({'NULL' if count_source is None else count_source}) AS row_count",
        )

    return reduce(
        DataFrame.union,
        [
            build_row(label_values, count_source)
            for *label_values, count_source in entries
        ],
    )
