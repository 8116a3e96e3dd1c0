"""Shares and quantiles over pre-aggregated data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when


def add_share_of_total(
    totals: DataFrame, keys: Sequence[str], value_col: str, share_col: str = "share"
) -> DataFrame:
    """Add each row's share of its group's `value_col` total, or null if the total is 0.

    Each group is processed in a single task, so it should hold a few categories rather than raw rows.
    """
    return totals.withColumn(
        share_col,
        try_divide(value_col, F.sum(value_col).over(Window.partitionBy(*keys))),
    )


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
    *extra_aggregates: Column
) -> DataFrame:
    """Compute exact quantiles per group from a histogram with one row per distinct value and its count.

    A quantile is the smallest value with at least that percentage of the non-null values at or below
    it. Values such as days have low cardinality, so a group's histogram stays small regardless of the
    underlying row count. `extra_aggregates` are also evaluated over the histogram's rows.
    """
    group_window = Window.partitionBy(*keys)
    weight = when(col(value_col).isNotNull(), col(count_col))
    cumulative_count = F.sum(weight).over(
        group_window.orderBy(value_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    cumulative_df = histogram.withColumns(
        {"_reached": cumulative_count, "_size": F.sum(weight).over(group_window)}
    )
    quantiles = [
        F.min(
            when(col("_reached") * 100 >= col("_size") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(*extra_aggregates, *quantiles)
