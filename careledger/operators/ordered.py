"""Running sums, lag and lead over groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from careledger.checkpoints import materialize
from careledger.operators.skew import detect_hot_keys, is_hot_key, salted_join

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class ScanSpec:
    """Window columns to compute in a given `order`: running `sums`, `previous` (lag) and `following` (lead).

    Sums ignore nulls. Lag and lead inputs must not be null; wrap nullable values in a struct.
    """

    order: Sequence[str]
    sums: Mapping[str, Column] = field(default_factory=dict)
    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    spec: ScanSpec,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Add the window columns in `spec`, partitioned by `keys`, splitting hot keys across tasks.

    Non-skewed keys use a regular window. Hot keys are range-partitioned into evenly sized blocks.
    Each block is scanned independently, then combined with the carry-over values from the other blocks.

    Null keys form their own group. If `keys` is empty, the whole table is treated as one hot key.
    Hot keys are detected in `key_rows`, which defaults to `df`.
    """
    if not keys:
        return _scan_in_blocks(df, keys, spec)
    hot_keys = detect_hot_keys(df if key_rows is None else key_rows, keys)
    if not hot_keys:
        return _scan_in_windows(df, keys, spec)
    non_skewed_df = _scan_in_windows(df.filter(~is_hot_key(keys, hot_keys)), keys, spec)
    return non_skewed_df.unionByName(
        _scan_in_blocks(df.filter(is_hot_key(keys, hot_keys)), keys, spec)
    )


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater `value_col`, which must not be null.

    Avoids moving the whole table, or all tied rows, into a single task. `df` is read more than once.
    """
    value_counts = (
        df.groupBy(value_col)
        .agg(count("*").alias("_ties"))
        .withColumn("_negated", -col(value_col))
    )
    cumulative_counts = scan_in_order(
        value_counts, [], ScanSpec(["_negated"], sums={"_through": col("_ties")})
    )
    ranks = cumulative_counts.select(
        value_col, (col("_through") - col("_ties") + 1).alias(rank_col)
    )
    return salted_join(df, ranks, value_col, "left").select(*df.columns, rank_col)


def _scan_in_windows(df: DataFrame, keys: Sequence[str], spec: ScanSpec) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*spec.order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in spec.sums.items()}
        | {name: lag(value).over(window) for name, value in spec.previous.items()}
        | {name: lead(value).over(window) for name, value in spec.following.items()}
    )


def _scan_in_blocks(df: DataFrame, keys: Sequence[str], spec: ScanSpec) -> DataFrame:
    # The input partition id breaks ties, so even duplicate rows can be split across blocks. The blocks
    # are materialized because Spark would pick different range boundaries on each recomputation.
    partitioned_df = df.withColumn(
        _BLOCK_COLUMN, spark_partition_id()
    ).repartitionByRange(*keys, *spec.order, _BLOCK_COLUMN)
    blocks = materialize(partitioned_df.withColumn(_BLOCK_COLUMN, spark_partition_id()))

    def apply_carry(name: str) -> Column:
        local_value = col(name)
        carry = col(f"_carried.{name}")
        return (
            coalesce(local_value + carry, local_value, carry)
            if name in spec.sums
            else coalesce(local_value, carry)
        )

    return (
        _scan_in_windows(blocks, [*keys, _BLOCK_COLUMN], spec)
        .join(
            _compute_block_carries(blocks, keys, spec),
            struct(*keys, _BLOCK_COLUMN) == col("_carried_into"),
        )
        .select(
            *df.columns,
            *[
                apply_carry(name).alias(name)
                for name in (*spec.sums, *spec.previous, *spec.following)
            ],
        )
    )


def _compute_block_carries(
    blocks: DataFrame, keys: Sequence[str], spec: ScanSpec
) -> DataFrame:
    """Compute the carry-over values for each block. A group has at most one block per shuffle partition."""
    sort_key = struct(*spec.order)
    block_summaries = blocks.groupBy(*keys, _BLOCK_COLUMN).agg(
        *[F.sum(value).alias(name) for name, value in spec.sums.items()],
        *[max_by(value, sort_key).alias(name) for name, value in spec.previous.items()],
        *[
            min_by(value, sort_key).alias(name)
            for name, value in spec.following.items()
        ],
    )
    block_window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    carry = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in spec.sums],
        *[lag(name).over(block_window).alias(name) for name in spec.previous],
        *[lead(name).over(block_window).alias(name) for name in spec.following],
    )
    return block_summaries.select(
        struct(*keys, _BLOCK_COLUMN).alias("_carried_into"), carry.alias("_carried")
    )
