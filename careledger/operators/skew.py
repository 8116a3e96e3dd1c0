"""Joins that stay balanced under data skew.

All walk-in appointments share one prescription, and placeholders such as 0, '' and null cause similar
skew. Adaptive query execution (AQE) cannot split a skewed key on the nullable side of an outer join, or
when the other side is the output of an aggregation. Nor does it detect join fan-out, where a few rows
on each side produce many. This module therefore detects hot keys by sampling and salts them.

Spark also sizes tasks by compressed bytes, while a sort holds its rows uncompressed, in about twenty
times the space. Tasks that sort whole tables or group by a nearly unique key are sized by row count instead.

Sampling only affects partitioning, never results. Keys are identified by their hashes.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from math import ceil
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from careledger.functions import sql
from careledger.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01

# Joining and sorting this many rows of two dozen columns takes about 250 MB.
ROWS_PER_TASK = 500_000

# Salts are hash-partitioned and can collide. Using this many times more, smaller salt buckets balances the tasks.
SALT_MULTIPLIER = 8

_SALT_COLUMN = "_salt"


@dataclass
class _HotKeys:
    """Salt counts per hot key, stored under the side where the key has more rows, and whether any key fans out.

    `rows` is the estimated row count of the largest of the inputs and the output, across all keys.
    """

    left: dict[int, int] = field(default_factory=dict)
    right: dict[int, int] = field(default_factory=dict)
    multiplying: bool = False
    rows: float = 0


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast join threshold."""
    # PySpark exposes neither value, so read them from the underlying JVM objects.
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Mapping[int, int]:
    """Map the hash of each key that would overload a task to the number of tasks it needs."""
    return {} if is_broadcastable(rows) else _find_hot_keys(rows, None, keys).left


def is_hot_key(keys: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    """Build a predicate that matches the keys found by `detect_hot_keys`."""
    hash_sql = f"xxhash64({', '.join(map(sql.identifier, keys))})"
    return expr(
        f"{hash_sql} IN ({', '.join(f'{key}L' for key in hot_keys)})"
        if hot_keys
        else "false"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    right_repeats: bool = False,
    key_rows: DataFrame | None = None,
    hint: str | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Compute `left.join(right, on, how)`, salting hot keys to split them across tasks.

    The rows of a hot key are distributed over several salts, and the matching rows on the other side
    are replicated to each. `right` is assumed to have few rows per key unless `right_repeats` is set,
    which only inner and left joins support. Skew handling is skipped only for a broadcast join that
    cannot fan out. Join keys of different types are widened to a common type.

    Hot key detection needs an extra scan of the key columns. If `left` is expensive to compute, pass a
    cheaper table with a similar key distribution as `key_rows`. `hint` is a join hint for `right`.

    A `bounded` shuffle join gets at least one task per `ROWS_PER_TASK` rows, even if the session has
    fewer shuffle partitions. Use it when rows are wide or are sorted afterwards.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if right_repeats and how not in ("inner", "left"):
        raise ValueError(f"Give a {how} join distinct keys on its right side")
    left, right, sample_source = _cast_keys_to_common_types(
        keys, left, right, left if key_rows is None else key_rows
    )

    def join(left_df: DataFrame, right_df: DataFrame, *salt_columns: str) -> DataFrame:
        return left_df.join(
            right_df.hint(hint) if hint else right_df, [*keys, *salt_columns], how
        )

    if (
        not right_repeats
        and not hint
        and (is_broadcastable(right) or (how == "inner" and is_broadcastable(left)))
    ):
        return join(left, right)

    right = right.filter(reduce(and_, map(isnotnull, keys)))
    hot_keys = _find_hot_keys(
        sample_source, right if right_repeats else None, keys, bounded
    )
    salt_columns = [_SALT_COLUMN] if hot_keys.left or hot_keys.right else []
    if salt_columns:
        left = _add_salt(
            left,
            keys,
            spread=hot_keys.left,
            copied=hot_keys.right,
            by_content=right_repeats or bounded,
        )
        right = _add_salt(
            right,
            keys,
            spread=hot_keys.right,
            copied=hot_keys.left,
            by_content=right_repeats or bounded,
        )

    num_tasks = _tasks_for_rows(left.sparkSession, hot_keys.rows) if bounded else 0
    if num_tasks or hot_keys.multiplying:
        # Repartition explicitly, or AQE would coalesce these partitions based on their compressed input size.
        num_tasks = max(num_tasks, get_shuffle_partitions(left.sparkSession))
        left, right = (
            side.repartition(num_tasks, *keys, *salt_columns) for side in (left, right)
        )
    if how == "left" and hot_keys.right:
        # A key that is hot on the right always has a match, so unmatched replicas of a left row must be dropped.
        joined = join(left, right.withColumn("_matched", lit(True)), _SALT_COLUMN)
        return joined.filter(
            isnotnull("_matched") | ~is_hot_key(keys, hot_keys.right)
        ).drop(_SALT_COLUMN, "_matched")
    return join(left, right, *salt_columns).drop(_SALT_COLUMN)


def repartition_by_bounded_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition a large table by `order` into partitions of about `ROWS_PER_TASK` rows.

    A hot value is split across partitions. `rows` is counted and sampled, so it should be cheap to read.
    """
    num_tasks = _tasks_for_rows(rows.sparkSession, rows.count())
    if not num_tasks:
        return rows
    return (
        rows.withColumn(_SALT_COLUMN, _hash_partition_and_row(rows))
        .repartitionByRange(num_tasks, *order, _SALT_COLUMN)
        .drop(_SALT_COLUMN)
    )


def bounded_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `rows.groupBy(*keys).agg(*aggregates)` with at most about `ROWS_PER_TASK` groups per task.

    Use it when most keys have a single row, where map-side partial aggregation would use memory for no
    benefit. Only hot keys are pre-aggregated. `rows` is counted and sampled, so it should be cheap to read.
    """
    return bounded_transform_by_key(
        rows, keys, lambda df: df.groupBy(*keys).agg(*aggregates)
    )


def bounded_transform_by_key(
    rows: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `transform(rows)` with at most about `ROWS_PER_TASK` rows per task.

    `transform` must process each key independently and support map-side partial evaluation, like an aggregation
    or a window's first row. Only hot keys are reduced before the shuffle. `rows` is counted and sampled.
    """
    num_tasks = (
        0
        if is_broadcastable(rows)
        else _tasks_for_rows(rows.sparkSession, rows.count())
    )
    if not num_tasks:
        return transform(rows)
    hot_keys = _find_hot_keys(rows, None, keys, bounded=True).left
    non_skewed_df = transform(
        rows.filter(~is_hot_key(keys, hot_keys)).repartition(num_tasks, *keys)
    )
    return (
        non_skewed_df.union(transform(rows.filter(is_hot_key(keys, hot_keys))))
        if hot_keys
        else non_skewed_df
    )


def _tasks_for_rows(spark: SparkSession, rows: float) -> int:
    """Return the number of tasks needed for a row count, or 0 if Spark's default of one per core is enough."""
    num_tasks = ceil(rows / ROWS_PER_TASK)
    return (
        num_tasks
        if num_tasks
        > min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
        else 0
    )


def _cast_keys_to_common_types(keys: list[str], *dfs: DataFrame) -> Sequence[DataFrame]:
    """Cast each key column to a common type, since equal values of different types can hash differently."""
    if all(
        len({df.schema[key].dataType.simpleString() for df in dfs}) == 1 for key in keys
    ):
        return dfs
    common_schema = reduce(DataFrame.union, [df.select(keys) for df in dfs]).schema
    return [
        df.withColumns(
            {key: col(key).cast(common_schema[key].dataType) for key in keys}
        )
        for df in dfs
    ]


def _find_hot_keys(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str], bounded: bool = False
) -> _HotKeys:
    """Find the keys that exceed half of an average task's share of either input or of the output.

    For each metric, there are fewer hot keys than twice the task count, so collecting that many misses none.
    A `bounded` join may use more tasks than the session default, so keys above half of `ROWS_PER_TASK` are
    collected too. If it can fan out, the collected keys are then counted exactly on both sides.
    """
    num_half_tasks = 2 * get_shuffle_partitions(left.sparkSession)
    key_counts = _estimate_key_counts(left, right, keys, SAMPLE_FRACTION)
    metrics = key_counts.columns[1:]
    totals_df = key_counts.selectExpr(
        "bigint(NULL) AS key", *[f"sum({metric}) AS {metric}" for metric in metrics]
    )
    candidate_dfs = [
        key_counts.orderBy(desc(metric), "key").limit(num_half_tasks)
        for metric in metrics
    ]
    if bounded:
        candidate_dfs.append(
            key_counts.filter(
                " OR ".join(f"{metric} > {ROWS_PER_TASK // 2}" for metric in metrics)
            )
        )
    candidates = {
        row.key: row.asDict()
        for row in reduce(DataFrame.union, [totals_df, *candidate_dfs]).collect()
    }
    totals = candidates.pop(None)
    if (
        bounded
        and candidates
        and right is not None
        and not (is_broadcastable(left) and is_broadcastable(right))
    ):
        # Sampling misses the few duplicates of a header row, each of which joins to all matching rows on the other side.
        is_candidate = is_hot_key(keys, candidates)
        for counts in _estimate_key_counts(
            left.filter(is_candidate), right.filter(is_candidate), keys, fraction=1.0
        ).collect():
            for metric in metrics:
                totals[metric] += max(
                    counts[metric] - candidates[counts.key][metric], 0
                )
            candidates[counts.key] = counts.asDict()

    hot_keys = _HotKeys(rows=max(totals[metric] or 0 for metric in metrics))
    if bounded:
        num_half_tasks = max(
            num_half_tasks, 2 * _tasks_for_rows(left.sparkSession, hot_keys.rows)
        )
    for key, counts in candidates.items():
        tasks_by_metric = {
            metric: ceil(counts[metric] / totals[metric] * num_half_tasks)
            for metric in metrics
            if counts[metric] > 1
        }
        if (num_tasks := max(tasks_by_metric.values(), default=0)) > 1:
            on_left = counts["on_left"]
            on_right = counts.get("on_right", 0)
            num_salts = (
                _compute_salt_count(num_tasks, on_left, on_right)
                if bounded
                else num_tasks
            )
            (hot_keys.left if on_left > on_right else hot_keys.right)[key] = num_salts
            hot_keys.multiplying |= (
                tasks_by_metric.get("output", 0) > 1 and min(on_left, on_right) > 1
            )
    return hot_keys


def _compute_salt_count(num_tasks: int, on_left: float, on_right: float) -> int:
    """Scale a hot key's salt count above `num_tasks`, provided each salt gets a row and the replicas fit in a task."""
    smaller_count, larger_count = sorted([on_left, on_right])
    multiplier = min(SALT_MULTIPLIER, ROWS_PER_TASK / 2 / max(smaller_count, 1))
    return max(num_tasks, int(min(multiplier * num_tasks, larger_count)))


def _estimate_key_counts(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str], fraction: float
) -> DataFrame:
    """Estimate row counts per `key`: `on_left` and, if `right` is given, `on_right` and the join `output`."""
    sides = {"on_left": left} if right is None else {"on_left": left, "on_right": right}
    fractions = {
        side: 1.0 if is_broadcastable(df) else fraction for side, df in sides.items()
    }
    samples = [
        df.sample(fractions[side], seed=0).select(
            xxhash64(*keys).alias("key"), lit(side).alias("side")
        )
        for side, df in sides.items()
    ]
    estimates = [
        expr(f"count_if(side = '{side}') / {fractions[side]}D AS {side}")
        for side in sides
    ]
    key_counts = reduce(DataFrame.union, samples).groupBy("key").agg(*estimates)
    if right is None:
        return key_counts
    # A key that appears only once in a sample is more likely to have one row than a hundred.
    is_many_to_many = " AND ".join(
        f"{side} * {fractions[side]}D > 1.5" for side in sides
    )
    return key_counts.withColumn(
        "output",
        expr(f"IF({is_many_to_many}, on_left * on_right, greatest(on_left, on_right))"),
    )


def _add_salt(
    rows: DataFrame,
    keys: list[str],
    spread: Mapping[int, int],
    copied: Mapping[int, int],
    by_content: bool,
) -> DataFrame:
    """Assign one salt to each row of a `spread` key, replicate `copied` keys to every salt, and use 0 otherwise.

    Salting by input partition id separates even duplicate rows and, unlike a random number, is deterministic
    across task retries. With fan-out or bounded tasks, one partition's share of a key can still be too
    large, so `by_content` also hashes the row's values. In other cases that would only prevent column pruning.
    """
    salt_source = _hash_partition_and_row(rows) if by_content else spark_partition_id()
    salt = (
        when(
            is_hot_key(keys, spread),
            pmod(salt_source, _task_count_for_key(keys, spread)),
        ).otherwise(0)
        if spread
        else lit(0)
    )
    rows = rows.withColumn(_SALT_COLUMN, salt)
    if not copied:
        return rows
    max_salt = when(
        is_hot_key(keys, copied), _task_count_for_key(keys, copied) - 1
    ).otherwise(col(_SALT_COLUMN))
    return rows.withColumn(_SALT_COLUMN, explode(sequence(_SALT_COLUMN, max_salt)))


def _hash_partition_and_row(rows: DataFrame) -> Column:
    return F.hash(
        spark_partition_id(),
        *[
            sql.identifier(name)
            for name, data_type in rows.dtypes
            if "map<" not in data_type
        ],
    )


def _task_count_for_key(keys: list[str], hot_keys: Mapping[int, int]) -> Column:
    """Look up the number of tasks for a row's hot key."""
    return expr(
        f"map({', '.join(f'{key}L, {num_tasks}' for key, num_tasks in hot_keys.items())})"
    )[xxhash64(*keys)]
