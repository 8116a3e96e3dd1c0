"""Shuffle rows uniformly at random into shards of exact size.

Each input partition permutes its rows, a communication matrix determines how many go to each shard,
and each shard permutes the rows it receives. If the matrix follows the hypergeometric distribution
induced by a random permutation, the result is a uniform random permutation (Gustedt, "Randomized
permutations in a coarse grained parallel environment", 2003).
"""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from careledger.checkpoints import materialize
from careledger.llm.columns import array_literal, let, prefix_scan
from careledger.session import get_shuffle_partitions

# Beyond this many standard deviations from the mean, probabilities are negligible at double precision.
_MAX_STD_DEVIATIONS = 10

# Repartition the matrix whenever its row count has doubled this many times.
_SPLIT_LEVELS_PER_STAGE = 7


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    Shard sizes differ by at most one row. Assignment ignores column values, so nulls, long texts and
    duplicates are shuffled like any other row. Existing `shard` and `slot` columns are replaced. The result
    is deterministic for a given seed and input partitioning. A shard can span multiple tasks, each holding
    a contiguous range of slots.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = df.sparkSession
    permuted_df = _permute_within_partitions(df, seed)
    counts_by_source = dict(permuted_df.groupBy("source").count().collect())
    source_sizes = [
        counts_by_source.get(source, 0)
        for source in range(max(counts_by_source, default=0) + 1)
    ]
    base_size, remainder = divmod(sum(source_sizes), num_shards)
    matrix = sample_communication_matrix(
        spark,
        source_sizes,
        [base_size + (shard < remainder) for shard in range(num_shards)],
        seed,
    )

    bounds_df = materialize(
        matrix.select("source", prefix_scan(col("counts")).alias("limits"))
    )
    assigned_df = permuted_df.join(bounds_df, "source").select(
        "row",
        size(F.filter("limits", lambda bound: bound <= col("rank"))).alias("shard"),
        xxhash64(lit(seed), "source", "rank").alias("lot"),
    )
    sharded_df = _permute_within_shards(
        assigned_df, num_shards, runs=ceil(get_shuffle_partitions(spark) / num_shards)
    )
    return sharded_df.select("row.*", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `shuffle_into_shards` to a new folder, partitioned by `shard` with files in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    spark: SparkSession,
    source_sizes: Sequence[int],
    shard_sizes: Sequence[int],
    seed: int,
) -> DataFrame:
    """Sample the row `counts` that each `source` partition sends to the shards, given the sizes of both.

    The sources are recursively bisected, and each half samples its rows without replacement from their
    combined counts. The matrix stays distributed and is never collected.
    """
    source_offsets = array_literal([0, *accumulate(source_sizes)], "bigint")
    source, counts = col("source"), col("counts")
    matrix = spark.range(1, numPartitions=1).select(
        lit(0).alias("source"), array_literal(shard_sizes, "bigint").alias("counts")
    )
    left_counts = _sample_multivariate_hypergeometric(
        counts, col("wanted"), col("seed")
    )
    for level, exponent in enumerate(
        reversed(range((len(source_sizes) - 1).bit_length())), start=1
    ):
        midpoint = source + (1 << exponent)
        left_size = get(source_offsets, least(midpoint, lit(len(source_sizes)))) - get(
            source_offsets, source
        )
        matrix = (
            matrix.withColumns(
                {
                    "middle": midpoint,
                    "wanted": left_size,
                    "seed": xxhash64(lit(seed), midpoint),
                }
            )
            .select("*", explode(array(left_counts)).alias("drawn"))
            .selectExpr(
                "stack(2, source, drawn, middle, zip_with(counts, drawn, (a, b) -> a - b)) AS (source, counts)"
            )
            .filter(source < len(source_sizes))
        )
        if level % _SPLIT_LEVELS_PER_STAGE == 0:
            matrix = matrix.repartition(
                min(1 << level, get_shuffle_partitions(spark)), "source"
            )
    return matrix


def _sample_multivariate_hypergeometric(
    counts: Column, num_draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for `num_draws` draws without replacement from a population with these `counts`."""

    def make_state(
        samples: Column, remaining_draws: Column, population: Column
    ) -> Column:
        return struct(
            samples.alias("drawn"),
            remaining_draws.alias("missing"),
            population.alias("urn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        samples = acc["drawn"]
        remaining_draws = acc["missing"]
        population = acc["urn"]
        successes = _sample_hypergeometric(
            count, population - count, remaining_draws, xxhash64(seed, size(samples))
        )
        return let(
            successes,
            lambda k: make_state(
                array_append(samples, k), remaining_draws - k, population - count
            ),
        )

    total = aggregate(counts, lit(0).cast("bigint"), lambda a, b: a + b)
    return aggregate(
        counts,
        make_state(array_literal([], "bigint"), num_draws, total),
        sample_category,
    )["drawn"]


def _sample_hypergeometric(
    num_good: Column, num_bad: Column, num_draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `num_draws` draws by weighted reservoir sampling over the possible outcomes."""
    mean = num_draws * (num_good / greatest(num_good + num_bad, lit(1)))
    max_deviation = _MAX_STD_DEVIATIONS * (sqrt(mean) + 1)
    lower = greatest(floor(mean - max_deviation), num_draws - num_bad, lit(0))
    upper = least(F.ceil(mean + max_deviation), num_draws, num_good)

    def make_state(choice: Column, weight: Column, total_weight: Column) -> Column:
        return struct(
            choice.alias("choice"), weight.alias("weight"), total_weight.alias("passed")
        )

    def update_state(acc: Column, k: Column) -> Column:
        weight = acc["weight"]
        total_weight = acc["passed"] + acc["weight"]
        uniform = shiftrightunsigned(xxhash64(seed, k), 11) / float(1 << 53)
        pmf_ratio = (
            (num_good - k) / (k + 1) * (num_draws - k) / (num_bad - num_draws + k + 1)
        )
        return make_state(
            when(uniform * total_weight < weight, k).otherwise(acc["choice"]),
            weight * pmf_ratio,
            total_weight,
        )

    return aggregate(
        sequence(lower, upper), make_state(lower, lit(1.0), lit(0.0)), update_state
    )["choice"]


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Assign each `row` its partition id and a random `rank` within it, materialized so retries cannot change them."""
    indexed_df = df.drop("shard", "slot").select(
        struct("*").alias("row"), monotonically_increasing_id().alias("number")
    )
    permuted_df = indexed_df.sortWithinPartitions(xxhash64(lit(seed), "number"))
    # The lower 33 bits of these ids hold the row number within the partition.
    rank = monotonically_increasing_id() % (1 << 33)
    return materialize(
        permuted_df.select(
            "row", spark_partition_id().alias("source"), rank.alias("rank")
        )
    )


def _permute_within_shards(df: DataFrame, num_shards: int, runs: int) -> DataFrame:
    """Repartition and assign slots by the random key `lot`, which also splits each shard across `runs` tasks."""
    df = df.withColumn(
        "task", (col("shard") * runs + pmod("lot", lit(runs))).cast("int")
    )
    task_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("task")
    ) - col("count")
    offsets_df = (
        df.groupBy("shard", "task").count().select("task", task_offset.alias("start"))
    )
    position = row_number().over(Window.partitionBy("task").orderBy("lot")) - 1
    repartitioned_df = df.repartitionById(num_shards * runs, "task").withColumn(
        "position", position
    )
    # The offsets have only one row per task, so they are small enough to broadcast.
    return repartitioned_df.join(broadcast(offsets_df), "task").withColumn(
        "slot", col("start") + col("position")
    )
