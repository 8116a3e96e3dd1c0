"""Tests that shard sizes are exact and the shuffle is distributed as a uniform random permutation."""

from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from careledger.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import documents, collect_retained_rows, make_edge_case_rows


def drawn(spark, source_sizes, shard_sizes) -> np.ndarray:
    return np.array(
        [
            counts
            for _, counts in sorted(
                sample_communication_matrix(
                    spark, source_sizes, shard_sizes, seed=3
                ).collect()
            )
        ]
    )


def test_communication_matrix_has_exact_marginals_for_billions_of_rows(spark):
    source_sizes = [3_000_000_000, 0, 7, 1_999_999_993, 1_000_000_000]
    shard_sizes = [2_000_000_000, 0, 4_000_000_000]
    matrix = drawn(spark, source_sizes, shard_sizes)
    assert (
        matrix.min() >= 0
        and matrix.sum(axis=1).tolist() == source_sizes
        and matrix.sum(axis=0).tolist() == shard_sizes
    )
    assert 0 < abs(matrix[0, 0] - 1_000_000_000) < 100_000


def test_communication_matrix_is_hypergeometric(spark):
    matrix = drawn(spark, [6] * 2000, [4000] * 3)
    expected = np.array(
        [
            2000 * comb(4000, hits) * comb(8000, 6 - hits) / comb(12000, 6)
            for hits in range(7)
        ]
    )
    for column in matrix.T:
        # 22.5 is the chi-squared critical value for six degrees of freedom at p = 0.001.
        assert (
            (np.bincount(column, minlength=7) - expected) ** 2 / expected
        ).sum() < 22.5


@pytest.mark.parametrize("shards", [4, 40])
def test_assigns_shard_and_slot_to_every_edge_case_row(spark, shards, as_if_large):
    rows = make_edge_case_rows()
    sharded_df = shuffle_into_shards(
        documents(spark, rows).withColumn("slot", lit("stale")), shards
    )
    assert Counter(collect_retained_rows(sharded_df.drop("shard", "slot"))) == Counter(
        rows
    )
    assignments = sorted(sharded_df.select("shard", "slot").collect())
    assert assignments == sorted((i % shards, i // shards) for i in range(len(rows)))


def test_shuffle_order_is_random_but_reproducible(spark, tmp_path):
    input_df = spark.range(6000, numPartitions=3)
    write_shards(shuffle_into_shards(input_df, 2), str(tmp_path / "shards"))
    output_pdf = (
        pq.read_table(tmp_path / "shards").to_pandas().astype("int64").sort_values("id")
    )
    for column in ("shard", "slot"):
        assert abs(np.corrcoef(output_pdf.id, output_pdf[column])[0, 1]) < 0.05
        assert (
            abs(np.corrcoef(output_pdf[column][1:], output_pdf[column][:-1])[0, 1])
            < 0.05
        )
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_numpy()
        for file in (tmp_path / "shards").glob("*/*.parquet")
    ]
    assert len(slots_per_file) == 8 and all(
        (np.diff(slots) == 1).all() for slots in slots_per_file
    )

    for seed, should_match in [(0, True), (1, False)]:
        rerun_slots = [
            row.slot for row in sorted(shuffle_into_shards(input_df, 2, seed).collect())
        ]
        assert (rerun_slots == output_pdf.slot.tolist()) is should_match
