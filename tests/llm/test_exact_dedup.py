"""Tests for exact deduplication and the text index, using an in-memory dictionary as the reference."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import shiftleft, xxhash64

from careledger.llm.directory import Directory
from careledger.llm.exact_dedup import TextIndex, drop_exact_duplicates
from careledger.storage.tables import StoredTable
from tests.llm.corpus import (
    documents,
    collect_retained_rows,
    make_edge_case_rows,
    generate_text,
)

ROWS = [
    *make_edge_case_rows(),
    (20, "Two\nWORDS"),
    (21, "two words"),
    (22, "Two WORDS "),
    (23, "Two WORDS"),
    *[(100 + i, generate_text(i % 150, 20)) for i in range(200)],
    *[(1000 - i, "the same\ttext") for i in range(300)],
]


def normal(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def hash_normalized_text(text: str | None) -> str:
    return hashlib.sha256(normal(text).encode()).hexdigest()


def first_ids_by_hash(rows) -> dict[str, int | None]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0), reverse=True
    )
    return {hash_normalized_text(text): doc_id for doc_id, text in sorted_rows}


def four_hashes(text):
    return shiftleft(xxhash64(text), 62)


@pytest.mark.parametrize("hasher", [xxhash64, four_hashes])
def test_groups_by_content_despite_hash_collisions(
    spark, tmp_path, hasher, as_if_large
):
    actual = (
        TextIndex(spark, str(tmp_path), bucket_bytes=8000, hasher=hasher)
        .add(documents(spark, ROWS))
        .collect()
    )
    first_ids = first_ids_by_hash(ROWS)
    group_sizes = Counter(hash_normalized_text(text) for _, text in ROWS)
    assert Counter(
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in actual
    ) == Counter(
        (
            doc_id,
            first_ids[hash_normalized_text(text)],
            group_sizes[hash_normalized_text(text)],
            hash_normalized_text(text),
        )
        for doc_id, text in ROWS
    )
    assert Counter(
        (row.text_sha256, row.doc_id) for row in actual if row.kept
    ) == Counter(first_ids.items())

    owner_counts = (
        StoredTable(spark, str(tmp_path)).read().groupBy("owner").count().collect()
    )
    assert max(count for _, count in owner_counts) < len(ROWS) / 4


def test_deduplicates_incrementally_across_batches(spark, tmp_path):
    def open_index() -> TextIndex:
        return TextIndex(spark, str(tmp_path), bucket_bytes=2000)

    open_index().add(documents(spark, [(50, "old"), (51, "old"), (52, "only before")]))
    assert open_index().directory().depth == 0
    second_batch = [
        (1, "old"),
        (2, "new"),
        (3, "new"),
        *[(100 + i, generate_text(i, 20)) for i in range(100)],
    ]
    actual = (
        open_index().add(documents(spark, second_batch)).orderBy("doc_id").collect()
    )
    assert [row[:4] for row in actual[:3]] == [
        (1, 50, 3, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
    ]
    assert len(actual) == len(second_batch) and all(row.kept for row in actual[3:])
    assert open_index().directory().depth >= 4


def test_only_overfull_buckets_split(spark):
    directory = Directory().split_overfull([1, 1, 1, 1, 6, 6, 2, 2], capacity=10)
    assert list(directory.bucket_depths) == [1, 1, 1, 1, 3, 3, 2, 2]
    buckets = spark.range(8).select(directory.bucket(shiftleft("id", 61))).collect()
    assert [bucket for (bucket,) in buckets] == [0, 0, 0, 0, 4, 5, 6, 6]
    assert list(
        directory.split_overfull([5, 5, 1, 1, 60, 6, 2, 2], 10).bucket_depths
    ) == [2, 2, 2, 2, 3, 3, 2, 2]


def test_retains_one_row_per_distinct_text(spark, as_if_large):
    retained_rows = collect_retained_rows(drop_exact_duplicates(documents(spark, ROWS)))
    assert set(retained_rows) <= set(ROWS)
    assert Counter(
        (hash_normalized_text(text), doc_id) for doc_id, text in retained_rows
    ) == Counter(first_ids_by_hash(ROWS).items())
