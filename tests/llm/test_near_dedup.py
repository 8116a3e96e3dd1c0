"""Tests for near-duplicate detection, using brute-force pairwise comparison as the reference."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from careledger.llm import golay, hamming
from careledger.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    documents,
    collect_retained_rows,
    make_edge_case_rows,
    generate_text,
)

SEGMENT_BITS = range(0, 22), range(22, 43), range(43, 64)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def roots(fingerprints: set[int], pairs) -> dict[int, int]:
    parent = {value: value for value in fingerprints}

    def find_root(value: int) -> int:
        while parent[value] != value:
            parent[value] = value = parent[parent[value]]
        return value

    for a, b in pairs:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {value: find_root(value) for value in fingerprints}


def collect_spanning_links(
    spark, fingerprints: set[int], **options
) -> list[tuple[int, int]]:
    table = pa.table(
        {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
    )
    return [
        (a % 2**64, b % 2**64)
        for a, b in hamming.find_spanning_edges(
            spark.createDataFrame(table), **options
        ).collect()
    ]


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


@pytest.fixture(scope="module")
def corpus():
    """Build edge-case rows and a chain of single-word edits whose first and last versions are far apart."""
    words = generate_text(1, 400).split()
    edited_rows = []
    for step in range(40):
        words[step * 9] = f"edit{step}"
        edited_rows.append((200 - step, " ".join(words)))
    rows = [
        *make_edge_case_rows(),
        *edited_rows,
        (300, generate_text(6, 50).replace("th", "TH").replace(" ", "\t")),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = roots(
        set(fingerprints), find_pairs_within_distance(set(fingerprints), 4)
    )
    return [
        (doc_id, text, fingerprint, components[fingerprint])
        for (doc_id, text), fingerprint in zip(rows, fingerprints)
    ]


def min_ids_by_group(corpus) -> dict[int, int | None]:
    return {
        group: min(
            (row[0] for row in corpus if row[3] == group and row[0] is not None),
            default=None,
        )
        for *_, group in corpus
    }


def test_words_within_two_bits_share_a_golay_index():
    # The code is linear, so testing one word per syndrome covers all words.
    words = np.arange(1 << golay.CHECK_BITS)
    position, index = golay.find_nearby_indices(words)
    assert Counter(np.bincount(position).tolist()) == {1: 277, 6: 1771}
    for bits in [*combinations(range(23), 1), *combinations(range(23), 2)]:
        other_position, other_index = golay.find_nearby_indices(
            words ^ flip_bits(0, bits)
        )
        shared = np.intersect1d(
            position << 12 | index, other_position << 12 | other_index
        )
        assert len(np.unique(shared >> 12)) == len(words)


@pytest.mark.parametrize("distance", [2, 4])
def test_components_match_brute_force_for_all_segment_error_distributions(
    spark, distance
):
    rng, fingerprints = random.Random(0), set()
    for error_counts in [
        split for split in product(range(6), repeat=3) if sum(split) <= 5
    ] * 15:
        fingerprint = rng.getrandbits(64)
        bits = [
            bit
            for segment, count in zip(SEGMENT_BITS, error_counts)
            for bit in rng.sample(segment, count)
        ]
        fingerprints |= {fingerprint, flip_bits(fingerprint, bits)}
    assert roots(
        fingerprints, collect_spanning_links(spark, fingerprints, max_distance=distance)
    ) == roots(fingerprints, find_pairs_within_distance(fingerprints, distance))


@pytest.mark.parametrize("block_size", [100, hamming.BLOCK_SIZE])
def test_dense_cluster_is_connected_without_emitting_all_pairs(spark, block_size):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    fingerprints = {
        flip_bits(centre, rng.sample(range(64), rng.choice([2, 2, 3, 5, 7])))
        for _ in range(1500)
    }
    edges = collect_spanning_links(spark, fingerprints, block_size=block_size)
    all_pairs = find_pairs_within_distance(fingerprints, 4)
    assert roots(fingerprints, edges) == roots(fingerprints, all_pairs)
    assert len(edges) < len(all_pairs) / 20


def test_unsupported_max_distance_raises(spark):
    with pytest.raises(ValueError):
        collect_spanning_links(spark, {1}, max_distance=5)


def test_groups_match_brute_force(spark, corpus, as_if_large):
    min_ids = min_ids_by_group(corpus)
    actual = near_duplicate_groups(
        documents(spark, [row[:2] for row in corpus])
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ) == Counter(
        (doc_id, fingerprint, min_ids[group])
        for doc_id, _, fingerprint, group in corpus
    )
    assert any(
        (a[2] ^ b[2]).bit_count() > 4 and a[3] == b[3]
        for a, b in combinations(corpus, 2)
    )


def test_retains_one_row_per_group(spark, corpus):
    retained_rows = collect_retained_rows(
        drop_near_duplicates(documents(spark, [row[:2] for row in corpus]))
    )
    group_by_text = {text: group for _, text, _, group in corpus}
    assert Counter(
        (group_by_text[text], doc_id) for doc_id, text in retained_rows
    ) == Counter(min_ids_by_group(corpus).items())
