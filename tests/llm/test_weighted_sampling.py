"""Tests that the signature collision rate estimates generalised Jaccard similarity."""

from collections import Counter

import pytest

from careledger.llm.weighted_sampling import (
    NUM_SAMPLES,
    fingerprint_documents,
    estimate_similarity,
    signature,
    signatures,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def bag_of_words(text: str | None) -> Counter:
    return Counter((text or "").encode().lower().split())


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    num_samples = 8192
    pairs = [
        ("a", "a a a a"),
        ("a " * 900, "a " * 1000),
        ("a a a b", "a b b b"),
        ("a b c", "C  b\nA"),
        ("a b c", "d e f"),
        ("a", None),
        *[
            (
                generate_text(seed, 300),
                generate_text(seed, 40 * seed) + " " + generate_text(-1, 100),
            )
            for seed in range(2, 8)
        ],
    ]
    signatures_df = spark.createDataFrame(pairs, "a string, b string").select(
        signature("a", num_samples), signature("b", num_samples)
    )
    for (a, b), (estimate,) in zip(
        pairs,
        signatures_df.toDF("a", "b").select(estimate_similarity("a", "b")).collect(),
        strict=True,
    ):
        exact = (bag_of_words(a) & bag_of_words(b)).total() / (
            bag_of_words(a) | bag_of_words(b)
        ).total()
        assert estimate == pytest.approx(
            exact, abs=4 * (exact * (1 - exact) / num_samples) ** 0.5
        )


def test_fingerprint_depends_only_on_document_terms(spark):
    rows = make_edge_case_rows()
    actual = fingerprint_documents(documents(spark, rows)).collect()
    assert [(row.doc_id, len(row.fingerprint)) for row in actual] == [
        (doc_id, 4 * NUM_SAMPLES) for doc_id, _ in rows
    ]
    term_counts = [frozenset(bag_of_words(text).items()) for _, text in rows]
    fingerprints = [bytes(row.fingerprint) for row in actual]
    assert (
        len(set(zip(term_counts, fingerprints)))
        == len(set(term_counts))
        == len(set(fingerprints))
    )
    assert (
        fingerprint_documents(documents(spark, rows[::-1], partitions=1)).collect()
        == actual[::-1]
    )


def test_multi_column_signatures_match_single_column_signatures(spark):
    signatures_df = documents(spark, make_edge_case_rows()).select(
        signatures(["text", "key"]), signature("text"), signature("key")
    )
    assert all(
        batched == individual for batched, *individual in signatures_df.collect()
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()
