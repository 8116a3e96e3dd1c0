"""Tests that sequence packing preserves all tokens, leaves no gaps and groups similar documents."""

import json
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from careledger.llm.hilbert import hilbert_keys
from careledger.llm.packing import assemble_sequences, pack_documents
from careledger.llm.queries import PACKING_TOKENIZER, tokenizer_file
from careledger.llm.tokenizer import TextTokenizer
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def collect_sorted_pieces(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.token_ids, "<u4").tolist()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    grid = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_is_contiguous_lossless_and_deterministic(spark, plain_tokenizer):
    rows = [
        *make_edge_case_rows(),
        *[(100 + i, generate_text(i, i)) for i in range(80)],
    ]
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_file(PACKING_TOKENIZER), sequence_length=128
    )
    pieces = collect_sorted_pieces(packed_df)
    position = 0
    rebuilt_docs = []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 128
        ) and 0 < piece.length <= 128 - piece.offset
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(unpack_token_ids(piece))
        position += piece.length
    expected = [
        (doc_id, [*plain_tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, size, *ids) for doc_id, size, ids in rebuilt_docs
    ) == Counter((doc_id, len(ids), *ids) for doc_id, ids in expected)
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(pieces))

    sequences = sorted(
        assemble_sequences(packed_df, padding_id=50256, sequence_length=128).collect()
    )
    all_tokens = [token for piece in pieces for token in unpack_token_ids(piece)]
    assert [
        token for row in sequences for token in unpack_token_ids(row)
    ] == all_tokens + [50256] * (-len(all_tokens) % 128)

    reordered_df = documents(spark, reversed(rows), partitions=1)
    assert (
        collect_sorted_pieces(
            pack_documents(
                reordered_df, tokenizer_file(PACKING_TOKENIZER), sequence_length=128
            )
        )
        == pieces
    )


def test_clusters_by_topic_and_spreads_duplicates_across_partitions(spark):
    rng = random.Random(0)
    topics = [
        text.split()
        for text in (
            "ship sea wave port",
            "bread oven flour salt",
            "law court judge",
            "atom mass spin",
        )
    ]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 4], k=80)))
        for doc_id in range(200)
    ]
    packed_df = pack_documents(
        documents(spark, rows + rows[:1] * 200), tokenizer_file(PACKING_TOKENIZER)
    )
    pieces = [
        piece
        for piece in collect_sorted_pieces(
            packed_df.withColumn("task", spark_partition_id())
        )
        if piece.start == 0
    ]
    assert sum(a.doc_id % 4 != b.doc_id % 4 for a, b in pairwise(pieces)) < 30
    assert max(Counter(piece.task for piece in pieces).values()) < len(pieces) / 4


def test_tokenizer_with_different_rules_falls_back_to_full_text_encoding():
    definition = tokenizer_file("word_bpe_49k.json").read_text("utf-8")
    text = "It's  a Test.\nOf, words"
    _, ids = TextTokenizer(definition).encode(pa.array([text], pa.binary()))
    assert (
        ids.tolist()
        == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("knows_spaces", [True, False])
def test_batched_word_encoding_matches_full_text_encoding(
    plain_tokenizer, knows_spaces
):
    definition = json.loads(plain_tokenizer.to_str()) | {"added_tokens": []}
    if not knows_spaces:
        definition["model"] |= {
            "vocab": {"t": 0, "h": 1, "th": 2, "a": 3},
            "merges": [["t", "h"]],
        }
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        " Ġ aĠb Ġa it 's  ǅ 漢字 th\u3000a ",
        generate_text(1, 3000),
    ]
    offsets, ids = TextTokenizer(json.dumps(definition)).encode(
        pa.array(texts, pa.binary())
    )
    expected = Tokenizer.from_str(json.dumps(definition)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]
