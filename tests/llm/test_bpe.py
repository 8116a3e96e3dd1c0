"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from careledger.llm import bpe
from careledger.llm.backtracking import BacktrackingEncoder
from careledger.llm.queries import BPE_RANKS, tokenizer_file
from careledger.llm.word_memo import SPLIT_PATTERN, CachedWordEncoder
from tests.llm.corpus import documents, make_edge_case_rows

FRAGMENTS = (
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        " ",
        " ",
        " ",
        "　",
        "​",
    ),
    *(
        "the",
        "a",
        "Re",
        "'",
        "'s",
        "'ll",
        ".",
        ",",
        "...",
        "1",
        "２",
        "é",
        "é",
        "«",
        "привет",
        "漢",
        "\U0001f600",
    ),
)


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)]


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_word_splits_match_full_text_splits_when_cache_overflows():
    def delimit_pieces(text: str) -> bytes:
        return "".join(
            f"{piece}|" for piece in regex.findall(SPLIT_PATTERN, text)
        ).encode()

    encoder = CachedWordEncoder(lambda words: map(delimit_pieces, words), capacity=50)
    texts = generate_edge_case_texts(20_000)
    for batch in (texts[:10_000], [""], [" "], texts[10_000:]):
        assert encoder.encode(pa.array(batch, pa.binary())).to_pylist() == list(
            map(delimit_pieces, batch)
        )


def test_full_cache_retains_frequent_words_and_skips_long_words():
    cache_misses = []

    def record_and_encode(words: list[str]) -> list[bytes]:
        cache_misses.extend(words)
        return [word.upper().encode() for word in words]

    encoder = CachedWordEncoder(record_and_encode, capacity=2)
    long_word = "x" * 65
    for texts in (
        ["", ""],
        [long_word, "rare", "usual"],
        ["usual"],
        ["new", "newer"],
        ["usual", "newer", long_word],
    ):
        assert encoder.encode(pa.array(texts, pa.binary())).to_pylist() == [
            text.upper().encode() for text in texts
        ]
    assert cache_misses == [
        long_word,
        "rare",
        "usual",
        "new",
        "newer",
        "newer",
        long_word,
    ]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_tiktoken_for_arbitrary_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    encoder = BacktrackingEncoder(ranks)
    reference = build_tiktoken_encoding(ranks)
    for _ in range(200):
        text = "".join(rng.choices("ab", k=rng.randint(0, 40)))
        assert encoder.encode(text.encode()) == reference.encode_ordinary(text)


def test_long_pieces_and_varied_bytes_match_tiktoken():
    ranks = bpe.parse_ranks(tokenizer_file(BPE_RANKS).read_bytes())
    rng = random.Random(0)
    encoder = BacktrackingEncoder(ranks)
    unsplit_reference = tiktoken.Encoding(
        "test", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    for piece in (
        "a" * 5001,
        "-" * 5001,
        "\0" * 300,
        "".join(chr(rng.randrange(0x900)) for _ in range(3000)),
    ):
        assert encoder.encode(piece.encode()) == unsplit_reference.encode_ordinary(
            piece
        )


def test_document_encoding_matches_tiktoken_and_round_trips(spark):
    ranks_file = tokenizer_file(BPE_RANKS)
    reference = build_tiktoken_encoding(bpe.parse_ranks(ranks_file.read_bytes()))
    rows = [
        *make_edge_case_rows(),
        *enumerate(generate_edge_case_texts(3000), start=100),
    ]
    encoded_df = bpe.encode_documents(
        documents(spark, rows), ranks_file, with_decoded=True
    )
    for (doc_id, text), row in zip(rows, encoded_df.collect(), strict=True):
        ids = reference.encode_ordinary(text or "")
        assert row == (
            doc_id,
            len(ids),
            np.array(ids, "<u4").tobytes(),
            (text or "").encode(),
        )
    assert bpe.decode_documents(encoded_df, ranks_file).collect() == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_decoding_out_of_vocabulary_ids_raises(spark):
    invalid_df = spark.sql("SELECT 1L AS doc_id, X'FFFFFF00' AS token_ids")
    with pytest.raises(Exception, match="out of bounds"):
        bpe.decode_documents(invalid_df, tokenizer_file(BPE_RANKS)).collect()
