"""Byte-level BPE over whole documents, producing the same token ids as tiktoken for the same ranks.

`token_ids` is a binary column of little-endian uint32 values, readable with `numpy.frombuffer(ids, "<u4")`.
Each line of a ranks file contains a Base64-encoded token and its rank. The file is read on the driver
and shipped to the executors in the task closure.
"""

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from careledger.llm.backtracking import BacktrackingEncoder
from careledger.llm.tasks import map_texts, pack_binary_array, unpack_binary_array
from careledger.llm.word_memo import SPLIT_PATTERN, CachedWordEncoder

ID_TYPE = np.dtype("<u4")


def encode_documents(
    docs: DataFrame, ranks_file: str | Path, with_decoded: bool = False
) -> DataFrame:
    """Tokenise each row, returning `doc_id`, `n_tokens`, `token_ids` and optionally the round-trip `decoded` bytes.

    Each `SPLIT_PATTERN` match is encoded independently, with no special tokens. Null and empty texts
    yield no tokens, and invalid UTF-8 is treated as U+FFFD. Duplicate rows and rows with a null id are preserved.
    Other columns are ignored.
    """
    ranks = Path(ranks_file).read_bytes()

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = _get_encoder(ranks).encode(texts)
        columns = [
            pa.array(np.diff(unpack_binary_array(ids)[0]) // ID_TYPE.itemsize),
            ids,
        ]
        return [*columns, _decode(ranks, ids)] if with_decoded else columns

    return map_texts(
        docs,
        encode,
        "n_tokens bigint, token_ids binary"
        + (", decoded binary" if with_decoded else ""),
    )


def decode_documents(encoded: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and the `decoded` bytes.

    The output is binary because a partial token sequence may end mid-character. Null `token_ids` decode to
    empty bytes, and an out-of-vocabulary id fails the job.
    """
    ranks = Path(ranks_file).read_bytes()
    rows = encoded.selectExpr("doc_id", "CAST(token_ids AS string) AS text")
    return map_texts(rows, lambda ids: [_decode(ranks, ids)], "decoded binary")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse the contents of a ranks file into a token-to-rank mapping."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _get_encoder(ranks: bytes) -> CachedWordEncoder:
    """Return the encoder, cached per worker process and reused across tasks."""
    encoder = BacktrackingEncoder(parse_ranks(ranks))
    pattern = regex.compile(SPLIT_PATTERN)

    def encode_words(words: list[str]) -> Iterator[bytes]:
        for word in words:
            ids = [
                token
                for piece in pattern.findall(word)
                for token in encoder.encode(piece.encode())
            ]
            yield struct.pack(f"<{len(ids)}I", *ids)

    return CachedWordEncoder(encode_words)


@lru_cache(maxsize=1)
def _get_vocabulary(ranks: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in parse_ranks(ranks).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _decode(ranks: bytes, ids: pa.Array) -> pa.Array:
    id_offsets, data = unpack_binary_array(ids)
    tokens = _get_vocabulary(ranks).take(data.view(ID_TYPE))
    if tokens.null_count or (id_offsets % ID_TYPE.itemsize).any():
        raise ValueError("The ids do not belong to this vocabulary")
    offsets, decoded = unpack_binary_array(tokens)
    return pack_binary_array(offsets[id_offsets // ID_TYPE.itemsize], decoded)
