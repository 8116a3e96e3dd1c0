"""64-bit SimHash fingerprints of word shingles."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from careledger.llm.tasks import apply_text_udf

SHINGLE_WORDS = 4
SHINGLE_SEED = 42

# Long texts are chunked at word boundaries, and their shingle hashes are aggregated in batches of this size.
_CHUNK_SIZE = 1 << 16
_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % _CHUNK_SIZE, re.DOTALL)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's fingerprint as a bigint. Each bit is set if it is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Duplicate shingles are all counted.
    A text with fewer than `shingle_words` words forms one shingle. A null text or one without words returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return apply_text_udf(text, partial(_compute_fingerprints, shingle_words), "bigint")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = [
        _compute_majority_bits(_iter_shingles(text, shingle_words))
        for text in texts.to_pylist()
    ]
    return pa.array(np.packbits(bits).view(np.int64))


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    word_iters = tee(chain(first_words, words), len(first_words))
    return map(
        b" ".join,
        zip(
            *(
                islice(word_iter, offset, None)
                for offset, word_iter in enumerate(word_iters)
            )
        ),
    )


def _compute_majority_bits(shingles: Iterator[bytes]) -> np.ndarray:
    hashes = map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_weights = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _CHUNK_SIZE), np.uint64)):
        bit_weights += 2 * np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(batch)
    return bit_weights > 0
