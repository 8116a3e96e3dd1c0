"""Word-level caching for text encoding, so that repeated words are encoded only once."""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careledger.llm.tasks import pack_binary_array, unpack_binary_array

# Pre-tokenization pattern used by byte-level tokenizers. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHED_WORDS = 500_000

_MAX_CACHED_WORD_LENGTH = 64
_ASCII_WHITESPACE = string.whitespace.encode()

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class CachedWordEncoder:
    """Encodes whole texts with an encoder that splits on `SPLIT_PATTERN`, caching the result for each word.

    A word is a span that the pattern splits the same way in isolation as in context. When the cache exceeds
    `capacity`, it keeps the words used in the most calls (LFU eviction). Entries are stored in flat arrays
    because one Python object per word would use several times the memory.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = self._encodings = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated word encodings of each UTF-8 text. Invalid bytes are treated as U+FFFD."""
        text_starts, data = unpack_binary_array(texts)
        word_starts = _find_word_starts(text_starts, data)
        words = pack_binary_array(word_starts, data).dictionary_encode()
        cache_indices = self._entered(words.dictionary)
        offsets, encoded = unpack_binary_array(
            self._encodings.take(cache_indices).take(words.indices)
        )
        self._forget_rare_words()
        return pack_binary_array(
            offsets[np.searchsorted(word_starts, text_starts)], encoded
        )

    def _entered(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting cache misses. `words` must be distinct."""
        # Look up the cached words in the input, rather than the reverse, to keep the hash table small.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        encodings = self._encode_words(
            [word.decode(errors="replace") for word in new_words.to_pylist()]
        )
        self._encodings = pa.concat_arrays(
            [self._encodings, pa.array(encodings, pa.binary())]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        return cache_indices

    def _forget_rare_words(self) -> None:
        keep_indices = np.flatnonzero(
            pc.binary_length(self._words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        if len(keep_indices) > self._capacity:
            keep_indices = np.sort(
                keep_indices[
                    np.argsort(-self._uses[keep_indices], kind="stable")[
                        : self._capacity
                    ]
                ]
            )
        if len(keep_indices) < len(self._words):
            self._words = self._words.take(keep_indices)
            self._encodings = self._encodings.take(keep_indices)
            self._uses = self._uses[keep_indices]


def _find_word_starts(text_starts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where `SPLIT_PATTERN` starts a match regardless of the surrounding text.

    The last whitespace character before non-whitespace starts a match, and also ends it unless it is a
    plain space. A full stop or comma after a letter also starts a match.
    """
    raw_bytes = data.tobytes()

    def byte_mask(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    is_last_space = (
        byte_mask(_ASCII_WHITESPACE)[:-1]
        & ~byte_mask(_ASCII_WHITESPACE + _UNICODE_SPACE_LEAD_BYTES)[1:]
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_starts] = True
    is_last_space &= ~is_start[1:-1]
    is_start[:-2] |= is_last_space
    is_start[1:-1] |= is_last_space & (data[:-1] != ord(" "))
    is_start[1:-1] |= (
        byte_mask(string.ascii_letters.encode())[:-1] & byte_mask(b".,")[1:]
    )
    return np.flatnonzero(is_start)
