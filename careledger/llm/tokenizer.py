"""Tokenize Arrow arrays of texts using a Hugging Face `tokenizers` definition."""

import json
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, compress, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from careledger.llm.tasks import unpack_binary_array
from careledger.llm.word_memo import CachedWordEncoder

_TEXTS_PER_CALL = 1024
_WORDS_PER_RUN = 256

# The character that represents a space in a byte-level vocabulary.
_SPACE = "Ġ"


class TextTokenizer:
    """Encodes texts as token ids without truncation or padding. Special token strings are treated as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = (
            CachedWordEncoder(self._encode_words)
            if _uses_default_pretokenizer(json.loads(definition))
            else None
        )
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._opens_word = np.zeros(self.largest_id + 1, bool)
        self._opens_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_SPACE)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the offsets that delimit each text, plus a flat array of token ids."""
        if self._memo:
            encoded = self._memo.encode(texts)
        else:
            decoded_texts = [
                text.decode(errors="replace") for text in texts.to_pylist()
            ]
            encoded = pa.array(self._encode_each(decoded_texts), pa.binary())
        offsets, data = unpack_binary_array(encoded)
        ids = data.view(np.uintc)
        return offsets // ids.itemsize, ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word, batching simple words (a space followed by letters).

        Most words are simple, and the library encodes them much faster concatenated than individually.
        """
        simple_mask = [word[:1] == " " and word[1:].isalpha() for word in words]
        simple_ids = chain.from_iterable(
            map(self._encode_run, batched(compress(words, simple_mask), _WORDS_PER_RUN))
        )
        other_ids = self._encode_each(
            word for word, is_simple in zip(words, simple_mask) if not is_simple
        )
        return [
            next(simple_ids if is_simple else other_ids) for is_simple in simple_mask
        ]

    def _encode_run(self, words: Sequence[str]) -> Iterator[bytes]:
        """Encode simple words as one string and split the token ids at each leading space.

        Falls back to encoding each word separately if the vocabulary does not preserve every word boundary.
        """
        (encoded,) = self._encode_each(["".join(words)])
        ids = np.frombuffer(encoded, np.uintc)
        word_starts = (np.flatnonzero(self._opens_word[ids]) * ids.itemsize).tolist()
        if len(word_starts) != len(words):
            return self._encode_each(words)
        return (
            encoded[start:end] for start, end in pairwise([*word_starts, len(encoded)])
        )

    def _encode_each(self, texts: Iterable[str]) -> Iterator[bytes]:
        for batch in batched(texts, _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> TextTokenizer:
    """Load the tokenizer, cached per worker process so that it is reused across tasks."""
    # Spark allocates one core per task, so the library must not start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextTokenizer(definition)


def _uses_default_pretokenizer(definition: dict) -> bool:
    """Return whether the default byte-level regex split is the only preprocessing before the model."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
