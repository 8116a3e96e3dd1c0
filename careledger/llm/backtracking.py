"""Byte-pair encoding in linear time.

Two tokens are compatible if applying BPE to their concatenated bytes yields the same two tokens. A token
sequence is the encoding of its bytes if and only if all adjacent pairs are compatible. The encoder therefore
greedily picks the longest token compatible with the previous one, and backtracks if there is none. Each prefix
has a unique encoding, so a failed position is never retried (van Antwerpen and Neubeck, "So many tokens, so
little time", 2024).

The Aho-Corasick automaton matches characters, so bytes are represented as Latin-1 strings.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """BPE encoder equivalent to merging the lowest rank first, leftmost on ties. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_prefix(token[:-1]) for token in self._ranks
        }
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survives_merging)

    def encode(self, data: bytes) -> list[int]:
        """Encode one piece of text as token ids. A piece already in the vocabulary maps directly to its id."""
        piece = data.decode("latin-1")
        if piece in self._ranks:
            return [self._ranks[piece]]
        longest_match = [""] * (len(piece) + 1)
        for end_index, token in self._automaton.iter(piece):
            longest_match[end_index + 1 - len(token)] = token

        dead_end = bytearray(len(piece) + 1)
        tokens, position, token = [""], 0, longest_match[0]
        while position < len(piece):
            if not token:
                dead_end[position] = True
                position -= len(tokens[-1])
                token = self._shorter[tokens.pop()]
            elif not dead_end[position + len(token)] and self._compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                position += len(token)
                token = longest_match[position]
            else:
                token = self._shorter[token]
        return [self._ranks[token] for token in tokens[1:]]

    def _longest_prefix(self, text: str) -> str:
        while text and text not in self._ranks:
            text = text[:-1]
        return text

    def _survives_merging(self, left: str, right: str) -> bool:
        """Return whether two tokens are compatible. `left` is '' at the start of a piece."""
        parts, ranks = list(left + right), self._ranks
        while merges := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])
