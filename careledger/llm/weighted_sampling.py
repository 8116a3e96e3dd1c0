"""Document fingerprinting with consistent weighted sampling (weighted MinHash).

Each text is a bag of words weighted by term frequency. Each sample selects a term and a quantised level
below its weight, using random numbers derived from the term alone. The probability that two texts produce
the same sample equals their generalised Jaccard similarity: the sum of the minimum weights divided by the
sum of the maximum weights (Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010).
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sequence, size, substring
from xxhash import xxh64_intdigest

from careledger.llm.tasks import apply_text_udf, apply_multi_text_udf, pack_binary_array

NUM_SAMPLES = 128

_SAMPLE_TYPE = np.dtype("<u4")


def signature(text: Column | str, samples: int = NUM_SAMPLES, seed: int = 0) -> Column:
    """Compute the text's weighted MinHash signature as binary, with four bytes per sample.

    The text is ASCII-lowercased and split on ASCII whitespace. Null texts and texts without terms
    share one signature, distinct from all others.
    """
    if samples < 1:
        raise ValueError("A fingerprint needs at least one sample")
    return apply_text_udf(text, partial(_compute_signatures, samples, seed), "binary")


def signatures(
    texts: Sequence[Column | str], samples: int = NUM_SAMPLES, seed: int = 0
) -> Column:
    """Return an array with the `signature` of each text. Shared terms and duplicate texts are sampled only once."""
    return apply_multi_text_udf(
        texts, partial(_compute_signatures, samples, seed), "binary"
    )


def fingerprint_documents(
    docs: DataFrame, samples: int = NUM_SAMPLES, seed: int = 0
) -> DataFrame:
    """Return each row's `doc_id` and text `signature`, keeping duplicates and null ids."""
    return docs.select("doc_id", signature("text", samples, seed).alias("fingerprint"))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two signatures."""
    width = lit(_SAMPLE_TYPE.itemsize)
    starts = sequence(lit(1), length(left), width)
    matches = F.filter(
        starts,
        lambda start: substring(left, start, width) == substring(right, start, width),
    )
    return size(matches) * width / length(right)


def _compute_signatures(samples: int, seed: int, texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    hashes, weights, term_ids, offsets = _build_bags_of_words(encoded.dictionary)
    log_weights = np.log(weights).astype(np.float32)
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 64, size=(samples, 6), dtype=np.uint64
        )
        | 1
    )
    minhashes = np.empty((len(offsets), samples), _SAMPLE_TYPE)
    for i, coeffs in enumerate(multipliers):
        minhashes[:, i] = np.minimum.reduceat(
            _compute_sample_keys(hashes, log_weights, coeffs).take(term_ids), offsets
        )
    return pack_binary_array(
        np.arange(len(offsets) + 1) * samples, minhashes.ravel()
    ).take(encoded.indices)


def _build_bags_of_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return hashes and weights of distinct (term, weight) pairs, pair indices grouped by text, and text offsets."""
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(
            pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
        )
    )
    terms = words.flatten().view(pa.binary()).dictionary_encode()
    n_terms = len(terms.dictionary)
    occurrences = (
        pc.list_parent_indices(words).to_numpy() * n_terms + terms.indices.to_numpy()
    )
    doc_terms, counts = np.unique(occurrences, return_counts=True)
    pairs, ids = np.unique(counts * n_terms + doc_terms % n_terms, return_inverse=True)
    hashes = np.fromiter(map(xxh64_intdigest, terms.dictionary.to_pylist()), np.uint64)
    return (
        hashes[pairs % n_terms],
        pairs // n_terms,
        ids,
        np.searchsorted(doc_terms, np.arange(len(texts)) * n_terms),
    )


def _compute_sample_keys(
    term_hashes: np.ndarray, log_weights: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute one sample's key per weighted term: cost in the upper 32 bits, (term, level) hash in the lower.

    Positive floats sort in the same order as their bit patterns, so a text's minimum key identifies its sample.
    """
    uniform = [
        _bits_to_uniform(term_hashes * multiplier) for multiplier in multipliers[:5]
    ]
    step, scale = (
        -np.log(a * b) for a, b in (uniform[0:2], uniform[2:4])
    )  # Both are Gamma(2, 1).
    phase = uniform[4]
    level = np.floor(log_weights / step + phase)
    cost = scale * np.exp(step * (phase - level - 1))
    sample_hash = (
        term_hashes + level.astype(np.int32).astype(np.uint64)
    ) * multipliers[5] >> 32
    return cost.view(np.uint32).astype(np.uint64) << 32 | sample_hash


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map the upper 23 bits to a float in the open interval (0, 1)."""
    return ((bits >> 41).astype(np.int32).astype(np.float32) + 0.5) / (1 << 23)
