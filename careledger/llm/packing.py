"""Pack documents into training sequences so that similar documents share a context window.

Each document's tokens are feature-hashed into a vector, which a random projection reduces to a few
dimensions. Documents are sorted along a Hilbert curve over that space, concatenated, and split into
fixed-length sequences. Only the last sequence needs padding.
"""

from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from careledger.checkpoints import materialize
from careledger.llm.columns import array_literal, bisect_bounds
from careledger.llm.hilbert import hilbert_keys
from careledger.llm.tasks import (
    Batches,
    enumerate_runs,
    id_field_ddl,
    map_batches,
    map_texts,
    pack_binary_array,
    slice_by_bytes,
    unpack_binary_array,
)
from careledger.llm.tokenizer import load_tokenizer
from careledger.session import get_shuffle_partitions

SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 1

NUM_HASH_FEATURES = 1024
DIMENSIONS = 4
COORDINATE_BITS = 15

_ID_TYPE = np.dtype("<u4")
_SORT_KEY_TYPE = "struct<curve_key:bigint, content:bigint, copy:bigint>"
_SAMPLES_PER_RANGE = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    sequence_length: int = SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
    seed: int = 0,
) -> DataFrame:
    """Tokenize the documents, split them at sequence boundaries and return one row per piece.

    A document is encoded as its tokens followed by `separator_id`, for a total of `doc_tokens`. A piece holds
    `length` tokens of document `doc_id`, beginning at `start`, as little-endian uint32 `token_ids`. It is
    placed at `offset` within `sequence_id`; both are zero-based, have no gaps and follow `curve_key` order.

    A null or empty text yields only the separator, and a long text spans multiple sequences. Duplicate rows
    and null ids are all packed, `curve_key` ties are broken by a hash of the id and tokens, and other columns
    are ignored. The result does not depend on how the input is partitioned.
    """
    if sequence_length < 1:
        raise ValueError("A sequence needs room for a token")
    tokenize = partial(
        _tokenise, Path(tokenizer_file).read_text("utf-8"), separator_id, seed
    )
    tokenized_df = map_texts(
        docs, tokenize, "curve_key bigint, doc_tokens bigint, ids binary"
    )
    # The row id only breaks ties between otherwise identical rows, so a range boundary can fall between them.
    sort_key = struct(
        "curve_key", xxhash64("doc_id", "ids"), monotonically_increasing_id()
    ).cast(_SORT_KEY_TYPE)
    positioned_df = _assign_token_positions(
        materialize(tokenized_df.withColumn("place", sort_key))
    )
    numeric_fields = ", ".join(
        f"{name} bigint"
        for name in (
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            "curve_key",
        )
    )
    return map_batches(
        positioned_df,
        partial(_split_batches, sequence_length),
        f"{id_field_ddl(docs)}, {numeric_fields}, token_ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, padding_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with padded `token_ids` and the `offsets` of its `doc_ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        token_ids,
        sequence_length * _ID_TYPE.itemsize,
        lit(np.array(padding_id, _ID_TYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("token_ids"),
    )


def _tokenise(
    definition: str, separator_id: int, seed: int, texts: pa.Array
) -> list[pa.Array]:
    """Return each text's Hilbert key, token count and token ids.

    Ids use the smallest integer type that fits, to reduce storage and shuffle size.
    """
    tokenizer = load_tokenizer(definition)
    offsets, ids = tokenizer.encode(texts)
    curve_keys = hilbert_keys(
        _project_to_grid(offsets, ids, tokenizer.largest_id, seed), COORDINATE_BITS
    )
    downcast_ids = ids.astype(
        np.min_scalar_type(max(tokenizer.largest_id, separator_id))
    )
    packed_ids = pack_binary_array(
        offsets + np.arange(len(offsets)),
        np.insert(downcast_ids, offsets[1:], separator_id),
    )
    return [pa.array(curve_keys), pa.array(np.diff(offsets) + 1), packed_ids]


def _project_to_grid(
    offsets: np.ndarray, ids: np.ndarray, max_token_id: int, seed: int
) -> np.ndarray:
    """Project the square roots of each text's hashed token frequencies (a unit vector) onto the integer grid."""
    rng = np.random.default_rng(seed)
    projection = rng.standard_normal((NUM_HASH_FEATURES, DIMENSIONS))
    features = rng.integers(NUM_HASH_FEATURES, size=max_token_id + 1, dtype=np.int16)[
        ids
    ]
    projected = [
        np.sqrt(
            np.bincount(features[start:end], minlength=NUM_HASH_FEATURES)
            / max(end - start, 1)
        )
        @ projection
        for start, end in pairwise(offsets.tolist())
    ]
    return ((np.tanh(projected) + 1) / 2 * ((1 << COORDINATE_BITS) - 1)).astype(
        np.int64
    )


def _assign_token_positions(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by `place`, then add the global `position` of each document's first token."""
    bounds = _compute_range_bounds(docs)
    bucketed_df = docs.withColumn(
        "range", bisect_bounds(col("place"), bounds, _SORT_KEY_TYPE)
    )
    token_counts = dict(bucketed_df.groupBy("range").sum("doc_tokens").collect())
    range_offsets = array_literal(
        [0, *accumulate(token_counts.get(i, 0) for i in range(len(bounds)))], "bigint"
    )
    window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = (
        get(range_offsets, "range")
        + F.sum("doc_tokens").over(window)
        - col("doc_tokens")
    )
    repartitioned_df = bucketed_df.repartitionById(len(bounds) + 1, "range")
    return repartitioned_df.select(
        "doc_id", "curve_key", "doc_tokens", "ids", position.alias("position")
    )


def _compute_range_bounds(docs: DataFrame) -> list[dict]:
    """Sample sort key boundaries that roughly balance the shuffle partitions by token count, not row count."""
    sample_size = get_shuffle_partitions(docs.sparkSession) * _SAMPLES_PER_RANGE
    stride = (docs.agg(F.sum("doc_tokens")).first()[0] or 0) // sample_size + 1
    sample_weight = expr(f"(doc_tokens + pmod(xxhash64(place), {stride})) DIV {stride}")
    sample = sorted(
        docs.select("place", sample_weight.alias("marks")).filter("marks > 0").collect()
    )
    weighted_keys = [key for key, weight in sample for _ in range(weight)]
    return [
        key.asDict()
        for key in dict.fromkeys(weighted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])
    ]


def _split_batches(sequence_length: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["ids"]):
            yield _split_documents(batch[row_slice], sequence_length)


def _split_documents(batch: pa.RecordBatch, sequence_length: int) -> pa.RecordBatch:
    doc_starts = batch["position"].to_numpy()
    doc_lengths = batch["doc_tokens"].to_numpy()
    doc_idx, piece_idx = enumerate_runs(
        (doc_starts + doc_lengths - 1) // sequence_length
        - doc_starts // sequence_length
        + 1
    )
    sequence_ids = doc_starts[doc_idx] // sequence_length + piece_idx
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
    piece_lengths = (
        np.minimum(
            (doc_starts + doc_lengths)[doc_idx], (sequence_ids + 1) * sequence_length
        )
        - piece_starts
    )
    _, data = unpack_binary_array(batch["ids"])
    ids = data.view(f"u{len(data) // doc_lengths.sum()}").astype(_ID_TYPE)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": batch["curve_key"].take(doc_idx),
            "token_ids": pack_binary_array(np.append(0, np.cumsum(piece_lengths)), ids),
        }
    )
