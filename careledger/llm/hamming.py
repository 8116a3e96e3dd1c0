"""Connect 64-bit fingerprints within Hamming distance 4, with no false negatives.

Each fingerprint is split into three segments, and two segments within distance 2 share a Golay index.
Four differing bits can be distributed over three segments in only two ways:

- One segment has none. Then one of the other two has at most two, so the fingerprints match on one
  whole segment and on an index of another.
- Every segment has at least one, so none has more than two. The fingerprints match on an index of each.

This gives about 180 keys of 33 to 36 bits per fingerprint. Spark shuffles only by the key prefix, called
a cell. A fingerprint has about 31 cells: one per whole segment, and one per pair of indices of the first
two segments. The task that processes a cell joins on the remaining index and verifies the distance.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, xxhash64

from careledger.checkpoints import materialize
from careledger.llm.golay import INDEX_BITS, find_nearby_indices
from careledger.llm.tasks import Batches, map_batches

MAX_DISTANCE = 4
BLOCK_SIZE = 1 << 15

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

# A cell's two lowest bits identify the segment that it matches exactly, or mark it as an index pair.
_KIND_BITS = 2
_INDEX_PAIR = 3
_CELL_BITS = 2 * INDEX_BITS + _KIND_BITS

_SAMPLES_PER_BLOCK = 128
_ROWS_PER_BATCH = 1 << 17


def find_spanning_edges(
    df: DataFrame, max_distance: int = MAX_DISTANCE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values that span each group of near matches.

    The edges give the same connected components as all pairs within `max_distance`, but each task emits
    only one edge per fingerprint that it connects. Cells with more than about `block_size` members are
    split into blocks, and each pair of blocks forms a tile that is processed by a single task.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The keys guarantee distances from 0 to {MAX_DISTANCE} only")
    df = df.select("fingerprint")
    cells_df = (
        _assign_cells(df)
        .join(_find_skewed_cells(df, block_size), "cell", "left")
        .fillna({"blocks": 1})
    )
    own_block = "pmod(hash(fingerprint), blocks) AS own"
    other_block = "explode(sequence(0, blocks - 1)) AS other"
    tile = f"cell + shiftleft(least(own, other) * blocks + greatest(own, other), {_CELL_BITS}) AS tile"
    tiles_df = cells_df.selectExpr("*", own_block, other_block).selectExpr(
        tile, "fingerprint"
    )
    partitioned_df = tiles_df.repartition("tile").sortWithinPartitions("tile")
    return map_batches(
        partitioned_df, partial(_find_edges_by_tile, max_distance), "a bigint, b bigint"
    ).distinct()


def _find_skewed_cells(df: DataFrame, block_size: int) -> DataFrame:
    """Estimate from a sample which cells need multiple blocks. Sampling affects only how work is partitioned."""
    sample_interval = max(1, block_size // _SAMPLES_PER_BLOCK)
    sample_df = _assign_cells(df.filter(xxhash64("fingerprint") % sample_interval == 0))
    sizes_df = sample_df.groupBy("cell").agg(
        ceil(count("*") * sample_interval / block_size).alias("blocks")
    )
    return materialize(sizes_df.filter("blocks > 1"))


def _assign_cells(df: DataFrame) -> DataFrame:
    return map_batches(df, _list_cells, "cell bigint, fingerprint bigint")


def _list_cells(batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for segment_idx in range(len(_SEGMENTS)):
            yield pa.record_batch(
                {
                    "cell": _extract_segment(fingerprints, segment_idx) << _KIND_BITS
                    | segment_idx,
                    "fingerprint": fingerprints,
                }
            )
        row_idx, first_indices = find_nearby_indices(_extract_segment(fingerprints, 0))
        pair_idx, second_indices = find_nearby_indices(
            _extract_segment(fingerprints[row_idx], 1)
        )
        cells = (
            first_indices[pair_idx] << INDEX_BITS | second_indices
        ) << _KIND_BITS | _INDEX_PAIR
        yield pa.record_batch(
            {"cell": cells, "fingerprint": fingerprints[row_idx[pair_idx]]}
        )


def _extract_segment(fingerprints: np.ndarray, segment_idx: int) -> np.ndarray:
    offset, width = _SEGMENTS[segment_idx]
    return fingerprints >> offset & (1 << width) - 1


def _find_edges_by_tile(max_distance: int, batches: Batches) -> Batches:
    """Find edges in rows sorted by tile, buffering so that only complete tiles are processed."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        if last_tile_start >= _ROWS_PER_BATCH:
            yield _find_edges(*buffer[:, :last_tile_start], max_distance)
            buffer = buffer[:, last_tile_start:]
    yield _find_edges(*buffer, max_distance)


def _find_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    kinds = tiles & (1 << _KIND_BITS) - 1
    tile_ids = np.searchsorted(tiles, tiles)
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    forest = _UnionFind(unique_fingerprints, max_distance)
    for segment_idx in range(len(_SEGMENTS)):
        rows = np.flatnonzero(
            np.where(kinds == _INDEX_PAIR, segment_idx == 2, kinds != segment_idx)
        )
        positions, indices = find_nearby_indices(
            _extract_segment(fingerprints[rows], segment_idx)
        )
        forest.join_on(
            tile_ids[rows[positions]] << INDEX_BITS | indices, nodes[rows[positions]]
        )
    is_child = unique_fingerprints[forest.roots] != unique_fingerprints
    return pa.record_batch(
        {
            "a": unique_fingerprints[forest.roots[is_child]],
            "b": unique_fingerprints[is_child],
        }
    )


class _UnionFind:
    """Tracks the connected components found within one task. Nodes are indices into the fingerprint array."""

    def __init__(self, fingerprints: np.ndarray, max_distance: int):
        self.roots = np.arange(len(fingerprints))
        self._prints = fingerprints.view(np.uint64)
        self._max_distance = max_distance

    def join_on(self, keys: np.ndarray, nodes: np.ndarray) -> None:
        """Union the nodes that share a key and are within the maximum distance.

        Nodes in the same component need no comparison, so each node is first compared with only a few
        candidates, which merges most of a large near-duplicate cluster. Unfinished keys are then retried
        with a higher comparison limit and fewer components.
        """
        max_comparisons = 8
        while len(keys):
            groups = keys * len(self.roots) + self.roots[nodes]
            order = np.argsort(groups)
            keys, nodes = keys[order], nodes[order]
            ends = _find_run_ends(keys)
            is_pending = np.isin(
                ends,
                self._compare(
                    nodes, _find_run_ends(groups[order]), ends, max_comparisons
                ),
            )
            keys = keys[is_pending]
            nodes = nodes[is_pending]
            max_comparisons = max_comparisons * 8

    def _compare(
        self,
        nodes: np.ndarray,
        cursors: np.ndarray,
        ends: np.ndarray,
        max_comparisons: int,
    ) -> np.ndarray:
        """Union each node with its matches at positions [cursor, end). Return the ends of unfinished ranges."""
        active_nodes = nodes
        for _ in range(max_comparisons):
            in_range = cursors < ends
            active_nodes = active_nodes[in_range]
            cursors = cursors[in_range]
            ends = ends[in_range]
            if not len(active_nodes):
                break
            candidates = nodes[cursors]
            is_match = (
                np.bitwise_count(self._prints[active_nodes] ^ self._prints[candidates])
                <= self._max_distance
            )
            self._unite(active_nodes[is_match], candidates[is_match])
            cursors = cursors + 1
        return ends[cursors < ends]

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _find_run_ends(sorted_values: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each element's run of equal values."""
    ends = np.append(np.flatnonzero(np.diff(sorted_values)) + 1, len(sorted_values))
    return np.repeat(ends, np.diff(ends, prepend=0))
