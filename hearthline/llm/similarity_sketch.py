"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017), and exact comparison of a tile of shingle sets."""

from __future__ import annotations

import numpy as np

from hearthline.llm.batches import lengths_to_offsets
from hearthline.llm.ngrams import GOLDEN_RATIO_64, Hashes, combine_hashes, mix64

_EMPTY_BIN = np.uint64(2**64 - 1)
_VALUE_BITS = np.uint64(40)
_MATMUL_CHUNK_COLUMNS = 2048


def compute_similarity_sketches(sets: Hashes, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` bins per set. Two sets match in a bin with probability equal to their Jaccard index.

    Each of the first ``size`` passes hashes every element to a random bin, and a bin keeps the minimum value from the
    earliest pass that hit it. Another ``size`` passes assign all elements to each bin in turn, so a non-empty set has
    no empty bins. A set is skipped once all its bins are filled, which takes one pass for a large set.
    """
    sketches = np.full((sets.n_texts, size), _EMPTY_BIN)
    next_pass = 0
    while len(sets.values):
        passes = np.arange(
            next_pass, min(2 * next_pass + 1, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(sets.values + (passes + np.uint64(1)) * GOLDEN_RATIO_64)
        random_bins = (hashes >> _VALUE_BITS) * np.uint64(size) >> (
            np.uint64(64) - _VALUE_BITS
        )
        bins = np.where(passes < size, random_bins, passes - np.uint64(size)).view(
            np.int64
        )
        values = passes << _VALUE_BITS | hashes & ~(_EMPTY_BIN << _VALUE_BITS)
        np.minimum.at(
            sketches.reshape(-1), (sets.owner * size + bins).ravel(), values.ravel()
        )
        sets = sets.where((sketches == _EMPTY_BIN).any(axis=1)[sets.owner])
        next_pass += len(passes)
    return sketches


def compute_lsh_band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of consecutive sketch values, seeded with the band index."""
    bands = sketches.reshape(len(sketches), -1, rows_per_band)
    keys = mix64(np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = combine_hashes(keys, bands[:, :, row])
    return keys


def hash_sets(sets: Hashes, seed: int) -> np.ndarray:
    """Return an order-independent 64-bit hash of each set."""
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(mix64(sets.values ^ np.uint64(seed)))
    )
    return np.diff(prefix_sums[lengths_to_offsets(sets.counts())]).view(np.int64)


def find_similar_pairs(sets: Hashes, threshold_pct: int) -> np.ndarray:
    """Return a boolean matrix of the set pairs whose Jaccard similarity is at least ``threshold_pct`` percent.

    Only repeated elements can be in an intersection. They form the columns of an incidence matrix, multiplied in chunks.
    """
    order = np.argsort(sets.values)
    adjacent_equal = np.diff(sets.values[order]) == 0
    equals_prev = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    is_shared = equals_prev | equals_next
    rows = sets.owner[order][is_shared]
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    intersections = np.zeros((sets.n_texts, sets.n_texts), np.int64)
    for col_offset in range(0, columns.max(initial=-1) + 1, _MATMUL_CHUNK_COLUMNS):
        start, end = np.searchsorted(
            columns, [col_offset, col_offset + _MATMUL_CHUNK_COLUMNS]
        )
        incidence = np.zeros(
            (sets.n_texts, columns[end - 1] - col_offset + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - col_offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    sizes = sets.counts()
    return 100 * intersections >= threshold_pct * (
        sizes[:, None] + sizes - intersections
    )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest node index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = np.ones(len(adjacency), bool)
    for root in np.flatnonzero(np.triu(adjacency, 1).any(axis=1)):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
