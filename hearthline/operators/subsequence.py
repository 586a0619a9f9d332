"""Per-task sequence alignment routines: split a segment of two sequences, or align it exactly."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hearthline.execution import ship_module_to_executors

STRIP_ROWS = 1024
FIRST_BAND = 256
# A segment without anchors is split into at most this many equal parts, each of which is then searched for anchors.
_MAX_UNANCHORED_SEGMENTS = 16

ship_module_to_executors(__name__)


class _Strip(NamedTuple):
    """A block of the dynamic programming (DP) table: its rows, its band columns and the preceding row as a bit vector."""

    rows: range
    columns: range
    above: int


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a longest common subsequence (LCS) as a 2 x n array of matching left and right indices.

    Only a diagonal band of the DP table is filled. A path that leaves a band of width w skips more than w symbols of
    the shorter sequence, so the first pass is either optimal or bounds the required band width (Ukkonen, 1985).
    """
    n_matches, strips = _fill_band(left, right, FIRST_BAND)
    if (n_unmatched := min(len(left), len(right)) - n_matches) > FIRST_BAND:
        _, strips = _fill_band(left, right, n_unmatched)
    return (
        np.array(list(_trace_back(left, right, strips))[::-1], np.int64)
        .reshape(-1, 2)
        .T
    )


def _fill_band(
    left: np.ndarray, right: np.ndarray, width: int
) -> tuple[int, list[_Strip]]:
    """Return the LCS length within the band, and the checkpoints needed to recompute each strip."""
    min_diagonal = min(len(right) - len(left), 0) - width
    max_diagonal = max(len(right) - len(left), 0) + width
    strips = []
    row_bits = 0
    start = 0
    n_prefix_matches = 0
    for first_row in range(0, len(left), STRIP_ROWS):
        rows = range(first_row, min(first_row + STRIP_ROWS, len(left)))
        columns = range(
            max(rows.start + min_diagonal, 0), min(rows.stop + max_diagonal, len(right))
        )
        strips.append(_Strip(rows, columns, row_bits >> columns.start - start))
        n_prefix_matches += row_bits.bit_count() - strips[-1].above.bit_count()
        row_bits = _compute_dp_rows(left, right, strips[-1])[-1]
        start = columns.start
    return n_prefix_matches + row_bits.bit_count(), strips


def _compute_dp_rows(left: np.ndarray, right: np.ndarray, strip: _Strip) -> list[int]:
    """Return the preceding row and each row of the strip as bit vectors marking where the LCS length increases.

    Each row is derived from the previous one with a single big-integer addition (Crochemore et al., 2001).
    """
    symbols, symbol_ids = np.unique(
        left[strip.rows.start : strip.rows.stop], return_inverse=True
    )
    right_slice = right[strip.columns.start : strip.columns.stop]
    (match_positions,) = np.nonzero(np.isin(right_slice, symbols))
    mask_bytes = np.zeros((len(symbols), len(right_slice) // 8 + 1), np.uint8)
    np.add.at(
        mask_bytes,
        (np.searchsorted(symbols, right_slice[match_positions]), match_positions // 8),
        (1 << match_positions % 8).astype(np.uint8),
    )
    match_masks = [int.from_bytes(row, "little") for row in mask_bytes]
    full_mask = (1 << len(right_slice)) - 1
    dp_rows = [strip.above]
    inverted_row = full_mask ^ strip.above
    for symbol_id in symbol_ids.tolist():
        match_bits = inverted_row & match_masks[symbol_id]
        inverted_row = (
            inverted_row + match_bits | inverted_row ^ match_bits
        ) & full_mask
        dp_rows.append(full_mask ^ inverted_row)
    return dp_rows


def _trace_back(
    left: np.ndarray, right: np.ndarray, strips: list[_Strip]
) -> Iterator[tuple[int, int]]:
    end = len(right)
    for strip in reversed(strips):
        dp_rows = _compute_dp_rows(left, right, strip)
        start = strip.columns.start
        for row, (row_bits, prev_row_bits) in zip(
            reversed(strip.rows), pairwise(reversed(dp_rows)), strict=True
        ):
            last_increment = (row_bits & (1 << end - start) - 1).bit_length()
            end = start + last_increment
            if last_increment and not prev_row_bits >> last_increment - 1 & 1:
                end -= 1
                yield row, end


def find_split_points(
    anchors: np.ndarray, start: np.ndarray, end: np.ndarray, max_rows: int
) -> np.ndarray:
    """Return the (left, right) positions, from ``start`` to ``end``, that split a segment into smaller ones.

    Only the longest increasing chain of ``anchors`` is used. In each bucket of ``max_rows // 2`` rows, the split is at
    the anchor with the least offset drift from its neighbours, and a long gap between anchors becomes its own segment.
    Each part has either at most ``max_rows`` rows across both sides, or no more than about half of the input segment.
    """
    points = np.vstack([start, _longest_increasing_chain(anchors), end])
    cumulative_rows = points.sum(axis=1)
    drift = np.abs(np.diff(points[:, 0] - points[:, 1]))
    bucket_size = max(max_rows // 2, 1)
    buckets = cumulative_rows[1:-1] // bucket_size
    max_drift = np.maximum(drift[:-1], drift[1:])
    sort_order = np.lexsort((max_drift, buckets))
    min_drift_indices = (
        1 + sort_order[np.unique(buckets[sort_order], return_index=True)[1]]
    )
    (gap_indices,) = np.nonzero(np.diff(cumulative_rows) > bucket_size)
    splits = points[
        np.unique(
            np.concatenate(
                [[0, len(points) - 1], min_drift_indices, gap_indices, gap_indices + 1]
            )
        )
    ]

    widest_index = np.diff(splits.sum(axis=1)).argmax()
    span = splits[widest_index + 1] - splits[widest_index]
    if 2 * span.sum() <= (end - start).sum():
        return splits
    n_segments = min(-(-span.sum() // max_rows), _MAX_UNANCHORED_SEGMENTS)
    return np.insert(
        splits,
        widest_index + 1,
        splits[widest_index] + np.arange(1, n_segments)[:, None] * span // n_segments,
        axis=0,
    )


def _longest_increasing_chain(anchors: np.ndarray) -> np.ndarray:
    """Return the longest chain of anchors that is strictly increasing on both sides, using patience sorting."""
    anchors = anchors[np.lexsort((-anchors[:, 1], anchors[:, 0]))]
    tail_positions = []
    tail_indices = []
    predecessors = []
    for index, position in enumerate(anchors[:, 1].tolist()):
        length = bisect_left(tail_positions, position)
        predecessors.append(tail_indices[length - 1] if length else None)
        tail_positions[length : length + 1], tail_indices[length : length + 1] = [
            position
        ], [index]
    chain = tail_indices[-1:]
    while chain and predecessors[chain[-1]] is not None:
        chain.append(predecessors[chain[-1]])
    return anchors[chain[::-1]]
