"""Detect consecutively repeated word sequences (periodic runs) and collapse each to its first occurrence.

If a run repeats four times, each of its words occurs at least four times. A word that is less frequent in its segment
cannot be part of a run, so the segment is split there, which can make more words infrequent. This prunes typical prose
in two or three passes. The remaining segments are scanned at each lag for word sequences that match the words one lag
later. Both stages take roughly O(n log n) for n words, and words are compared bytewise. No shuffle is required.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from hearthline.llm.batches import (
    TextBlock,
    list_array,
    lengths_to_offsets,
    expand_ranges,
    make_text_udf,
)
from hearthline.llm.columns import with_struct_fields
from hearthline.llm.ngrams import GOLDEN_RATIO_64, word_byte_mask, mix64, extract_tokens

RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@dataclass(frozen=True)
class RepetitionConfig:
    """Detection thresholds: a run must span at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("a run must repeat at least three times")

    def least_length(self, period: np.ndarray | int) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * period)


def find_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig(), text: str = "text"
) -> DataFrame:
    """Add a ``runs`` column, and a ``collapsed`` column that drops the words after the first period of each run.

    Each run has a ``start`` (0-based word index), a ``length`` and its smallest ``period``, and cannot be extended in
    either direction. Runs may overlap and are sorted by start, then period. Retained words are joined by a single
    space. Matching is case-sensitive. Null or wordless text has no runs and collapses to an empty string. Texts are
    never truncated. All rows are preserved, including duplicates, and existing columns with these names are replaced.
    """

    def process_block(block: TextBlock) -> dict:
        words, doc_idx = extract_tokens(block, word_byte_mask(block.data))
        word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        doc_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(block)))
        starts, lengths, periods = lag_scan(
            word_ids, *find_candidate_segments(word_ids, doc_offsets, config), config
        )
        runs = pa.StructArray.from_arrays(
            [starts - doc_offsets[doc_idx[starts]], lengths, periods], RUN_FIELDS
        )
        keep_mask = np.ones(len(word_ids), bool)
        keep_mask[expand_ranges(starts + periods, lengths - periods)] = False
        retained_words = list_array(
            words.filter(keep_mask),
            np.bincount(doc_idx[keep_mask], minlength=len(block)),
        )
        return {
            "runs": list_array(
                runs, np.bincount(doc_idx[starts], minlength=len(block))
            ),
            "collapsed": pc.binary_join(
                retained_words, pa.scalar(b" ", pa.large_binary())
            ),
        }

    return with_struct_fields(docs, make_text_udf(process_block, _RESULT_SCHEMA)(text))


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def find_candidate_segments(
    word_ids: np.ndarray, doc_offsets: np.ndarray, config: RepetitionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of segments with no infrequent words, in documents delimited by ``doc_offsets``.

    Vectorized passes run as long as each at least halves the total length. Remaining segments are split individually.
    """
    starts, lengths = doc_offsets[:-1], np.diff(doc_offsets)
    prev_total = np.inf
    while 0 < 2 * lengths.sum() <= prev_total:
        prev_total = lengths.sum()
        starts, lengths = _split_once(word_ids, starts, lengths, config)
    candidates = sorted(
        (start + sub_start, sub_end - sub_start)
        for start, length in zip(starts.tolist(), lengths.tolist(), strict=True)
        for sub_start, sub_end in _split_fully(
            word_ids[start : start + length].tolist(), config
        )
    )
    starts, lengths = np.array(candidates, np.int64).reshape(-1, 2).T
    return starts, lengths


def _split_once(
    word_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    config: RepetitionConfig,
) -> tuple[np.ndarray, np.ndarray]:
    positions = expand_ranges(starts, lengths)
    segment_ids = np.repeat(np.arange(len(starts)), lengths)
    _, inverse, counts = np.unique(
        segment_ids * len(word_ids) + word_ids[positions],
        return_inverse=True,
        return_counts=True,
    )
    is_frequent = counts[inverse] >= config.min_repeats
    range_starts, lengths = _find_consecutive_ranges(
        (positions + segment_ids)[is_frequent]
    )
    is_long_enough = lengths >= config.least_length(1)
    return positions[is_frequent][range_starts[is_long_enough]], lengths[is_long_enough]


def _split_fully(
    word_ids: list[int], config: RepetitionConfig
) -> Iterator[tuple[int, int]]:
    """Split a segment until no subsegment contains an infrequent word.

    Scans from both ends and recounts only the shorter side of each split, so a segment that loses one word per
    split is no slower than one that can be pruned in a single pass.
    """
    min_length = int(config.least_length(1))
    stack = [(0, len(word_ids))]
    while stack:
        start, end = stack.pop()
        counts, offset = Counter(word_ids[start:end]), 0
        while end - start >= min_length:
            left, right = start + offset, end - offset - 1
            if left > right:
                yield start, end
                break
            if counts[word_ids[left]] < config.min_repeats:
                counts.subtract(word_ids[start : left + 1])
                stack.append((start, left))
                start, offset = left + 1, 0
            elif counts[word_ids[right]] < config.min_repeats:
                counts.subtract(word_ids[right:end])
                stack.append((right + 1, end))
                end, offset = right, 0
            else:
                offset += 1


def lag_scan(
    word_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    config: RepetitionConfig,
) -> np.ndarray:
    """Return all runs in the segments as three rows (starts, lengths, periods), sorted by start, then period.

    Lags are processed in bands from b to 2b - 1, so each run is found before any multiple of its period is tested.
    """
    positions = expand_ranges(starts, lengths)
    scanner = _LagScan(word_ids[positions], lengths, config)
    max_lag = int(lengths.max(initial=0)) // config.min_repeats
    runs_by_band = [
        scanner.runs_of_band(1 << power) for power in range(max_lag.bit_length())
    ]
    runs = np.hstack([np.empty((3, 0), np.int64), *runs_by_band])
    runs[0] = positions[runs[0]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


class _LagScan:
    """Rolling-hash scanner over concatenated segments that tracks the furthest known run end at each position."""

    def __init__(
        self, word_ids: np.ndarray, lengths: np.ndarray, config: RepetitionConfig
    ) -> None:
        self._words = word_ids
        self._lengths = lengths
        self._repetition = config
        self._bounds = lengths_to_offsets(lengths)
        self._powers = np.cumprod(np.full(len(word_ids), GOLDEN_RATIO_64))
        self._sums = np.insert(
            np.cumsum(mix64(word_ids.astype(np.uint64)) * self._powers), 0, 0
        )
        self._reach = np.zeros(len(word_ids), np.int64)

    def runs_of_band(self, min_lag: int) -> np.ndarray:
        """Compare the words around each candidate probe with those one lag later, and return the qualifying runs."""
        probes, lags, segment_ids = self._promising_probes(min_lag)
        stride = self._stride(lags)
        key_base = len(self._words) + 1
        range_starts = np.maximum(probes - stride, self._bounds[segment_ids])
        range_ends = np.minimum(
            probes + stride + lags, self._bounds[segment_ids + 1] - lags
        )
        candidate_keys = np.unique(
            expand_ranges(lags * key_base + range_starts, range_ends - range_starts)
        )
        lags, positions = np.divmod(candidate_keys, key_base)
        matched_keys = candidate_keys[
            self._words[positions] == self._words[positions + lags]
        ]
        range_starts, n_matches = _find_consecutive_ranges(matched_keys)
        periods, starts = np.divmod(matched_keys[range_starts], key_base)
        lengths = n_matches + periods
        is_run = (lengths >= self._repetition.least_length(periods)) & self._is_new(
            starts, periods
        )
        np.maximum.at(self._reach, starts[is_run], (starts + lengths)[is_run])
        np.maximum.accumulate(self._reach, out=self._reach)
        return np.stack([starts, lengths, periods])[:, is_run]

    def _promising_probes(
        self, min_lag: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return strided positions where two adjacent lag-sized windows have equal hashes, with lags and segment IDs."""
        n_lags = np.clip(
            self._lengths // self._repetition.min_repeats - min_lag + 1, 0, min_lag
        )
        lags = expand_ranges(np.full(len(n_lags), min_lag), n_lags)
        segment_ids = np.repeat(np.arange(len(n_lags)), n_lags)
        n_probes = (self._lengths[segment_ids] - 2 * lags) // self._stride(lags) + 1
        lags, segment_ids = np.repeat(lags, n_probes), np.repeat(segment_ids, n_probes)
        probes = self._bounds[segment_ids] + expand_ranges(
            np.zeros_like(n_probes), n_probes
        ) * self._stride(lags)
        start_hash, mid_hash, end_hash = (
            self._sums[probes + step * lags] for step in range(3)
        )
        is_candidate = (
            (mid_hash - start_hash) * self._powers[lags - 1] == end_hash - mid_hash
        ) & self._is_new(probes, lags)
        return probes[is_candidate], lags[is_candidate], segment_ids[is_candidate]

    def _stride(self, lags: np.ndarray) -> np.ndarray:
        """Return a probe spacing that guarantees every run contains a probe followed by two full periods."""
        return self._repetition.least_length(lags) - 2 * lags + 1

    def _is_new(self, positions: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Check that no shorter-period run covers two full lags, making the lag non-minimal (Fine and Wilf, 1965)."""
        return self._reach[positions] < positions + 2 * lags


def _find_consecutive_ranges(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each range of consecutive non-negative integers."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-2) != 1)
    return starts, np.diff(starts, append=len(sorted_values))
