"""Extract words, n-grams and shingles from a block of texts as arrays of 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hearthline.llm.batches import (
    TextBlock,
    lengths_to_offsets,
    find_segment_indices,
    make_text_udf,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Hashes:
    """Hashes of multiple texts, concatenated in text order. ``owner`` holds the text index of each hash."""

    values: np.ndarray
    owner: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.owner, np.arange(self.n_texts + 1)))

    def where(self, mask: np.ndarray) -> Hashes:
        return Hashes(self.values[mask], self.owner[mask], self.n_texts)

    def ngrams(self, n: int) -> Hashes:
        """Hash every window of ``n`` consecutive values within each text."""
        return Hashes(
            window_hashes(self.values, n), self.owner[n - 1 :], self.n_texts
        ).where(self.whole_windows(n))

    def whole_windows(self, n: int) -> np.ndarray:
        """Return a mask of the windows of ``n`` values that do not cross a text boundary."""
        end_text_indices = self.owner[n - 1 :]
        return self.owner[: len(end_text_indices)] == end_text_indices

    def buckets(self, bits: int) -> np.ndarray:
        return (self.values >> np.uint64(64 - bits)).view(np.int64)

    def distinct(self) -> Hashes:
        """Return each text's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(lengths_to_offsets(self.counts()).tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = (values[1:] != values[:-1]) | (self.owner[1:] != self.owner[:-1])
        return Hashes(values, self.owner, self.n_texts).where(is_first)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return an order-dependent hash of each pair of values."""
    return mix64(hashes * GOLDEN_RATIO_64 + values.astype(np.uint64))


def window_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash every sliding window of ``n`` values."""
    n_windows = max(len(values) - n + 1, 0)
    hashes = values[:n_windows] + np.uint64(n)
    for shift in range(1, n):
        hashes *= GOLDEN_RATIO_64
        hashes += values[shift : shift + n_windows]
    return mix64(hashes)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span, reading them in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(chunk_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) >> 3
    chunk_offsets = lengths_to_offsets(n_extra_chunks)
    span_indices = np.repeat(long_spans, n_extra_chunks)
    byte_offsets = 8 * (
        np.arange(1, chunk_offsets[-1] + 1)
        - np.repeat(chunk_offsets[:-1], n_extra_chunks)
    )
    chunks = (
        chunk_view[starts[span_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        combine_hashes(mix64(chunks), byte_offsets), chunk_offsets[:-1]
    )
    return combine_hashes(hashes, lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values. The last value must be false."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def extract_tokens(block: TextBlock, mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the bytes and text index of each token selected by ``mask``, for callers that cannot rely on hashes."""
    starts, ends = find_true_runs(mask)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(block.data[mask]),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ), find_segment_indices(starts, block.offsets)


def hash_words(block: TextBlock) -> Hashes:
    starts, ends = find_true_runs(word_byte_mask(block.data))
    return Hashes(
        hash_spans(block.data, starts, ends),
        find_segment_indices(starts, block.offsets),
        len(block),
    )


def hash_shingles(block: TextBlock, width: int) -> Hashes:
    """Hash every ``width``-word shingle after ASCII lowercasing. A shorter text yields one shingle if it has a word."""
    word_hashes = hash_words(block.lower())
    counts = word_hashes.counts()
    pad_text_indices = np.repeat(
        np.arange(len(block)), np.where(counts > 0, np.maximum(width - counts, 0), 0)
    )
    if len(pad_text_indices):
        ends = np.cumsum(counts)[pad_text_indices]
        word_hashes = Hashes(
            np.insert(word_hashes.values, ends, 0),
            np.insert(word_hashes.owner, ends, pad_text_indices),
            len(block),
        )
    return word_hashes.ngrams(width)


def word_count(text: Column | str) -> Column:
    """Return the number of words in each text."""

    def count_words(block: TextBlock) -> np.ndarray:
        mask = word_byte_mask(block.data)
        is_word_end = mask[:-1] > mask[1:]
        return np.array(
            [
                np.count_nonzero(is_word_end[start:end])
                for start, end in pairwise(block.offsets.tolist())
            ]
        )

    return make_text_udf(count_words, "bigint")(text)
