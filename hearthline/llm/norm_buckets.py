"""Exact top-k inner product search over sparse, non-negative integer vectors, based on LEMP (Teflioudi et al., 2015).

Documents are sorted by descending L2 norm and split into buckets. Each query has a *threshold*, the minimum score a
document needs to enter its current top k. By the Cauchy-Schwarz inequality, a query can stop at the first bucket whose
maximum norm times the query norm is below the threshold. Within a bucket, partial scores are computed over the query's
highest-weight (*focus*) coordinates and the rest are upper-bounded. Remaining candidates get exact integer scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hearthline.llm.batches import lengths_to_offsets, expand_ranges

BUCKET_ROWS = 512
# Queries are scored against a bucket in batches of about this many coordinates to limit memory usage.
SLAB_COORDINATES = 8192
# Focus coordinates are added until the remaining ones can contribute at most this fraction of the threshold.
_BOUNDED_SHARE = 0.4
# Bounds are computed in floating point, so widen them by a margin well above the rounding error.
_BOUND_SAFETY_FACTOR = 1 + 1e-7


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format: row ``r`` spans ``offsets[r]:offsets[r + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.sizes)

    @cached_property
    def norms(self) -> np.ndarray:
        return np.sqrt(self.row_sums(self.values.astype(float) ** 2))

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights, len(self))

    def take(self, rows: np.ndarray) -> SparseRows:
        entry_idx = expand_ranges(self.offsets[rows], self.sizes[rows])
        return SparseRows(
            lengths_to_offsets(self.sizes[rows]),
            self.columns[entry_idx],
            self.values[entry_idx],
        )

    def where(self, mask: np.ndarray) -> SparseRows:
        return SparseRows(
            lengths_to_offsets(mask)[self.offsets],
            self.columns[mask],
            self.values[mask],
        )


class TopKAccumulator:
    """Track the top ``k`` documents per query across all documents seen so far. Only positive scores are kept.

    Each query must have at least one coordinate, sorted by descending weight. The rows of ``entries`` are query index,
    score and the document tie-breakers (lower ranks first). ``work`` counts the pairs that reach each stage.
    """

    def __init__(
        self,
        queries: SparseRows,
        k: int,
        n_tie_breakers: int,
        bucket_rows: int = BUCKET_ROWS,
    ) -> None:
        self._queries = queries
        self._k = k
        self._bucket_rows = bucket_rows
        self._n_columns = queries.columns.max(initial=0) + 1
        self._bars = np.ones(len(queries), np.int64)
        self.entries = np.empty((2 + n_tie_breakers, 0), np.int64)
        self.work: Counter[str] = Counter()

    def offer(self, documents: SparseRows, tie_breakers: np.ndarray) -> None:
        """Update the top k with a batch of documents. ``tie_breakers`` has one column per document."""
        self.work["offered"] += len(self._queries) * len(documents)
        norm_order = np.argsort(-documents.norms)
        for start in range(0, len(documents), self._bucket_rows):
            bucket_docs = norm_order[start : start + self._bucket_rows]
            active_idx = np.flatnonzero(
                self._queries.norms
                * documents.norms[bucket_docs[0]]
                * _BOUND_SAFETY_FACTOR
                >= self._bars
            )
            if not len(active_idx):
                return
            self.work["bounded"] += len(active_idx) * len(bucket_docs)
            bucket = _Bucket(documents.take(bucket_docs), self._n_columns)
            candidates = [self.entries]
            for batch in self._slabs(active_idx):
                queries = bucket.shared_part(self._queries.take(batch))
                query_idx, doc_idx = bucket.survivors(
                    queries, self._bars[batch], self._k
                )
                scores = bucket.exact_scores(queries.take(query_idx), doc_idx)
                self.work["scored"] += len(scores)
                entries = np.vstack(
                    [batch[query_idx], scores, tie_breakers[:, bucket_docs[doc_idx]]]
                )
                candidates.append(entries[:, scores >= self._bars[batch[query_idx]]])
            self._keep_best(np.hstack(candidates))

    def _slabs(self, query_idx: np.ndarray) -> Iterator[np.ndarray]:
        batch_ids = (
            lengths_to_offsets(self._queries.sizes[query_idx])[:-1] // SLAB_COORDINATES
        )
        return iter(np.split(query_idx, np.flatnonzero(np.diff(batch_ids)) + 1))

    def _keep_best(self, entries: np.ndarray) -> None:
        query_idx, scores, *tie_breakers = entries
        entries = entries[:, np.lexsort([*reversed(tie_breakers), -scores, query_idx])]
        ranks = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        kth_entries = entries[:, ranks == self._k - 1]
        self._bars[kth_entries[0]] = kth_entries[1]
        self.entries = entries[:, ranks < self._k]


class _Bucket:
    """Inverted index over documents with similar norms, keyed by coordinate."""

    def __init__(self, documents: SparseRows, n_columns: int) -> None:
        self._norms = documents.norms
        self._size = len(documents)
        keys = documents.columns * self._size + documents.rows
        order = np.argsort(keys)
        self._keys = keys[order]
        self._documents = documents.rows[order]
        self._values = documents.values[order]
        self._n_holders = np.bincount(documents.columns, minlength=n_columns)
        self._firsts = lengths_to_offsets(self._n_holders)
        self._highest = np.zeros(len(self._n_holders), np.int64)
        np.maximum.at(self._highest, documents.columns, documents.values)

    def shared_part(self, queries: SparseRows) -> SparseRows:
        return queries.where(self._n_holders[queries.columns] > 0)

    def survivors(
        self, queries: SparseRows, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, document) index pairs that could reach both the threshold and the bucket's top ``k``.

        The contribution of non-focus coordinates has two upper bounds: one from the bucket's maximum value in each
        coordinate, and one from the product of the two vectors' residual norms.
        """
        upper_bounds = queries.values * self._highest[queries.columns]
        cum_bounds = lengths_to_offsets(upper_bounds)
        in_focus = (
            cum_bounds[queries.offsets[1:]][queries.rows] - cum_bounds[:-1]
            > _BOUNDED_SHARE * thresholds[queries.rows]
        )
        partial_scores, squared_norms = self._multiply_out(queries.where(in_focus))
        if self._size >= k:
            thresholds = np.maximum(
                thresholds,
                np.partition(partial_scores, -k)[:, -k] / _BOUND_SAFETY_FACTOR,
            )
        coordinate_bounds = queries.row_sums(np.where(in_focus, 0, upper_bounds))
        query_idx, doc_idx = np.nonzero(
            partial_scores
            >= (thresholds / _BOUND_SAFETY_FACTOR - coordinate_bounds)[:, None]
        )
        residual_norms = np.sqrt(
            np.maximum(
                self._norms[doc_idx] ** 2 * _BOUND_SAFETY_FACTOR
                - squared_norms[query_idx, doc_idx],
                0,
            )
        )
        norm_bounds = queries.where(~in_focus).norms[query_idx] * residual_norms
        is_candidate = (
            partial_scores[query_idx, doc_idx] + norm_bounds
            >= thresholds[query_idx] / _BOUND_SAFETY_FACTOR
        )
        return query_idx[is_candidate], doc_idx[is_candidate]

    def _multiply_out(self, focus: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Compute each (query, document) pair's inner product and squared document norm over the focus coordinates."""
        doc_freqs = self._n_holders[focus.columns]
        posting_idx = expand_ranges(self._firsts[focus.columns], doc_freqs)
        pair_idx = (
            np.repeat(focus.rows * self._size, doc_freqs) + self._documents[posting_idx]
        )
        values = self._values[posting_idx].astype(float)
        partial_scores, squared_norms = (
            np.bincount(pair_idx, values * factor, len(focus) * self._size).reshape(
                len(focus), self._size
            )
            for factor in (np.repeat(focus.values, doc_freqs), values)
        )
        return partial_scores, squared_norms

    def exact_scores(self, queries: SparseRows, doc_idx: np.ndarray) -> np.ndarray:
        """Compute the exact integer inner product of each query ``i`` with document ``doc_idx[i]``."""
        lookup_keys = queries.columns * self._size + doc_idx[queries.rows]
        idx = np.minimum(np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1)
        scores = np.zeros(len(queries), np.int64)
        np.add.at(
            scores,
            queries.rows,
            np.where(
                self._keys[idx] == lookup_keys, queries.values * self._values[idx], 0
            ),
        )
        return scores
