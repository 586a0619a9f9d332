"""Int8 quantisation of unit vectors, with a bound on the quantisation error.

A unit vector equals ``scale * code + residual``, and ``error`` is the L2 norm of the residual. By the Cauchy-Schwarz
inequality, the cosine similarity of two vectors is at most the scaled dot product of their codes plus
``(1 + error) * (1 + other_error) - 1``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_CODE = 127
# Allows for floating-point rounding in the steps before and after the exact integer products.
_TOLERANCE = 1e-6
_STRIP_ROWS, _STRIP_COLUMNS = 256, 2048


@dataclass(frozen=True)
class QuantisedVectors:
    """A batch of quantised vectors, each with a row of ``codes``, a ``scale`` and an ``error``."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """L2-normalise and quantise ``vectors``, which must be finite and non-zero."""
        normalised = rescale_vectors(vectors)
        normalised /= np.linalg.norm(normalised, axis=1, keepdims=True)
        scale = np.abs(normalised).max(axis=1, keepdims=True) / MAX_CODE
        codes = np.rint(normalised / scale)
        return cls(
            codes.astype(np.int8),
            scale[:, 0],
            np.linalg.norm(normalised - scale * codes, axis=1),
        )

    def __len__(self) -> int:
        return len(self.codes)

    def __getitem__(self, rows: slice | np.ndarray) -> QuantisedVectors:
        return QuantisedVectors(self.codes[rows], self.scale[rows], self.error[rows])


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two so that squaring its components cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def iter_candidate_pairs(
    vectors: QuantisedVectors, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) index pairs, with left < right, whose cosine similarity may reach ``threshold``.

    ``left`` and ``right`` must be row indices in ascending order. There are no false negatives.
    """
    # Matrix multiplication is much faster with floats than integers, and is exact while the sums fit in the mantissa.
    exact_dtype = (
        np.float32 if vectors.codes.shape[1] * MAX_CODE**2 <= 2**24 else np.float64
    )
    for columns in _iter_row_batches(right, _STRIP_COLUMNS):
        right_batch = vectors[columns]
        codes = right_batch.codes.astype(exact_dtype).T
        scale = right_batch.scale.astype(exact_dtype)
        for rows in _iter_row_batches(left[left < columns[-1]], _STRIP_ROWS):
            left_batch = vectors[rows]
            products = left_batch.codes.astype(exact_dtype) @ codes
            products *= scale
            min_products = (
                threshold - _error_bound(left_batch.error, right_batch.error.max())
            ) / left_batch.scale
            i, j = np.divmod(
                np.flatnonzero(products >= min_products.astype(exact_dtype)[:, None]),
                len(columns),
            )
            upper_bound = products[i, j] * left_batch.scale[i] + _error_bound(
                left_batch.error[i], right_batch.error[j]
            )
            is_candidate = (upper_bound >= threshold) & (rows[i] < columns[j])
            if is_candidate.any():
                yield rows[i[is_candidate]], columns[j[is_candidate]]


def _error_bound(error: np.ndarray, other_error: np.ndarray) -> np.ndarray:
    return (1 + error) * (1 + other_error) - 1 + _TOLERANCE


def _iter_row_batches(rows: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )
