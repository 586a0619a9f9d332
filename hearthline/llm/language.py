"""Identify languages with a small convolutional network over UTF-8 bytes.

Each text is split into fixed-length windows. Every window passes through a byte embedding, convolution filters of
several widths, max pooling and a softmax classifier. A text's probabilities are the mean over all its windows,
weighted by the number of non-padding bytes in each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthline.llm.batches import TextBlock, lengths_to_offsets, make_text_udf
from hearthline.llm.columns import with_struct_fields
from hearthline.llm.fitting import minimize_adam, softmax
from hearthline.llm.sampling import sample_excerpts

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
MAX_TRAINING_WINDOWS = 24_000

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_EMBEDDING_SIZE = 8
_WINDOWS_PER_BATCH = 16
_WINDOWS_PER_STEP = 64
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN classifier. Filters of all widths share one matrix, with narrower filters zero-padded."""

    languages: Sequence[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both indexed by position and window."""
        byte_patches = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(byte_patches, axis=0).reshape(
            WINDOW_BYTES, len(windows), -1
        )
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(WINDOW_BYTES, len(windows), -1)

    def respond(self, windows: np.ndarray) -> np.ndarray:
        """Compute the feature maps of :meth:`convolve` several times faster, using byte-pair lookup tables."""
        byte_pairs = windows.T[:-1].astype(np.intp, order="C") << 8 | windows.T[1:]
        first_table, *other_tables = self._pair_tables
        feature_maps = first_table.take(byte_pairs[:WINDOW_BYTES], axis=0)
        for i, table in enumerate(other_tables, start=1):
            feature_maps += table.take(byte_pairs[2 * i :][:WINDOW_BYTES], axis=0)
        return feature_maps

    @cached_property
    def _pair_tables(self) -> np.ndarray:
        by_byte = self.embedding @ self.filters.reshape(
            _MAX_FILTER_WIDTH, _EMBEDDING_SIZE, -1
        )
        return (by_byte[0::2, :, None] + by_byte[1::2, None, :]).reshape(
            _MAX_FILTER_WIDTH // 2, 256 * 256, -1
        )

    def pool(self, feature_maps: np.ndarray) -> np.ndarray:
        return np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        return softmax(pooled @ self.output + self.output_bias)

    def predict(self, block: TextBlock) -> dict:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(block),
                "score": np.zeros(len(block)),
            }
        windows, counts = _split_into_windows(block)
        batches = (
            windows[start : start + _WINDOWS_PER_BATCH]
            for start in range(0, len(windows), _WINDOWS_PER_BATCH)
        )
        pooled = np.concatenate([self.pool(self.respond(batch)) for batch in batches])
        byte_counts = np.count_nonzero(
            windows[:, :WINDOW_BYTES] != ord(_PADDING), axis=1
        )
        totals = np.add.reduceat(
            self.classify(pooled) * byte_counts[:, None],
            lengths_to_offsets(counts)[:-1],
        )
        has_letter = _has_letter(block)
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(self.languages, object)[totals.argmax(axis=1)],
                UNDETERMINED,
            ),
            "score": np.where(
                has_letter, np.round(totals.max(axis=1) / totals.sum(axis=1), 4), 0.0
            ),
        }


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_windows: int = MAX_TRAINING_WINDOWS,
    filters_per_width: int = 16,
    steps: int = 400,
) -> LanguageModel:
    """Train on at most ``max_windows`` windows, sampled from any position in the texts and balanced by language.

    Rows with a null label or no letters are ignored, and texts are deduplicated. Use more filters and steps for more
    than a dozen languages.
    """
    labelled_df = docs.select(
        col(label).cast("string").alias("label"), col(text).alias("text")
    )
    valid_df = labelled_df.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = sample_excerpts(
        valid_df, WINDOW_BYTES + _MAX_FILTER_WIDTH, max_windows, seed="language"
    )
    languages, class_ids = np.unique(
        np.array([language for language, _ in sample], object), return_inverse=True
    )
    windows, counts = _split_into_windows(
        TextBlock.of([*(excerpt for _, excerpt in sample), ""])
    )
    return _train(
        windows[lengths_to_offsets(counts)[: len(sample)]],
        class_ids,
        languages.tolist(),
        filters_per_width,
        steps,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, breaking ties by language sort order.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model had no training data.
    """
    return with_struct_fields(
        docs, make_text_udf(model.predict, "lang_pred string, score double")(text)
    )


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, class_ids: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient of the mean cross-entropy loss with respect to each parameter array."""
    patches, feature_maps = model.convolve(windows)
    pooled = model.pool(feature_maps)
    rows = np.arange(len(windows))
    d_logits = model.classify(pooled)
    d_logits[rows, class_ids] -= 1
    d_logits /= len(windows)
    d_pooled = (d_logits @ model.output.T) * (pooled > 0)
    max_positions = feature_maps.argmax(axis=0)
    d_filters = np.einsum("wfp,wf->pf", patches[max_positions, rows[:, None]], d_pooled)
    bytes_at_max = windows[
        rows[:, None, None], max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
    ].ravel()
    d_bytes = (d_pooled[:, :, None] * model.filters.T).reshape(-1, _EMBEDDING_SIZE)
    d_embedding = np.stack(
        [np.bincount(bytes_at_max, column, 256) for column in d_bytes.T], axis=1
    )
    return [
        d_embedding,
        d_filters,
        d_pooled.sum(axis=0),
        pooled.T @ d_logits,
        d_logits.sum(axis=0),
    ]


def _train(
    windows: np.ndarray,
    class_ids: np.ndarray,
    languages: list[str],
    filters_per_width: int,
    steps: int,
) -> LanguageModel:
    rng = np.random.default_rng(0)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    filter_mask = (
        np.repeat(np.arange(_MAX_FILTER_WIDTH), _EMBEDDING_SIZE)[:, None] < widths
    )
    initial_values = [
        rng.normal(0, 0.3, (256, _EMBEDDING_SIZE)),
        rng.normal(0, 0.3, filter_mask.shape) * filter_mask,
        np.zeros(len(widths)),
        rng.normal(0, 0.1, (len(widths), len(languages))),
        np.zeros(len(languages)),
    ]
    parameters = [values.astype(np.float32) for values in initial_values]
    model = LanguageModel(languages, *parameters)
    if languages:
        sampling_probs = 1 / (len(languages) * np.bincount(class_ids)[class_ids])
        batches = iter(
            rng.choice(len(windows), (steps, _WINDOWS_PER_STEP), p=sampling_probs)
        )

        def compute_batch_gradients() -> list[np.ndarray]:
            batch = next(batches)
            d_embedding, d_filters, *other_grads = compute_gradients(
                model, _randomly_truncate(windows[batch], rng), class_ids[batch]
            )
            return [d_embedding, d_filters * filter_mask, *other_grads]

        minimize_adam(parameters, compute_batch_gradients, steps, rate=0.03)
    return model


def _randomly_truncate(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Replace a random suffix of about half the windows with padding, so the network also learns short texts."""
    lengths = rng.integers(WINDOW_BYTES // 8, 2 * WINDOW_BYTES, (len(windows), 1))
    return np.where(
        np.arange(windows.shape[1]) < lengths, windows, np.uint8(ord(_PADDING))
    )


def _split_into_windows(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts' windows and the count per text. Windows overlap so no byte n-gram is missed."""
    lowered = (
        pc.utf8_lower(pa.array(block.strings, pa.large_string()))
        .cast(pa.large_binary())
        .to_pylist()
    )
    counts = np.array(
        [(len(text) + _MAX_FILTER_WIDTH) // WINDOW_BYTES + 1 for text in lowered]
    )
    padded = [
        (b" %b " % text).ljust(n * WINDOW_BYTES, _PADDING)
        for text, n in zip(lowered, counts, strict=True)
    ]
    data = np.frombuffer(
        b"".join([*padded, _PADDING * (_MAX_FILTER_WIDTH - 1)]), np.uint8
    )
    windows = sliding_window_view(data, WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)[
        ::WINDOW_BYTES
    ].copy()
    windows[np.cumsum(counts) - 1, WINDOW_BYTES:] = ord(_PADDING)
    return windows, counts


def _has_letter(block: TextBlock) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in block.strings])
