"""Filter documents by quality using two heuristic rules and a calibrated classifier.

The rules reject very short or highly repetitive texts. The classifier is a logistic regression on hashed word and
character n-grams. Platt scaling converts its score to a probability, so a fixed threshold keeps its meaning when the
model is retrained.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, struct

from hearthline.execution import materialize
from hearthline.llm.batches import (
    TextBlock,
    iter_text_blocks,
    lengths_to_offsets,
    release_memory,
    make_text_udf,
)
from hearthline.llm.columns import with_struct_fields
from hearthline.llm.fitting import minimize_lbfgs, sigmoid
from hearthline.llm.ngrams import (
    Hashes,
    combine_hashes,
    word_byte_mask,
    window_hashes,
    hash_words,
)
from hearthline.llm.sampling import sample_texts

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAM = 3
BUCKET_BITS = 18
MAX_TRAINING_ROWS = 3000
SYMBOLS = b"#*$%&|<>"

_RIDGE_PENALTY = 0.05
_STEPS = 20
# The odd number nearest to 2 ** 32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B9)
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class Features:
    """Sparse matrix with one unit-norm row per text: the square roots of its relative n-gram frequencies by bucket."""

    buckets: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, word_hashes: Hashes) -> Features:
        ngrams = [word_hashes.ngrams(n) for n in WORD_NGRAMS]
        word_keys = [
            (hashes.owner << BUCKET_BITS | hashes.buckets(BUCKET_BITS)).astype(
                np.uint32
            )
            for hashes in ngrams
        ]
        keys = np.concatenate([*word_keys, _character_ngram_keys(block)])
        keys.sort()
        row_offsets = np.searchsorted(
            keys, np.arange(len(block) + 1, dtype=np.uint32) << BUCKET_BITS
        )
        run_starts = np.flatnonzero(
            np.append(True, keys[1:] != keys[:-1])[: row_offsets[-1]]
        )
        lengths = np.diff(np.searchsorted(run_starts, row_offsets))
        frequencies = np.diff(run_starts, append=row_offsets[-1]).astype(np.float32)
        frequencies /= np.repeat(np.diff(row_offsets).astype(np.float32), lengths)
        return cls(
            (keys.take(run_starts) & (2**BUCKET_BITS - 1)).view(np.int32),
            np.sqrt(frequencies),
            lengths,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(self.lengths))
        is_nonempty = self.lengths > 0
        terms = weights.take(self.buckets) * self.values
        scores[is_nonempty] = np.add.reduceat(
            terms, lengths_to_offsets(self.lengths)[:-1][is_nonempty]
        )
        return scores

    def add_rows(self, total: np.ndarray, factors: np.ndarray) -> None:
        """Add each row, scaled by its factor, to ``total`` in place."""
        np.add.at(total, self.buckets, np.repeat(factors, self.lengths) * self.values)


@dataclass(frozen=True)
class QualityModel:
    """Linear model of the log odds that a text is high quality."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: Features) -> np.ndarray:
        return features.times(self.weights) + self.intercept


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit the classifier on a random sample of at most ``max_rows`` documents labelled 1 (good) or 0 (bad).

    Null labels, conflicting labels and labels with no matching document are ignored. Calibration uses out-of-fold
    scores. If there are no labels, the model always predicts 0.5.
    """
    raw_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("good")
    )
    consistent_labels = (
        raw_labels.groupBy("id").agg(avg("good").alias("good")).where("good IN (0, 1)")
    )
    matched_labels = materialize(
        consistent_labels.join(docs.select(col(id_col).alias("id")), "id", "left_semi")
    )
    sample = sample_texts(
        docs, matched_labels, id_col, text_col, max_rows, seed="quality"
    )
    model = _fit_calibrated_model(
        sample.toArrow().sort_by([("good", "ascending"), ("id", "ascending")])
    )
    release_memory()
    return model


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: Thresholds = Thresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add text metrics, ``quality_probability``, ``base_failed`` (failed a heuristic rule) and ``kept`` columns.

    The metrics count words (``n_words``), code points in words (``word_chars``), characters in ``SYMBOLS``
    (``n_symbols``), non-blank lines that duplicate an earlier line (``n_dup_lines``) and words covered by a repeated
    word trigram (``n_repeat_words``). All are 0 for a null text, which is rejected as too short. Values exactly on a
    threshold pass.
    """

    def score_block(block: TextBlock) -> dict:
        hashes = hash_words(block)
        return _compute_metrics(block, hashes) | {
            "quality_probability": sigmoid(model.log_odds(Features.of(block, hashes)))
        }

    scored = with_struct_fields(
        docs,
        make_text_udf(score_block, f"{_METRICS_SCHEMA}, quality_probability double")(
            text_col
        ),
    )
    is_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    fails_rules = (col("n_words") < thresholds.min_words) | is_repetitive
    passes_filter = ~fails_rules & (
        col("quality_probability") >= thresholds.min_probability
    )
    return scored.withColumns({"base_failed": fails_rules, "kept": passes_filter})


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: Thresholds = Thresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` marks as ``kept``, with their columns unchanged."""
    packed = docs.select(struct("*").alias("record"), col(text_col).alias("text"))
    return score_quality(packed, model, thresholds).where("kept").select("record.*")


def _compute_metrics(block: TextBlock, word_hashes: Hashes) -> dict:
    is_char_start = (block.data & 0xC0) != 0x80
    return {
        "n_words": word_hashes.counts(),
        "word_chars": np.add.reduceat(
            word_byte_mask(block.data) & is_char_start,
            block.offsets[:-1],
            dtype=np.int64,
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in block.texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in block.texts],
        "n_repeat_words": _count_words_in_repeats(word_hashes, width=3),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words_in_repeats(word_hashes: Hashes, width: int) -> np.ndarray:
    starts = np.flatnonzero(word_hashes.whole_windows(width))
    window_keys = combine_hashes(
        window_hashes(word_hashes.values, width)[starts], word_hashes.owner[starts]
    )
    order = np.argsort(window_keys)
    same_as_next = np.flatnonzero(np.diff(window_keys[order]) == 0)
    duplicate_starts = starts[order[np.concatenate([same_as_next, same_as_next + 1])]]
    is_covered = np.zeros(len(word_hashes.values), bool)
    is_covered[duplicate_starts[:, None] + np.arange(width)] = True
    return word_hashes.where(is_covered).counts()


def _character_ngram_keys(block: TextBlock) -> np.ndarray:
    """Pack each character n-gram's text index and bucket into one key. N-grams crossing a text boundary sort last."""
    code_points, offsets = block.code_points()
    hashes = np.zeros(len(code_points), np.uint32)
    for shift in range(CHARACTER_NGRAM):
        shifted = code_points[shift:]
        hashes[: len(shifted)] += shifted
        hashes *= _MULTIPLIER
    keys = np.repeat(
        np.arange(len(block), dtype=np.uint32) << BUCKET_BITS, np.diff(offsets)
    )
    keys |= hashes >> (32 - BUCKET_BITS)
    keys[np.maximum(offsets[1:, None] - np.arange(1, CHARACTER_NGRAM + 1), 0)] = (
        2**32 - 1
    )
    return keys


def _fit_calibrated_model(rows: pa.Table) -> QualityModel:
    """Fit a model on each of two folds, average them, and calibrate on the out-of-fold scores."""
    folds = [np.arange(start, len(rows), 2) for start in (0, 1)]
    features = [
        [
            Features.of(block, hash_words(block))
            for block in iter_text_blocks(rows["text"].take(fold))
        ]
        for fold in folds
    ]
    labels = [rows["good"].to_numpy()[fold] for fold in folds]
    models = list(map(_logistic_regression, features, labels))
    oof_scores = [
        model.log_odds(part)
        for model, parts in zip(reversed(models), features, strict=True)
        for part in parts
    ]
    slope, bias = _platt_scaling(
        np.concatenate([[], *oof_scores]), np.concatenate(labels)
    ).tolist()
    model_a, model_b = models
    intercept = slope * (model_a.intercept + model_b.intercept) / 2 + bias
    return QualityModel(slope * (model_a.weights + model_b.weights) / 2, intercept)


def _logistic_regression(parts: list[Features], good: np.ndarray) -> QualityModel:
    """Fit an uncalibrated, L2-regularised logistic regression, block by block to keep intermediate arrays small."""
    offsets = lengths_to_offsets([len(part.lengths) for part in parts])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss = _RIDGE_PENALTY / 2 * (params @ params)
        gradient = _RIDGE_PENALTY * params
        for part, start, end in zip(parts, offsets[:-1], offsets[1:], strict=True):
            scores = part.times(params) + params[-1]
            errors = sigmoid(scores) - good[start:end]
            loss += np.sum(np.logaddexp(0.0, scores) - good[start:end] * scores)
            part.add_rows(gradient, errors)
            gradient[-1] += errors.sum()
        return loss, gradient

    fitted_params = minimize_lbfgs(objective, np.zeros(2**BUCKET_BITS + 1), _STEPS)
    return QualityModel(fitted_params[:-1].astype(np.float32), float(fitted_params[-1]))


def _platt_scaling(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Fit the slope and bias that map scores to log odds. Label smoothing keeps them finite for separable classes."""
    n_positive = good.sum()
    n_negative = len(good) - good.sum()
    targets = np.where(
        good == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    input_scores = scores if n_positive and n_negative else np.zeros(len(scores))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = params[0] * input_scores + params[1]
        errors = sigmoid(log_odds) - targets
        return np.sum(np.logaddexp(0.0, log_odds) - targets * log_odds), np.array(
            [errors @ input_scores, errors.sum()]
        )

    return minimize_lbfgs(objective, np.zeros(2), 100)
