"""Select documents similar to a target corpus using importance resampling (DSIR; Xie et al., 2023).

Target and raw text are each modelled as a bag of hashed word unigrams and bigrams. A document's importance weight
is the ratio of its likelihoods under the two models. Adding Gumbel noise to the log weights and keeping the top
``k`` samples ``k`` documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, monotonically_increasing_id

from hearthline.execution import materialize, run_concurrently
from hearthline.llm.batches import TextBlock, summarize_texts, make_text_udf
from hearthline.llm.ngrams import Hashes, hash_words
from hearthline.llm.sampling import bounded_sample, uniform
from hearthline.operators.ordering import with_sequential_id

BUCKET_BITS = 14
MAX_TARGET_DOCUMENTS = 200_000
# Pseudocount per bucket for smoothing the target model towards the raw model.
PRIOR_PER_BUCKET = 1.0


@dataclass(frozen=True)
class ImportanceModel:
    """Holds the log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    def log_weights(self, block: TextBlock) -> np.ndarray:
        """Return the log importance weight of each text, or ``-inf`` for texts without words."""
        bits = len(self.log_ratios).bit_length() - 1
        unigrams, bigrams = _extract_features(block)
        total = sum(
            np.bincount(f.owner, self.log_ratios[f.buckets(bits)], len(block))
            for f in (unigrams, bigrams)
        )
        return np.where(unigrams.counts() > 0, total, -np.inf)


def sample_target_documents(
    docs: DataFrame,
    target_ids: DataFrame,
    id_col: str = "doc_id",
    max_documents: int = MAX_TARGET_DOCUMENTS,
) -> DataFrame:
    """Filter ``docs`` to a random sample of at most ``max_documents`` of the ``target_ids``. No text is shuffled."""
    sampled_ids = bounded_sample(
        materialize(target_ids.select(id_col).distinct()),
        id_col,
        max_documents,
        seed="target",
    )
    return docs.join(broadcast(sampled_ids), id_col, "left_semi")


def fit_importance(
    target: DataFrame, raw: DataFrame, text_col: str = "text", bits: int = BUCKET_BITS
) -> ImportanceModel:
    """Fit an importance model by counting the n-grams of both corpora in ``2 ** bits`` hash buckets.

    If there is no target text, all ratios are 1 and resampling is uniform.
    """
    count_dfs = [_bucket_counts(docs, text_col, bits) for docs in (target, raw)]
    tables = run_concurrently(
        raw.sparkSession, *(counts.toArrow for counts in count_dfs)
    )
    target_counts, raw_counts = (
        np.bincount(table["bucket"].to_numpy(), table["n"].to_numpy(), 1 << bits)
        for table in tables
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed = target_counts + PRIOR_PER_BUCKET * len(raw_probs) * raw_probs
    return ImportanceModel(np.log(smoothed / smoothed.sum() / raw_probs))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Return each document's id, ``log_weight``, Gumbel-perturbed ``sample_key``, 1-based ``rank`` and ``kept`` flag.

    Exactly ``k`` rows are kept, or all if there are fewer. Texts without words rank last, ties go to the lower id, and
    duplicate rows get consecutive ranks. Ranking is distributed, so ``k`` may be as large as the corpus.
    """
    gumbel = -log(-log(uniform("id", seed=f"gumbel-{seed}")))
    log_weight = make_text_udf(model.log_weights, "double")(text_col)
    weighted = docs.select(col(id_col).alias("id"), log_weight.alias("log_weight"))
    keyed = weighted.withColumns(
        {"order": -(col("log_weight") + gumbel), "row": monotonically_increasing_id()}
    )
    ranked = with_sequential_id(materialize(keyed), ["order", "id", "row"], "rank")
    output_cols = [
        (-col("order")).alias("sample_key"),
        "rank",
        (col("rank") <= k).alias("kept"),
    ]
    return ranked.select(col("id").alias(id_col), "log_weight", *output_cols)


def _extract_features(block: TextBlock) -> tuple[Hashes, Hashes]:
    unigrams = hash_words(block)
    return unigrams, unigrams.ngrams(2)


def _bucket_counts(docs: DataFrame, text_col: str, bits: int) -> DataFrame:
    def count_ngrams(partition: Iterator[TextBlock]) -> Iterator[dict]:
        counts = np.zeros(1 << bits, np.int64)
        for block in partition:
            counts += np.bincount(
                np.concatenate([f.buckets(bits) for f in _extract_features(block)]),
                minlength=len(counts),
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield {"bucket": nonzero_buckets, "n": counts[nonzero_buckets]}

    return (
        summarize_texts(docs, text_col, count_ngrams, "bucket bigint, n bigint")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
    )
