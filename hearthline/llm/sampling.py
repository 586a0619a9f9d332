"""Deterministic random values and size-bounded samples for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode_outer,
    length,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    xxhash64,
)

from hearthline.execution import collect_summary
from hearthline.functions.expressions import let

MAX_LABELS = 1000
_FRACTION_BITS = 52


def uniform(*keys: Column | str, seed: int | str) -> Column:
    """Hash the keys and seed to a deterministic uniform value in the open interval (0, 1)."""
    hashed = xxhash64(lit(str(seed)), *keys)
    return (shiftrightunsigned(hashed, 64 - _FRACTION_BITS) + 0.5) / float(
        2**_FRACTION_BITS
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, seed: int | str
) -> DataFrame:
    """Randomly sample at most ``max_rows`` rows, independent of partitioning. ``key`` must be unique.

    Prefiltering to about ``2 * max_rows`` rows keeps the final task's input size independent of the table size.
    """
    random_value = uniform(key, seed=seed)
    return (
        df.where(random_value * df.count() < 2 * max_rows)
        .orderBy(random_value)
        .limit(max_rows)
    )


def sample_texts(
    docs: DataFrame,
    candidates: DataFrame,
    id_col: str,
    text_col: str,
    max_rows: int,
    seed: str,
) -> DataFrame:
    """Take a :func:`bounded_sample` of ``candidates`` and join each row to its document's ``text`` on ``id``.

    If several documents share an ID, the lexicographically smallest text is used.
    """
    sample = bounded_sample(candidates, "id", max_rows, seed)
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    return (
        texts.join(broadcast(sample), "id")
        .groupBy(*candidates.columns)
        .agg(F.min("text").alias("text"))
    )


def sample_excerpts(
    texts: DataFrame, n_chars: int, max_excerpts: int, seed: str
) -> list[tuple[str, str]]:
    """Sample at most ``max_excerpts`` (label, excerpt) pairs from a table with ``text`` and a non-null ``label``.

    Each distinct text is split into consecutive excerpts of ``n_chars`` characters. Sampling is stratified: uniform
    within each label and roughly balanced across labels. Duplicate texts do not affect the result.
    """
    stat_cols = {"key": xxhash64("text"), "n_excerpts": ceil(length("text") / n_chars)}
    with_stats = texts.where("text != ''").withColumns(stat_cols)
    totals = (
        with_stats.select("label", *stat_cols)
        .distinct()
        .groupBy("label")
        .agg(F.sum("n_excerpts"))
    )
    label_counts = collect_summary(totals, MAX_LABELS, "labels of texts")
    if not label_counts:
        return []
    labels, counts = map(list, zip(*label_counts, strict=True))
    rates = map_from_arrays(
        lit(labels), lit([max_excerpts / len(labels) / count for count in counts])
    )

    def sample_indices(params: Column) -> Column:
        indices = sequence(lit(0), col("n_excerpts") - 1)
        return F.filter(
            indices,
            lambda index: uniform(params["key"], index, seed=seed) < params["rate"],
        )

    sampled_indices = let(
        struct("key", rates[col("label")].alias("rate")), sample_indices
    )
    excerpts = transform(
        sampled_indices,
        lambda index: substring("text", (1 + index * n_chars).cast("int"), n_chars),
    )
    sample = (
        with_stats.select("label", explode_outer(excerpts).alias("excerpt"))
        .dropna()
        .distinct()
    )
    rows = (
        sample.orderBy(uniform("label", "excerpt", seed=seed))
        .limit(max_excerpts)
        .toArrow()
    )
    return list(
        zip(rows["label"].to_pylist(), rows["excerpt"].to_pylist(), strict=True)
    )
