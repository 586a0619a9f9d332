"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document is included once and the remaining 0.4 is sampled. A
document's inclusion probability ``p`` is proportional to its priority and capped at 1, which guarantees an extra
copy. The other documents are ranked by the odds of a uniform draw divided by the odds of ``p``, and selected in
ascending rank order until the sample reaches its fixed size.

The sampling plan is therefore only a few numbers per source. Document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    inline,
    least,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    when,
)

from hearthline.execution import collect_summary, materialize
from hearthline.llm.columns import unique_column_name, with_struct_fields
from hearthline.llm.ngrams import word_count
from hearthline.llm.sampling import uniform
from hearthline.operators.quantiles import weight_distribution
from hearthline.skew import BROADCAST_MAX_ROWS

MAX_SOURCES = BROADCAST_MAX_ROWS
# Priorities are quantized to this many steps per power of two, to bound their cardinality per source.
_PRIORITY_STEPS = 8

Source = str | None


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling a corpus. Sizes are in words.

    A total of ``budget`` times the corpus size is allocated to sources by ``weights``. Sources without a weight are
    excluded, and null is treated as a regular source. No document is included more than ``max_copies`` times.

    ``priority`` names a column of positive numbers, such as a quality score; other values are treated as 1. It defaults
    to the square root of the document size. The sample size is fixed either in ``words``, which meets the target to
    within half a document, or in ``documents``, which meets it in expectation.
    """

    weights: Mapping[Source, float]
    budget: float = 1.0
    max_copies: int = 1
    priority: str | None = None
    fixed: Literal["words", "documents"] = "words"
    id_col: str = "doc_id"
    source: str = "source"
    seed: int = 0


def compute_source_targets(
    sizes: Mapping[Source, int], mixture: Mixture
) -> dict[Source, float]:
    """Return the target word count per source. Any excess over a source's cap is redistributed by weight."""
    weights = {
        source: Fraction(mixture.weights[source])
        for source in sizes
        if mixture.weights.get(source, 0) > 0
    }
    remaining_words = Fraction(mixture.budget) * sum(sizes.values())
    remaining_weight = sum(weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(weights, key=lambda name: sizes[name] / weights[name]):
        target = min(
            remaining_words * weights[source] / remaining_weight,
            mixture.max_copies * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - weights[source]
    return targets


def with_copy_counts(
    docs: DataFrame, mixture: Mixture, text: str = "text"
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of output ``copies``.

    Rows with the same source, id and priority share a random draw, so they get the same copy count. Documents without
    words get only the full copies of their source. Raises an error if there are more than ``MAX_SOURCES`` sources.
    """
    size_col, unit_col, plan_col = (
        unique_column_name(docs, name) for name in ("n_words", "unit", "plan")
    )
    units = docs.withColumn(size_col, word_count(text)).withColumn(
        unit_col, _sampling_unit(col(size_col), mixture)
    )
    plans = _build_sampling_plan(
        materialize(units.select(f"{unit_col}.*")), mixture
    ).select(struct("*").alias(plan_col))
    unit, plan = col(unit_col), col(plan_col)
    rank = _pareto_rank(
        unit["draw"], _inclusion_probability(unit["priority"], plan["level"])
    )
    is_sampled = coalesce((unit["size"] > 0) & (rank <= plan["last_rank"]), lit(False))
    output_fields = struct(
        unit["size"].alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (plan["whole_copies"] + is_sampled.cast("int")).alias("copies"),
    )
    joined_df = units.join(broadcast(plans), unit["source"] == plan["source"], "left")
    return with_struct_fields(joined_df, output_fields).drop(
        size_col, unit_col, plan_col
    )


def mix_corpus(docs: DataFrame, mixture: Mixture, text: str = "text") -> DataFrame:
    """Return the mixed corpus, repeating each row of ``docs`` by its count from :func:`with_copy_counts`."""
    record_col = unique_column_name(docs, "record")
    input_cols = {text, mixture.id_col, mixture.source, mixture.priority or text}
    copy_counts = with_copy_counts(
        docs.select(struct("*").alias(record_col), *sorted(input_cols)), mixture, text
    )
    return copy_counts.select(inline(array_repeat(record_col, col("copies"))))


def _sampling_unit(size: Column, mixture: Mixture) -> Column:
    """Build a struct of a row's sampling inputs. The source is wrapped in an array to make the join key null-safe."""
    raw_priority = (
        col(mixture.priority).cast("double") if mixture.priority else sqrt(size)
    )
    priority = when(
        (raw_priority > 0) & (raw_priority < float("inf")), raw_priority
    ).otherwise(1.0)
    return struct(
        array(col(mixture.source).cast("string")).alias("source"),
        size.alias("size"),
        F.pow(2.0, F.round(_PRIORITY_STEPS * log2(priority)) / _PRIORITY_STEPS).alias(
            "priority"
        ),
        uniform(mixture.id_col, seed=f"mix-{mixture.seed}").alias("draw"),
    )


def _build_sampling_plan(units: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target, ``whole_copies``, scale factor (``level``) and rank cutoff (``last_rank``)."""
    priority_groups = materialize(
        units.groupBy("source", "priority").agg(F.sum("size").alias("words"))
    )
    quotas = _compute_quotas(priority_groups, mixture)
    scale_factors = materialize(
        _compute_scale_factors(
            priority_groups.where("words > 0").join(
                broadcast(quotas.where("rest > 0")), "source"
            )
        )
    )
    probability = _inclusion_probability(col("priority"), col("level"))
    candidates = units.where("size > 0").join(broadcast(scale_factors), "source")
    unit_size = col("size") if mixture.fixed == "words" else lit(1)
    sample_sizes = candidates.groupBy("source").agg(
        F.round(F.sum(probability * unit_size), 3).alias("sample_size")
    )
    ranks = weight_distribution(
        candidates, ["source"], _pareto_rank(col("draw"), probability), unit_size
    )
    selected_ranks = ranks.join(broadcast(sample_sizes), "source").where(
        "below + weight / 2 < sample_size"
    )
    cutoffs = selected_ranks.groupBy("source").agg(F.max("value").alias("last_rank"))
    return materialize(
        quotas.join(
            broadcast(cutoffs.join(broadcast(scale_factors), "source")),
            "source",
            "left",
        )
    )


def _compute_quotas(priority_groups: DataFrame, mixture: Mixture) -> DataFrame:
    """Split each source's target into ``whole_copies`` of the source and a remainder in words (``rest``)."""
    totals = collect_summary(
        priority_groups.groupBy("source").agg(F.sum("words")), MAX_SOURCES, "sources"
    )
    sizes = {source: size for (source,), size in totals}
    targets = compute_source_targets(sizes, mixture)
    columns = {
        "source": pa.array([[source] for source in sizes], pa.list_(pa.string())),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "target": pa.array(targets.values(), pa.float64()),
    }
    whole_copies = expr(
        "CAST(coalesce(floor(try_divide(target, source_size)), 0) AS INT)"
    )
    quotas = priority_groups.sparkSession.createDataFrame(pa.table(columns)).withColumn(
        "whole_copies", whole_copies
    )
    return quotas.withColumn("rest", expr("target - whole_copies * source_size"))


def _compute_scale_factors(priority_groups: DataFrame) -> DataFrame:
    """Compute each source's priority-to-probability scale factor for an expected sample size of ``rest`` words.

    Assuming probability 1 for all groups above a given priority yields a lower bound. The largest bound is exact.
    """
    desc_window = Window.partitionBy("source").orderBy(desc("priority"))
    asc_window = Window.partitionBy("source").orderBy("priority")
    guaranteed_words = F.sum("words").over(desc_window) - col("words")
    lower_bound = (col("rest") - guaranteed_words) / F.sum(
        col("priority") * col("words")
    ).over(asc_window)
    return (
        priority_groups.withColumn("bound", lower_bound)
        .groupBy("source")
        .agg(F.max("bound").alias("level"))
    )


def _inclusion_probability(priority: Column, scale_factor: Column) -> Column:
    return least(priority * scale_factor, lit(1.0))


def _pareto_rank(draw: Column, probability: Column) -> Column:
    """Return the odds of the draw divided by the odds of inclusion, which is 0 when the probability is 1."""
    return try_divide(draw * (1 - probability), (1 - draw) * probability)
