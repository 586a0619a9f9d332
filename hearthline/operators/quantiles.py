"""Exact weighted distributions for groups of any size.

A cumulative sum over a whole state would sort that state in a single task. To avoid this, rows are
aggregated by value, the distinct values are split into range buckets (the ``slice`` column), and only the
bucket totals are accumulated per group. Each bucket then computes its own cumulative sum from its offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    posexplode,
    signum,
)
from pyspark.sql.types import DecimalType

from hearthline.execution import materialize
from hearthline.functions.expressions import (
    Expression,
    column,
    with_columns,
    alias_columns,
)
from hearthline.functions.replicates import sum_weights
from hearthline.operators.ordering import range_partition
from hearthline.skew import broadcast_if_small

_BUCKETS_PER_DOUBLING = 4
# Leaves enough headroom to multiply a sum by 100 without losing precision.
_WEIGHT_DECIMAL_TYPE = DecimalType(32, 15)


def exact_weight(weight: Expression) -> Column:
    """Cast a weight to decimal so that floating-point error cannot move a sum across a quantile boundary."""
    return column(weight).cast(_WEIGHT_DECIMAL_TYPE)


def dollar_bracket(amount: Column) -> Column:
    """Bucket whole-dollar amounts on a log scale. A bucket's width in dollars bounds its number of distinct values."""
    return (
        signum(amount)
        * floor(_BUCKETS_PER_DOUBLING * log2(F.abs(amount.cast("double")) + 1))
    ).cast("int")


def weight_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Expression,
    weight: Expression,
    bucket_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute the cumulative weight distribution, with one row per group and distinct ``value``.

    Each row has the row count ``n``, the summed ``weight``, the weight ``below`` the value and the group ``total``.

    ``bucket_fn`` is an order-preserving function that assigns values to buckets. If omitted, buckets are determined
    by sampling, which suits any distribution but costs an extra shuffle. Boundaries are exact for integer weights
    and for weights cast with :func:`exact_weight`.
    """
    value_totals = df.groupBy(*group_cols, column(value).alias("value")).agg(
        *alias_columns(n="count(*)", weight=F.sum(column(weight)))
    )
    if bucket_fn is None:
        bucketed = range_partition(value_totals, [*group_cols, "value"])
    else:
        bucketed = materialize(
            with_columns(value_totals, slice=bucket_fn(col("value")))
        )
    offsets = _with_offsets(
        bucketed.groupBy(*group_cols, "slice").agg(
            *alias_columns(weight="sum(weight)")
        ),
        group_cols,
    ).drop("weight")
    cast_weight = (
        exact_weight
        if isinstance(bucketed.schema["weight"].dataType, DecimalType)
        else column
    )
    weight_below = cast_weight("offset") + cast_weight(
        _preceding_weight_sum(Window.partitionBy(*group_cols, "slice").orderBy("value"))
    )
    weight_cols = alias_columns(
        weight=cast_weight("weight"),
        below=cast_weight(weight_below),
        total=cast_weight("total"),
    )
    return bucketed.join(offsets, [*group_cols, "slice"]).select(
        *group_cols, "value", "n", *weight_cols
    )


def weighted_percentile(percent: int) -> Column:
    """Aggregate a :func:`weight_distribution` to the smallest value with ``percent`` of the weight at or below it."""
    return expr(
        f"coalesce(min(CASE WHEN 100 * (below + weight) >= {percent} * total THEN value END), max(value))"
    )


def replicate_medians(
    persons: DataFrame, group_cols: Sequence[str], amount: str
) -> DataFrame:
    """Compute the weighted median of a whole-dollar amount for each weight in the ``weights`` array.

    Returns ``replicate``, ``estimate`` and ``n_persons`` per group, omitting replicates whose total weight is not
    positive. Replicate weights can be negative, so the cumulative sum may cross half of the total more than once;
    the first crossing is used. Only buckets that could contain that crossing are searched.
    """
    bucketed = persons.select(
        *group_cols,
        *alias_columns(value=amount, slice=dollar_bracket(col(amount))),
        "weights",
    )
    materialized = materialize(bucketed)
    candidates = broadcast_if_small(
        _find_median_candidate_buckets(materialized, group_cols)
    )
    bucket_keys = [*group_cols, "slice"]
    replicate_keys = [*group_cols, "replicate"]
    candidate_values = (
        materialized.join(candidates, bucket_keys, "left_semi")
        .groupBy(*bucket_keys, "value")
        .agg(*alias_columns(weights=sum_weights("weights")))
        .join(candidates, bucket_keys)
    )
    bucket_window = Window.partitionBy(*replicate_keys, "slice").orderBy("value")
    cumulative = with_columns(
        candidate_values,
        reached=col("offset") + expr("sum(weights[replicate])").over(bucket_window),
    )
    return (
        cumulative.where("2 * reached >= total")
        .groupBy(*replicate_keys, "n_persons")
        .agg(*alias_columns(estimate="min(value)"))
    )


def _find_median_candidate_buckets(
    bucketed: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Find the buckets where the cumulative weight may first reach half of ``total``, per group and replicate.

    Within a bucket, the cumulative sum can exceed its final value by at most the magnitude of the bucket's
    negative weights. ``dip`` is an upper bound on that magnitude.
    """
    replicate_keys = [*group_cols, "replicate"]
    bucket_totals = (
        bucketed.groupBy(*group_cols, "slice")
        .agg(
            *alias_columns(
                n="count(*)",
                dip="-sum(least(array_min(weights), 0))",
                weights=sum_weights("weights"),
            )
        )
        .select(
            *group_cols,
            "slice",
            "n",
            "dip",
            posexplode("weights").alias("replicate", "weight"),
        )
    )
    bucket_stats = with_columns(
        _with_offsets(bucket_totals, replicate_keys),
        n_persons=F.sum("n").over(Window.partitionBy(*replicate_keys)),
        peak_so_far=F.max("offset").over(
            Window.partitionBy(*replicate_keys).orderBy("slice")
        ),
    )
    candidates = bucket_stats.where(
        "total > 0 AND 2 * peak_so_far < total AND 2 * (offset + weight + dip) >= total"
    )
    return candidates.select(*replicate_keys, "slice", "offset", "total", "n_persons")


def _with_offsets(bucket_totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*group_cols)
    return with_columns(
        bucket_totals,
        offset=_preceding_weight_sum(window.orderBy("slice")),
        total=F.sum("weight").over(window),
    )


def _preceding_weight_sum(window: WindowSpec) -> Column:
    return coalesce(
        F.sum("weight").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
