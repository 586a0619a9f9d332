"""Counts, shares and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct, try_divide

from hearthline.execution import materialize
from hearthline.functions.expressions import (
    Expression,
    column,
    with_columns,
    alias_columns,
)

DEFAULT_BINS = 30


def frequency(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str = "n",
    drop_null: bool = False,
) -> DataFrame:
    """Count rows per group, optionally dropping groups with a null in any key column."""
    filtered = df.dropna(subset=list(group_cols)) if drop_null else df
    return filtered.groupBy(*group_cols).agg(count("*").alias(count_col))


def weighted_count(
    persons: DataFrame, group_cols: Sequence[str], weight: str = "perwt"
) -> DataFrame:
    """Return the sample size ``n_persons`` and the weighted ``population`` per group."""
    return persons.groupBy(*group_cols).agg(
        *alias_columns(n_persons="count(*)", population=F.sum(weight))
    )


def stack_breakdowns(
    df: DataFrame, breakdowns: Mapping[str, Expression], name_col: str, level_col: str
) -> DataFrame:
    """Explode each row into one row per breakdown, so that a single aggregation covers all breakdowns.

    Adds the breakdown's key as ``name_col`` and the row's value for that breakdown as ``level_col``.
    """
    structs = [
        struct(*alias_columns(**{name_col: lit(key), level_col: expr}))
        for key, expr in breakdowns.items()
    ]
    return df.select("*", inline(array(*structs)))


def with_totals(df: DataFrame, **aggregates: Expression) -> DataFrame:
    """Add global aggregates as columns on every row."""
    materialized = materialize(df)
    return with_columns(
        materialized,
        **{
            name: materialized.agg(column(aggregate)).scalar()
            for name, aggregate in aggregates.items()
        },
    )


def with_share(df: DataFrame, amount_col: str) -> DataFrame:
    """Add a ``share`` column: ``amount_col`` divided by its total."""
    return with_columns(
        with_totals(df, share=F.sum(amount_col)), share=try_divide(amount_col, "share")
    )


def histogram(
    df: DataFrame,
    value: Expression,
    bins: int = DEFAULT_BINS,
    weight: Expression = "1",
    per_unit: int = 1,
) -> DataFrame:
    """Return an equal-width histogram of an integer ``value``: ``bin``, ``lo``, ``hi``, ``n`` and ``weight``.

    Binning uses exact integer arithmetic: a value on an edge goes to the upper bin, and the maximum to the last bin.
    Reported edges are divided by ``per_unit``, e.g. 100 for cents. Empty bins are included and nulls are dropped.
    Returns a single bin if all values are equal, and no bins if there are no values.
    """
    non_null = df.select(
        *alias_columns(value=value, weight=column(weight).cast("double"))
    ).where("value IS NOT NULL")
    counts = materialize(
        non_null.groupBy("value").agg(
            *alias_columns(n="count(*)", weight="sum(weight)")
        )
    )
    min_value, max_value = counts.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        min_value, max_value, bins = 0, 0, 0
    span = max_value - min_value
    if span == 0:
        bins = min(bins, 1)

    bin_expr = f"least(1 + {bins} * (value - {min_value}L) DIV {max(span, 1)}L, {bins})"
    all_bins = df.sparkSession.range(1, bins + 1, numPartitions=1).selectExpr(
        "id AS bin", "0L AS n", "0D AS weight"
    )
    binned = counts.selectExpr(f"{bin_expr} AS bin", "n", "weight").unionByName(
        all_bins
    )
    totals = binned.groupBy("bin").agg(*alias_columns(n="sum(n)", weight="sum(weight)"))

    def build_edge_expr(edge_index: str) -> str:
        return f"({min_value * bins}L + ({edge_index}) * {span}L) / {max(bins, 1) * per_unit}"

    return totals.select(
        *alias_columns(
            bin="CAST(bin AS INT)",
            lo=build_edge_expr("bin - 1"),
            hi=build_edge_expr("bin"),
        ),
        "n",
        "weight",
    )
