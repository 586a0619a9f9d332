"""Weighted and null-aware aggregates. All support map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    every,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from hearthline.functions.expressions import Expression, column


def sum_or_zero(value: Expression) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(column(value)), lit(0))


def strict_sum(value: Expression) -> Column:
    """Return the sum, or null if any value is null."""
    value = column(value)
    return when(every(isnotnull(value)), F.sum(value))


def sum_where(condition: Expression, value: Expression) -> Column:
    """Return the sum over rows matching ``condition``, or 0 if none match."""
    return sum_or_zero(when(column(condition), column(value)))


def share_where(condition: Expression, weight: Expression) -> Column:
    """Return the weighted share of rows matching ``condition``. Rows with a null condition count in the denominator."""
    return try_divide(sum_where(condition, weight), F.sum(column(weight)))


def weighted_mean(value: Expression, weight: Expression) -> Column:
    """Return the weighted mean, or null if any value or weight is null."""
    weight = column(weight)
    return try_divide(strict_sum(column(value) * weight), F.sum(weight))


def content_digest(columns: Sequence[str]) -> Column:
    """Return a checksum string over ``columns`` that is independent of row order."""
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return expr(
        f"concat_ws(':', count(*), sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0))))"
    )


def pick_where(condition: Expression, value: Expression) -> Column:
    """Return the value from the group's single row matching ``condition``, or null if none match."""
    return F.max(when(column(condition), column(value)))
