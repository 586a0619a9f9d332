"""Temporal joins computed in one sorted pass over both tables: as-of joins and point-in-interval counts.

Rows are never joined to all their candidate matches, so the cost is independent of the lookback distance and the
number of overlapping intervals. The tables are unioned and range-partitioned by key and time into equal-sized slices.
A running aggregate is computed within each slice, and a table of at most two rows per slice carries a key's aggregate
across partition boundaries. A skewed key is therefore spread evenly, even if its rows all share one timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    col,
    desc_nulls_first,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from hearthline.execution import materialize
from hearthline.functions.expressions import with_columns, alias_columns


class _RunningAggregate(NamedTuple):
    """An aggregate function and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


_GREATEST = _RunningAggregate(F.max, greatest)
_LEAST = _RunningAggregate(F.min, least)
_SUM = _RunningAggregate(
    F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    value_cols: Sequence[str],
    direction: Literal["backward", "forward"] = "backward",
    inclusive: bool = True,
    best_by: str | None = None,
) -> DataFrame:
    """Add ``value_cols`` to each row from its key's last event before ``time_col``, or first after it if forward.

    An event exactly at ``time_col`` matches if ``inclusive``. With ``best_by``, eligible events are ranked by that
    column instead of event time: a backward join takes the highest and a forward join the lowest. This selects the
    latest version *known* at a point in time when versions arrive out of order. Ties are broken by ``value_cols`` in
    the same direction. Unmatched rows get nulls, and a null key or time never matches.
    """
    is_backward = {"backward": True, "forward": False}[direction]
    candidate = struct(
        col(best_by or event_time_col).alias("rank"),
        struct(*value_cols).alias("values"),
    )
    valid_events = events.dropna(subset=[*join_keys, event_time_col]).select(
        *alias_columns(key=struct(*join_keys), time=event_time_col, value=candidate)
    )
    aggregated = _compute_running_aggregate(
        df,
        valid_events,
        join_keys,
        time_col,
        _GREATEST if is_backward else _LEAST,
        is_backward,
        inclusive,
    )
    return aggregated.select("row.*", "answer.values.*")


def count_covering_intervals(
    df: DataFrame,
    intervals: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
    name: str,
) -> DataFrame:
    """Add a column ``name`` counting the intervals with the row's key where ``start_col <= time_col < end_col``.

    Empty and inverted intervals are ignored, and a null key or time never matches.
    """
    valid_intervals = intervals.dropna(subset=list(join_keys)).where(
        col(start_col) < col(end_col)
    )
    endpoints = array(
        *(
            struct(*alias_columns(time=endpoint_col, step=delta))
            for endpoint_col, delta in ((start_col, "1"), (end_col, "-1"))
        )
    )
    grouped_deltas = valid_intervals.select(
        struct(*join_keys).alias("key"), inline(endpoints)
    ).groupBy("key", "time")
    aggregated = _compute_running_aggregate(
        df,
        grouped_deltas.agg(*alias_columns(value="sum(step)")),
        join_keys,
        time_col,
        _SUM,
        ascending=True,
        inclusive=True,
    )
    return aggregated.select("row.*", col("answer").alias(name))


def _compute_running_aggregate(
    df: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    running_agg: _RunningAggregate,
    ascending: bool,
    inclusive: bool,
) -> DataFrame:
    """Return each input ``row`` with ``answer``, the aggregated ``value`` of same-``key`` events sorted before it."""
    probes = df.select(
        *alias_columns(key=struct(*join_keys), time=time_col, row=struct("*"))
    )
    unioned = probes.unionByName(events, allowMissingColumns=True)
    tiebreak_expr = "row IS NOT NULL" if inclusive else "row IS NULL"
    # Materialize twice: sampling for range boundaries would recompute the plan, and the boundaries must then stay fixed.
    materialized = materialize(
        with_columns(unioned, turn=tiebreak_expr, tie=monotonically_increasing_id())
    )
    sort_cols = [
        asc_nulls_first("time") if ascending else desc_nulls_first("time"),
        col("turn"),
    ]
    partitioned = materialize(
        with_columns(
            materialized.repartitionByRange("key", *sort_cols, "tie"),
            slice=spark_partition_id(),
        )
    )

    running_window = (
        Window.partitionBy("slice", "key")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_aggregates = with_columns(
        partitioned, within=running_agg.aggregate("value").over(running_window)
    ).where("row IS NOT NULL")
    joined = partial_aggregates.join(
        broadcast(_aggregate_preceding_slices(partitioned, running_agg)),
        ["slice", "key"],
        "left",
    )
    return joined.select(
        "row", running_agg.merge(col("carried"), col("within")).alias("answer")
    )


def _aggregate_preceding_slices(
    partitioned: DataFrame, running_agg: _RunningAggregate
) -> DataFrame:
    """For the first and last key of each slice, aggregate that key's events over all preceding slices."""
    boundary_keys = partitioned.groupBy("slice").agg(
        *alias_columns(first_key="min(key)", last_key="max(key)")
    )
    boundary_rows = partitioned.join(broadcast(boundary_keys), "slice").where(
        "key = first_key OR key = last_key"
    )
    totals = boundary_rows.groupBy("slice", "key").agg(
        running_agg.aggregate("value").alias("total")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return totals.select(
        "slice",
        "key",
        running_agg.aggregate("total").over(preceding_window).alias("carried"),
    )
