"""Global ordering operations that avoid shuffling the whole table into a single partition."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.errors import LinkError
from hearthline.execution import materialize, run_concurrently

log = logging.getLogger(__name__)

# monotonically_increasing_id stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the table into sorted ranges of similar size, one per shuffle partition.

    Adds ``slice`` (the partition id) and the zero-based ``position`` within it. Boundaries are sampled and could
    change on recomputation, so the result is materialized. ``order_by`` must uniquely identify a row.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = f"monotonically_increasing_id() & {2**_POSITION_BITS - 1}"
    return materialize(
        ordered.selectExpr(
            "*", "spark_partition_id() AS slice", f"{position} AS position"
        )
    )


def with_sequential_id(
    df: DataFrame, order_by: Sequence[str], id_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``, in ascending order of ``order_by``."""
    return _add_row_numbers(df, order_by, id_column, start)[0]


def add_row_numbers_to_both(
    left: DataFrame,
    right: DataFrame,
    left_order_by: Sequence[str],
    right_order_by: Sequence[str],
) -> list[tuple[DataFrame, int]]:
    """Add a one-based ``row_no`` to both tables and return each with its row count."""
    return run_concurrently(
        left.sparkSession,
        lambda: _add_row_numbers(left, left_order_by, "row_no", start=1),
        lambda: _add_row_numbers(right, right_order_by, "row_no", start=1),
    )


def zip_by_order(
    left: DataFrame,
    right: DataFrame,
    left_order_by: Sequence[str],
    right_order_by: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Join two tables by sorted position (``row_no``), padding the shorter side with nulls.

    A row count mismatch logs a warning, or raises :class:`LinkError` if ``strict``.
    """
    (left, n_left), (right, n_right) = add_row_numbers_to_both(
        left, right, left_order_by, right_order_by
    )
    if n_left != n_right:
        message = f"pairing by position tables of {n_left} and {n_right} rows"
        if strict:
            raise LinkError(message)
        log.warning(message)
    return left.join(right, "row_no", "full")


def _add_row_numbers(
    df: DataFrame, order_by: Sequence[str], id_column: str, start: int
) -> tuple[DataFrame, int]:
    """Return the numbered rows and their count. Only per-partition row counts are collected to the driver."""
    partitioned = range_partition(df, order_by)
    row_counts = dict(partitioned.groupBy("slice").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[slice]"
    numbered = partitioned.select(
        expr(f"{offset_expr} + position").alias(id_column), "*"
    ).drop("slice", "position")
    return numbered, sum(row_counts.values())
