"""Align two tables that share a row order but no join key, tolerating missing and extra rows.

Each row is encoded as a symbol. Rows can match if their symbols are equal, and matches must preserve order. The optimal
alignment is a longest common subsequence, which is too expensive for one task to compute over whole tables. The tables
are therefore split into *segments* at anchors: symbol n-grams present on both sides. Each segment is split repeatedly,
using a fixed-size sample of anchors, until it is small enough for one task to align exactly. Gaps of any length add no
extra cost.

Only splitting can lose matches. A symbol cannot match more often than the smaller of its counts on the two sides, which
gives an upper bound on the loss.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, explode, expr, inline, lit

from hearthline.execution import materialize, run_concurrently, get_shuffle_partitions
from hearthline.functions.aggregates import sum_or_zero
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.operators.subsequence import (
    find_split_points,
    longest_common_subsequence,
)
from hearthline.skew import join_lookup
from hearthline.sources.tables import create_local_df

# Initial and maximum limits on the rows one task aligns, counting both sides.
SEGMENT_ROW_LIMITS = (1 << 15, 1 << 19)
TARGET_MATCH_RATIO = 0.99

# Short anchors still match when many rows are missing; long ones stay selective when there are few distinct symbols.
_ANCHOR_WIDTHS = (12, 48)
_ANCHORS_PER_SEGMENT = 1 << 15
_MIN_STRIDE = 4
# An n-gram that occurs more often than this is too common to identify a position within a segment.
_MAX_RECURRENCES = 4096
_BLOCK_ROWS = 8192
_BOUND_COLUMNS = ["left_start", "right_start", "left_end", "right_end"]
_POSITION_COLUMNS = ("on_left", "on_right")
_SEGMENT_SCHEMA = ", ".join(f"{name} BIGINT" for name in _BOUND_COLUMNS)
_HAS_BOTH_SIDES = "left_start < left_end AND right_start < right_end"


@dataclass(frozen=True)
class Alignment:
    """Matched ``pairs`` of ``row_no`` and ``partner_row_no``, their count, and an upper bound on the optimal count."""

    pairs: DataFrame
    n_pairs: int
    most_possible: int


def align(
    left: DataFrame,
    right: DataFrame,
    segment_row_limits: tuple[int, ...] = SEGMENT_ROW_LIMITS,
    target_match_ratio: float = TARGET_MATCH_RATIO,
) -> Alignment:
    """Align two tables of ``row_no`` (consecutive from 1) and ``symbol`` (a non-negative integer; nulls never match).

    Each of ``segment_row_limits`` is tried in turn until the match count reaches ``target_match_ratio`` of the upper
    bound. Tables that fit in one segment are aligned exactly.
    """
    if min(segment_row_limits) < 4:
        raise ValueError("a stretch must hold at least 4 rows")
    spark = left.sparkSession
    combined = with_columns(left, side="0").unionByName(with_columns(right, side="1"))
    combined = with_columns(
        combined, symbol="coalesce(CAST(symbol AS BIGINT), -1 - side)"
    )
    symbol_counts = combined.groupBy("symbol").agg(
        *alias_columns(on_left="count_if(side = 0)", on_right="count_if(side = 1)")
    )
    totals = symbol_counts.agg(
        *map(sum_or_zero, ("on_left", "on_right", "least(on_left, on_right)"))
    )
    blocks, (n_left, n_right, upper_bound) = run_concurrently(
        spark, lambda: _build_symbol_blocks(combined), totals.first
    )
    initial_segment = create_local_df(
        spark, [(1, 1, n_left + 1, n_right + 1)], _SEGMENT_SCHEMA
    ).where(_HAS_BOTH_SIDES)
    best = None
    for max_rows in segment_row_limits:
        pairs = materialize(
            _align_segments(
                _split_oversized_segments(initial_segment, blocks, max_rows), blocks
            )
        )
        n_pairs = pairs.count()
        if best is None or n_pairs >= best.n_pairs:
            best = Alignment(
                pairs, n_pairs, n_pairs if n_left + n_right <= max_rows else upper_bound
            )
        if best.n_pairs >= target_match_ratio * best.most_possible:
            break
    return best


def _build_symbol_blocks(df: DataFrame) -> DataFrame:
    """Group each side's ``symbols`` into numbered blocks that overlap by the maximum anchor width."""
    last_block, first_block = (
        f"greatest(row_no - {offset}, 0) DIV {_BLOCK_ROWS}"
        for offset in (0, max(_ANCHOR_WIDTHS))
    )
    exploded = with_columns(df, block=f"explode(sequence({first_block}, {last_block}))")
    ordered_symbols = "sort_array(collect_list(struct(row_no, symbol))).symbol"
    return materialize(
        exploded.groupBy("side", "block").agg(*alias_columns(symbols=ordered_symbols))
    )


def _split_segments_by_block(segments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return ``symbols`` from row ``first`` per segment, side and block. ``n_own`` counts those before the overlap."""
    sides = "stack(2, 0, left_start, left_end, 1, right_start, right_end) AS (side, low, high)"
    spanned_blocks = (
        f"explode(sequence(low DIV {_BLOCK_ROWS}, (high - 1) DIV {_BLOCK_ROWS}))"
    )
    joined = with_columns(segments.selectExpr("*", sides), block=spanned_blocks).join(
        blocks.hint("merge"), ["side", "block"]
    )
    length = "CAST(least(high - first, size(symbols)) AS INT)"
    return with_columns(
        with_columns(joined, first=f"greatest(low, block * {_BLOCK_ROWS})"),
        symbols=f"slice(symbols, CAST(first - greatest(block * {_BLOCK_ROWS}, 1) AS INT) + 1, {length})",
        n_own=f"CAST(least(high, (block + 1) * {_BLOCK_ROWS}) - first AS INT)",
    )


def _split_oversized_segments(
    segments: DataFrame, blocks: DataFrame, max_rows: int
) -> DataFrame:
    """Split segments until none exceeds ``max_rows``. Each pass at least halves every oversized segment."""

    def split_segment(anchors: pa.Table) -> pa.Table:
        start, end = np.array(
            [anchors[name][0].as_py() for name in _BOUND_COLUMNS]
        ).reshape(2, 2)
        positions = np.stack(
            [anchors[side].drop_null().to_numpy() for side in _POSITION_COLUMNS], axis=1
        )
        split_points = find_split_points(positions, start, end, max_rows)
        return pa.table(
            list(np.hstack([split_points[:-1], split_points[1:]]).T),
            names=_BOUND_COLUMNS,
        )

    is_oversized = expr(f"left_end - left_start + right_end - right_start > {max_rows}")
    small_segments = []
    while not (oversized := segments.where(is_oversized)).isEmpty():
        small_segments.append(segments.where(~is_oversized))
        anchored = _find_anchors(oversized, blocks).unionByName(
            oversized, allowMissingColumns=True
        )
        segments = materialize(
            anchored.groupBy("left_start")
            .applyInArrow(split_segment, _SEGMENT_SCHEMA)
            .where(_HAS_BOTH_SIDES)
        )
    return reduce(DataFrame.union, small_segments, segments)


def _find_anchors(segments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return anchor positions ``on_left`` and ``on_right``, pairing the k-th occurrence of an n-gram on each side.

    N-grams are sampled by hash so that both sides select the same ones.
    """
    shorter_side = "least(left_end - left_start, right_end - right_start)"
    stride = f"greatest({shorter_side} DIV {_ANCHORS_PER_SEGMENT}, {_MIN_STRIDE})"
    chunks = with_columns(
        _split_segments_by_block(segments, blocks), stride=stride
    ).withColumn("width", explode(lit(list(_ANCHOR_WIDTHS))))
    starts = "sequence(1, least(n_own, size(symbols) - width + 1))"
    hashes = f"posexplode(transform({starts}, at -> xxhash64(slice(symbols, at, width)))) AS (offset, run)"
    ngrams = chunks.where("size(symbols) >= width").selectExpr(
        *_BOUND_COLUMNS, "side", "first", "stride", hashes
    )
    sampled = materialize(
        with_columns(ngrams.where("pmod(run, stride) = 0"), row_no="first + offset")
    )

    keys = ["run", "left_start"]
    counts = sampled.groupBy(*keys).agg(
        *alias_columns(n="count(*)", n_right="sum(side)")
    )
    anchor_ngrams = counts.where(
        f"n_right > 0 AND n_right < n AND n <= {2 * _MAX_RECURRENCES}"
    ).select(*keys)
    positions = {
        name: f"sort_array(collect_list(if(side = {side}, row_no, NULL)))"
        for side, name in enumerate(_POSITION_COLUMNS)
    }
    occurrences = join_lookup(
        sampled, anchor_ngrams, keys, spread_by="row_no", how="inner"
    ).groupBy("run", *_BOUND_COLUMNS)
    return (
        occurrences.agg(*alias_columns(**positions))
        .select(*_BOUND_COLUMNS, inline(arrays_zip(*_POSITION_COLUMNS)))
        .dropna()
    )


def _align_segments(segments: DataFrame, blocks: DataFrame) -> DataFrame:
    def align_segment(chunks: pa.Table) -> pa.Table:
        sides = [
            chunks.filter(pc.field("side") == side).sort_by("first") for side in (0, 1)
        ]
        positions = longest_common_subsequence(
            *(pc.list_flatten(side["symbols"]).to_numpy() for side in sides)
        )
        row_numbers = [
            offsets + side["first"][0].as_py()
            for offsets, side in zip(positions, sides, strict=True)
        ]
        return pa.table(row_numbers, names=["row_no", "partner_row_no"])

    chunks = _split_segments_by_block(segments, blocks).select(
        "left_start",
        "side",
        "first",
        *alias_columns(symbols="slice(symbols, 1, n_own)"),
    )
    # Segments are small but CPU-intensive, so set the partition count explicitly to prevent AQE from coalescing.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(chunks.sparkSession), "left_start"
    )
    return repartitioned.groupBy("left_start").applyInArrow(
        align_segment, "row_no BIGINT, partner_row_no BIGINT"
    )
