"""Fuzzy-join two tables on a string key that may contain typos, using blocking to avoid a cross join.

Each key gets one blocking key per combination of masked positions, masking as many as may mismatch. Two keys within
that distance share a blocking key, so an equi-join finds them. Blocks are small: masking two digits gives at most
100 keys per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    size,
    substring,
    transform,
    xxhash64,
)

from hearthline.functions.expressions import with_columns, let

# Positions are masked in this many interleaved segments, so the number of blocking keys is independent of key length.
NUM_KEY_SEGMENTS = 9


def find_near_key_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    exact_columns: Sequence[str] = (),
    max_wrong: int = 2,
    prefix_length: int = 0,
) -> DataFrame:
    """Return all equal-length ``left_key`` and ``right_key`` pairs with Hamming distance ``n_wrong <= max_wrong``.

    Pairs must also match on the first ``prefix_length`` characters and on ``exact_columns``, which are included in the
    output. A transposition counts as two mismatches. Nulls never match, and duplicate keys yield each pair once.
    """
    if not 0 <= max_wrong < NUM_KEY_SEGMENTS:
        raise ValueError(f"max_wrong must be from 0 to {NUM_KEY_SEGMENTS - 1}")

    def build_index(df: DataFrame, key_alias: str) -> DataFrame:
        return (
            df.select(key, *exact_columns)
            .distinct()
            .select(
                col(key).alias(key_alias),
                *exact_columns,
                length(key).alias("key_length"),
                substring(key, 1, prefix_length).alias("key_prefix"),
                explode(_blocking_keys(key, max_wrong, prefix_length)).alias("entry"),
            )
        )

    join_keys = ["entry", "key_length", "key_prefix", *exact_columns]
    candidates = build_index(left, "left_key").join(
        build_index(right, "right_key").hint("merge"), join_keys
    )
    pairs = with_columns(
        candidates.select("left_key", "right_key", *exact_columns).distinct(),
        n_wrong=_hamming_distance("left_key", "right_key"),
    )
    return pairs.where(col("n_wrong") <= max_wrong)


def _blocking_keys(key: str, max_wrong: int, prefix_length: int) -> Column:
    """Return one hash per combination of masked segments: the XOR of the unmasked segments' hashes."""

    def hash_segment(start: Column) -> Column:
        positions = sequence(start, greatest(length(key), start), lit(NUM_KEY_SEGMENTS))
        return xxhash64(start, transform(positions, lambda pos: substring(key, pos, 1)))

    def mask_segments(hashes: Column) -> Column:
        masks = combinations([hashes[i] for i in range(NUM_KEY_SEGMENTS)], max_wrong)
        full_hash = aggregate(hashes, lit(0).cast("bigint"), _xor_hashes)
        return let(
            full_hash,
            lambda total: array(*(reduce(_xor_hashes, mask, total) for mask in masks)),
        )

    return let(
        transform(
            lit([prefix_length + 1 + i for i in range(NUM_KEY_SEGMENTS)]), hash_segment
        ),
        mask_segments,
    )


def _xor_hashes(total: Column, lane: Column) -> Column:
    return total.bitwiseXOR(lane)


def _hamming_distance(left: str, right: str) -> Column:
    positions = sequence(lit(1), greatest(length(left), lit(1)))
    return size(
        F.filter(
            positions, lambda pos: substring(left, pos, 1) != substring(right, pos, 1)
        )
    )
