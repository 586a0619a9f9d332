"""Utilities for mitigating data skew caused by hot keys or large input files."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    col,
    desc,
    element_at,
    explode,
    expr,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from hearthline.execution import materialize, get_shuffle_partitions

BROADCAST_MAX_ROWS = 200_000
# A single column of 64-bit IDs is narrower than any lookup table, so more rows can be broadcast.
BROADCAST_MAX_IDS = 1_000_000
# A Bloom filter uses one 64-bit word per four keys, capped so that it can still be broadcast.
MAX_BLOOM_WORDS = 1 << 23
_KEYS_PER_WORD = 4
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000
_MIN_EXPECTED_SAMPLE_HITS = 50
# A key's salt count is proportional to its row count, to avoid replicating its lookup row unnecessarily.
_MIN_SALTS = 8
_SALTS_PER_PARTITION = 4


class BloomFilter:
    """A size-bounded Bloom filter on one key column, used to drop most non-matching rows before a shuffle."""

    def __init__(self, df: DataFrame, key: str, n_keys: int) -> None:
        n_words = min(n_keys // _KEYS_PER_WORD + 1, MAX_BLOOM_WORDS)
        hash_expr = f"xxhash64(CAST({key} AS {df.schema[key].dataType.simpleString()}))"
        bit_exprs = (
            f"shiftleft(1L, CAST(shiftright({hash_expr}, {offset}) & 63 AS INT))"
            for offset in (40, 46, 52)
        )
        self._word = expr(f"pmod({hash_expr}, {n_words})")
        self._bits = expr(" | ".join(bit_exprs))
        words_df = df.groupBy(self._word.alias("bloom_word")).agg(
            bit_or(self._bits).alias("bloom_bits")
        )
        self._words = materialize(words_df).hint("broadcast")

    def sift(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key may be in the filter, including every row of any false-positive key."""
        return df.join(self._words, self._is_set(), "left_semi")

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of :meth:`sift`)."""
        return df.join(self._words, self._is_set(), "left_anti")

    def _is_set(self) -> Column:
        return (self._word == col("bloom_word")) & (
            self._bits.bitwiseAND(col("bloom_bits")) == self._bits
        )


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Materialize ``lookup_df`` and add a size-based join hint with :func:`apply_join_hint`."""
    return apply_join_hint(materialize(lookup_df), max_rows)


def apply_join_hint(
    materialized_df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Count a materialized DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    A larger one gets a sort-merge hint. Use :func:`join_lookup` if the join keys may be skewed.
    """
    return materialized_df.hint(
        "broadcast" if materialized_df.count() <= max_rows else "merge"
    )


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition evenly before expensive per-row work if there are fewer input files than cores.

    A compressed text file or Parquet row group is read by a single task regardless of its size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if 0 < len(df.inputFiles()) < parallelism else df


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, which must be positive.

    Large counts are first split into chunks and distributed across tasks.
    """
    chunks_df = df.withColumn(
        "_done", explode(sequence(lit(0), col(count_col) - 1, lit(HOT_KEY_ROWS)))
    )
    chunk_size = least(col(count_col) - col("_done"), lit(HOT_KEY_ROWS)).cast("int")
    return chunks_df.repartition(*chunks_df.columns).select(
        inline(array_repeat(struct(*df.columns), chunk_size))
    )


def find_hot_keys(
    df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS
) -> dict[Any, float]:
    """Return the most frequent ``key`` values, mapped to row counts estimated from a sample.

    Only values with an estimated count of at least ``min_rows`` are included.
    """
    fraction = min(1.0, _MIN_EXPECTED_SAMPLE_HITS / min_rows)
    counts_df = (
        df.select(key).sample(fraction=fraction, seed=0).dropna().groupBy(key).count()
    )
    hot_keys_df = counts_df.where(col("count") >= min_rows * fraction).orderBy(
        desc("count")
    )
    return {
        value: sample_count / fraction
        for value, sample_count in hot_keys_df.take(MAX_HOT_KEYS)
    }


def deduplicate_hot_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates among rows with a hot ``key``, without shuffling the other rows."""
    if not (hot_keys := find_hot_keys(df, key)):
        return df
    is_hot = col(key).isin(*hot_keys).eqNullSafe(True)
    return df.where(~is_hot).union(df.where(is_hot).distinct())


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    max_rows: int | None = None,
) -> DataFrame:
    """Join a lookup table to possibly skewed data, using a broadcast join if it is small or a salted join otherwise.

    ``max_rows`` overrides the default broadcast threshold, for lookup tables with wide rows.
    """
    materialized_df = materialize(lookup_df)
    if (n_keys := materialized_df.count()) <= (max_rows or BROADCAST_MAX_ROWS):
        return df.join(materialized_df.hint("broadcast"), list(on), how)
    if how == "inner":
        df = BloomFilter(materialized_df, on[0], n_keys).sift(df)
    return salted_join(df, materialized_df.hint("merge"), on, spread_by, how=how)


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    bloom_filter: BloomFilter,
    min_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join wide rows to a lookup table too large to broadcast, shuffling only the rows that may match.

    ``bloom_filter`` must contain the lookup table's ``on[0]`` values. A hot key's rows are distributed across tasks
    even if they are exact duplicates. ``df`` is scanned three times.
    """
    candidates_df = bloom_filter.sift(df).withColumn("_origin", spark_partition_id())
    joined_df = salted_join(
        candidates_df, lookup_df.hint("merge"), on, "_origin", min_rows
    ).drop("_origin")
    return joined_df.unionByName(bloom_filter.misses(df), allowMissingColumns=True)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    min_rows: int = HOT_KEY_ROWS,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table too large to broadcast, salting hot values of ``on[0]`` to distribute them across tasks.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. Lookup rows are replicated once
    per salt. Hot key detection affects only performance, not the result. ``df`` is scanned twice.
    """
    hot_keys = find_hot_keys(df, on[0], min_rows)
    if not hot_keys:
        return df.join(lookup_df, list(on), how)
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salt_counts = [
        min(ceil(_MIN_SALTS * n_rows / min_rows), max_salts)
        for n_rows in hot_keys.values()
    ]
    salt_count_by_key = map_from_arrays(lit(list(hot_keys)), lit(salt_counts))
    n_salts = when(
        col(on[0]).isin(*hot_keys), element_at(salt_count_by_key, col(on[0]))
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [*on, "_salt"], how).drop("_salt")
