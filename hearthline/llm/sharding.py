"""Shard assignment by weighted rendezvous hashing: each key goes to the shard with the highest score.

A score depends only on the key, the shard ID and the shard weight. Adding a shard therefore only moves records into
it, retiring one (weight 0) only moves records out of it, and no record moves between two unchanged shards.
Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    expr,
    floor,
    log,
    monotonically_increasing_id,
    struct,
    transform,
)

from hearthline.execution import materialize, get_shuffle_partitions
from hearthline.llm.columns import unique_column_name
from hearthline.llm.sampling import uniform
from hearthline.operators.ordering import with_sequential_id


def shard_for_key(key: str, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the shard ID for a key. Shard ``i`` gets the fraction ``weights[i] / sum(weights)`` of the distinct keys.

    Keys are hashed as strings, so their type does not matter. All nulls are treated as the same key.
    """
    if not any(weights) or not all(
        isfinite(weight) and weight >= 0 for weight in weights
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    active_shards = ", ".join(
        f"struct({n} AS shard, {float(w)!r}D AS weight)"
        for n, w in enumerate(weights)
        if w
    )

    def score_shard(candidate: Column) -> Column:
        uniform_hash = uniform(
            col(key).cast("string"), candidate["shard"], seed=f"shard-{seed}"
        )
        return struct(
            (log(uniform_hash) / candidate["weight"]).alias("bid"),
            candidate["shard"].alias("shard"),
        )

    return array_max(transform(expr(f"array({active_shards})"), score_shard))["shard"]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    ties: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, in pseudorandom key order.

    Records with the same key get consecutive slots, ordered by the tiebreaker columns ``ties``. Slots are numbered in
    evenly sized partitions, so neither a shard nor a hot key has to fit in a single task.
    """
    sort_cols = {
        "shard": shard_for_key(key, weights, seed),
        "draw": _shuffle_sort_key(key, seed),
        "tie": struct(key, *ties),
        "row": monotonically_increasing_id(),
    }
    keyed = materialize(
        records.select(
            struct("*").alias("record"),
            *(c.alias(name) for name, c in sort_cols.items()),
        )
    )
    numbered = with_sequential_id(keyed, list(sort_cols), "number")
    shard_offsets = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    output_record = (
        col("record")
        .withField("shard", col("shard"))
        .withField("slot", col("number") - col("first"))
    )
    return (
        numbered.join(broadcast(shard_offsets), "shard")
        .select(output_record.alias("record"))
        .select("record.*")
    )


def find_reassigned_records(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the records that change shard under the new weights, with their ``old_shard`` and ``new_shard``."""
    assigned = records.withColumns(
        {
            "old_shard": shard_for_key(key, old_weights, seed),
            "new_shard": shard_for_key(key, new_weights, seed),
        }
    )
    return assigned.where(col("old_shard") != col("new_shard"))


def write_shards(
    records: DataFrame,
    path: str,
    weights: Sequence[float],
    key: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with enough files per shard to keep all tasks busy."""
    n_buckets = ceil(
        get_shuffle_partitions(records.sparkSession) * max(weights) / sum(weights)
    )
    sharded = records.withColumn("shard", shard_for_key(key, weights, seed))
    bucket_col = unique_column_name(sharded, "lane")
    rebalanced = sharded.withColumn(
        bucket_col, floor(_shuffle_sort_key(key, seed) * n_buckets)
    ).hint("rebalance", "shard", bucket_col)
    rebalanced.drop(bucket_col).sortWithinPartitions(
        "shard", _shuffle_sort_key(key, seed)
    ).write.partitionBy("shard").parquet(path)


def _shuffle_sort_key(key: str, seed: int) -> Column:
    return uniform(col(key).cast("string"), seed=f"slot-{seed}")
