"""Distributed greedy one-to-one matching, equivalent to a sequential pass over the sorted candidate pairs.

The sequential pass accepts any pair that ranks first for both of its IDs, so each iteration accepts all such mutual
best pairs and removes conflicting candidates. The first iteration resolves nearly everything, but a long chain of
conflicts yields only one match per iteration. Blocks with few remaining pairs are therefore finished sequentially in
a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hearthline.execution import materialize, ship_module_to_executors
from hearthline.skew import join_lookup

MAX_BLOCK_PAIRS = 200_000

ship_module_to_executors(__name__)


def assign_one_to_one(
    pairs: DataFrame,
    id_columns: tuple[str, str],
    order_by: Sequence[str],
    block_key: str,
    max_block_pairs: int = MAX_BLOCK_PAIRS,
) -> DataFrame:
    """Match pairs greedily in ascending ``order_by`` order, accepting a pair if neither of its IDs is already matched.

    Ties are broken by ``id_columns``, in order. Pairs must be distinct and contain no nulls, and pairs that share an ID
    must have the same ``block_key``. No task collects more than ``max_block_pairs`` pairs, regardless of block size.
    """
    sort_keys = [*order_by, *id_columns]
    accepted = [pairs.limit(0)]
    remaining = materialize(pairs)
    while not remaining.isEmpty():
        accepted.append(_find_mutual_best_pairs(remaining, id_columns, sort_keys))
        for key, other_key in (id_columns, id_columns[::-1]):
            remaining = join_lookup(
                remaining,
                accepted[-1].select(key),
                [key],
                spread_by=other_key,
                how="left_anti",
            )
        remaining = materialize(remaining)
        if remaining.isEmpty():
            break
        oversized_blocks = (
            remaining.groupBy(block_key)
            .count()
            .where(col("count") > max_block_pairs)
            .select(block_key)
        )
        small_block_pairs = join_lookup(
            remaining,
            oversized_blocks,
            [block_key],
            spread_by=id_columns[0],
            how="left_anti",
        )
        accepted.append(
            _assign_greedily_by_block(
                small_block_pairs, id_columns, sort_keys, block_key
            )
        )
        remaining = materialize(
            join_lookup(
                remaining,
                oversized_blocks,
                [block_key],
                spread_by=id_columns[0],
                how="left_semi",
            )
        )
    return reduce(DataFrame.unionByName, accepted)


def _find_mutual_best_pairs(
    pairs: DataFrame, id_columns: tuple[str, str], sort_keys: Sequence[str]
) -> DataFrame:
    sort_struct = struct(*dict.fromkeys([*sort_keys, *pairs.columns]))
    left_best, right_best = (
        pairs.groupBy(key).agg(F.min(sort_struct).alias("pair")).select("pair.*")
        for key in id_columns
    )
    return materialize(
        left_best.join(right_best.hint("merge"), list(id_columns), "left_semi")
    )


def _assign_greedily_by_block(
    pairs: DataFrame,
    id_columns: tuple[str, str],
    sort_keys: Sequence[str],
    block_key: str,
) -> DataFrame:
    def match_block(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by([(name, "ascending") for name in sort_keys])
        matched_left = set()
        matched_right = set()
        accepted_indices = []
        for index, (left_id, right_id) in enumerate(
            zip(*(candidates[key].to_pylist() for key in id_columns), strict=True)
        ):
            if left_id not in matched_left and right_id not in matched_right:
                matched_left.add(left_id)
                matched_right.add(right_id)
                accepted_indices.append(index)
        return candidates.take(accepted_indices)

    return pairs.groupBy(block_key).applyInArrow(match_block, pairs.schema.toNullable())
