from __future__ import annotations

from collections import Counter
from math import log

import pytest
from pyspark.sql.functions import col, lit

from hearthline.llm.sampling import uniform
from hearthline.llm.sharding import (
    assign_shards,
    find_reassigned_records,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import make_documents_df, add_conflicting_columns
from tests.support.frames import make_df, physical_plan, records, to_sorted_tuples


@pytest.fixture
def keys(spark):
    return spark.range(20_000).toDF("doc_id")


def test_key_distribution_is_proportional_to_shard_weights(keys):
    counts = dict(keys.groupBy(shard_for_key("doc_id", [1, 0, 3, 4])).count().collect())
    assert counts == pytest.approx({0: 2500, 2: 7500, 3: 10_000}, rel=0.05)


def test_shard_for_key_matches_reference_rendezvous_hashing(spark):
    weights = [1, 0, 2.5, 4]
    hash_cols = [
        uniform(col("id").cast("string"), lit(shard), seed="shard-0")
        for shard in range(len(weights))
    ]
    for shard, *hash_values in (
        spark.range(500).select(shard_for_key("id", weights), *hash_cols).collect()
    ):
        scores = [
            -weight / log(hash_value)
            for weight, hash_value in zip(weights, hash_values, strict=True)
        ]
        assert shard == scores.index(max(scores))


def test_resharding_only_moves_records_to_or_from_changed_shard(keys):
    def count_reassignments(old_weights, new_weights):
        return Counter(
            to_sorted_tuples(
                find_reassigned_records(keys, old_weights, new_weights).select(
                    "old_shard", "new_shard"
                )
            )
        )

    scale_out_counts = count_reassignments([1] * 4, [1] * 5)
    assert {new for _, new in scale_out_counts} == {
        4
    } and scale_out_counts.total() == pytest.approx(4000, rel=0.05)
    assert {old for old, _ in count_reassignments([1] * 4, [1, 0, 1, 1])} == {1}
    assert {new for _, new in count_reassignments([1] * 4, [1, 1, 2, 1])} == {2}


def test_slots_are_contiguous_with_null_duplicate_and_skewed_keys(spark):
    rows = (
        [(key, "a") for key in range(200)]
        + [(7, "b")] * 100
        + [(None, None), (None, "c")]
    )
    df = add_conflicting_columns(
        make_df(spark, rows, "doc_id BIGINT, text STRING"),
        "shard",
        "draw",
        "row",
        "number",
        "first",
    )
    sharded_df = assign_shards(df, [1, 1, 1], ties=["text"])
    actual = records(sharded_df)
    for shard, size in Counter(row["shard"] for row in actual).items():
        assert sorted(row["slot"] for row in actual if row["shard"] == shard) == list(
            range(size)
        )
    assert (
        len(actual) == len(rows)
        and len({(row["doc_id"], row["shard"]) for row in actual}) == 201
    )
    assert {row["number"] for row in actual} == {"mine"}
    assert to_sorted_tuples(
        assign_shards(df.repartition(7), [1, 1, 1], ties=["text"])
    ) == to_sorted_tuples(sharded_df)
    assert "Python" not in physical_plan(sharded_df)


def test_writes_each_record_to_its_assigned_shard(spark, keys, tmp_path):
    write_shards(
        keys.selectExpr("CAST(doc_id AS INT)", "'mine' AS lane"),
        str(tmp_path / "shards"),
        [2, 1],
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.columns == ["doc_id", "lane", "shard"]
    assert to_sorted_tuples(written_df.drop("lane")) == to_sorted_tuples(
        keys.select("doc_id", shard_for_key("doc_id", [2, 1]))
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(make_documents_df(spark, []), [1, 1]).isEmpty()
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError):
            shard_for_key("doc_id", weights)
