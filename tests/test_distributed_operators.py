"""Check that distributed row numbering, running totals and salted joins match their single-task equivalents."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from hearthline.errors import LinkError, SummaryTooLargeError
from hearthline.execution import collect_summary
from hearthline.key_list import KeyList
from hearthline.operators.ordering import with_sequential_id, zip_by_order
from hearthline.operators.quantiles import (
    dollar_bracket,
    replicate_medians,
    weight_distribution,
)
from hearthline.operators.tabulation import frequency, histogram
from hearthline.skew import (
    broadcast_if_small,
    find_hot_keys,
    join_lookup,
    repeat_rows,
    salted_join,
)
from tests.support.frames import (
    assert_same_rows,
    make_df,
    physical_plan,
    to_sorted_tuples,
)


def test_sequential_ids_follow_sort_order_across_partitions(spark):
    words = [f"{number:x}é" for number in Random(0).sample(range(10**6), 500)]
    numbered_df = with_sequential_id(
        make_df(spark, [(word,) for word in words], "word STRING"),
        ["word"],
        "id",
        start=7,
    )
    assert sorted(numbered_df.collect()) == list(enumerate(sorted(words), start=7))
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1


def test_zip_by_order_logs_or_raises_on_row_count_mismatch(spark, caplog):
    left_df = make_df(spark, [(3,), (1,), (2,)], "a INT")
    right_df = make_df(spark, [("y",), ("x",)], "b STRING")
    assert to_sorted_tuples(zip_by_order(left_df, right_df, ["a"], ["b"])) == [
        (1, 1, "x"),
        (2, 2, "y"),
        (3, 3, None),
    ]
    assert "3 and 2 rows" in caplog.text
    with pytest.raises(LinkError, match="3 and 2 rows"):
        zip_by_order(left_df, right_df, ["a"], ["b"], strict=True)


@pytest.mark.parametrize("bracket", [None, dollar_bracket])
def test_weight_distribution_matches_brute_force(spark, bracket):
    rng = Random(1)
    values = (
        [0] * 100 + [-(2**63), 2**63 - 1] + [rng.randint(-50, 5000) for _ in range(200)]
    )
    rows = [(rng.choice("aab"), value, rng.randint(1, 9)) for value in values]

    def get_weights(group, predicate):
        return [
            weight for name, value, weight in rows if name == group and predicate(value)
        ]

    expected = [
        (
            group,
            value,
            len(weights),
            sum(weights),
            sum(get_weights(group, value.__gt__)),
            sum(get_weights(group, lambda _: True)),
        )
        for group, value in {row[:2] for row in rows}
        for weights in [get_weights(group, value.__eq__)]
    ]
    df = make_df(spark, rows, "name STRING, x BIGINT, w INT")
    assert_same_rows(weight_distribution(df, ["name"], "x", "w", bracket), expected)


def test_replicate_median_uses_first_half_total_crossing_with_negative_weights(spark):
    rng = Random(2)
    amounts = sorted(rng.sample(range(-300, 3000), 120))
    weights = [[rng.randint(-20, 22) for _ in range(81)] for _ in amounts]
    expected = []
    for replicate, replicate_weights in enumerate(zip(*weights, strict=True)):
        running_totals = zip(amounts, accumulate(replicate_weights), strict=True)
        crossings = [
            amount
            for amount, running_total in running_totals
            if 2 * running_total >= sum(replicate_weights)
        ]
        if sum(replicate_weights) > 0:
            expected.append((1, replicate, len(amounts), crossings[0]))
    assert 40 < len(expected) < 81

    rows = [(1, *row) for row in zip(amounts, weights, strict=True)]
    persons_df = make_df(spark, rows, "st INT, x BIGINT, weights ARRAY<INT>")
    assert_same_rows(replicate_medians(persons_df, ["st"], "x"), expected)


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    lookup_df = (
        spark.range(-1, 4000).selectExpr("id AS key", "id * 2 AS value").hint("merge")
    )
    assert find_hot_keys(skewed_df, "key", min_rows=500) == {
        -1: pytest.approx(2000, rel=0.25)
    }

    joined_df = salted_join(skewed_df, lookup_df, ["key"], spread_by="id", min_rows=500)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    key_counts_df = (
        joined_df.select("key", spark_partition_id().alias("task"))
        .groupBy("key", "task")
        .count()
    )
    assert key_counts_df.agg(F.max("count")).first()[0] < 1200


def test_join_lookup_distributes_hot_string_key_above_broadcast_limit(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS key"
    )
    lookup_df = make_df(spark, [("hot", 1), ("1", 2)], "key STRING, value INT")
    joined_df = join_lookup(
        skewed_df, lookup_df, ["key"], spread_by="*", how="inner", max_rows=1
    )
    partition_sizes = [
        n
        for _, n in joined_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 30_001 and max(partition_sizes) < 20_000


def test_lookup_is_broadcast_only_within_row_limit(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    assert "BroadcastHashJoin" in physical_plan(
        df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    assert "Broadcast" not in physical_plan(
        df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    )


@pytest.mark.parametrize("limits", [{}, {"BROADCAST_MAX_IDS": 0, "MAX_RANGE_KEYS": 0}])
def test_key_list_returns_same_rows_across_filter_strategies(
    spark, monkeypatch, limits
):
    monkeypatch.setattr("hearthline.skew.MAX_BLOOM_WORDS", 8)
    for name, value in limits.items():
        monkeypatch.setattr(f"hearthline.key_list.{name}", value)
    keys = sorted((key,) for key in Random(3).sample(range(-500, 500), 100))
    key_list = KeyList(make_df(spark, [*keys, *keys, (None,)], "id BIGINT"), "id")
    df = spark.range(-600, 600)
    assert (
        sorted(key_list.keep(df).collect())
        == sorted(key_list.seek(df).collect())
        == keys
    )
    assert (
        set(keys) <= set(key_list.sift(df).collect())
        and key_list.sift(df).count() < 300
    )


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    repeated_df = repeat_rows(
        make_df(spark, [("once", 1), ("hot", 95_000)], "line STRING, n BIGINT"), "n"
    )
    grouped = repeated_df.withColumn("task", spark_partition_id()).groupBy("line")
    assert to_sorted_tuples(grouped.agg(count("*"), count_distinct("task") > 1)) == [
        ("hot", 95_000, True),
        ("once", 1, False),
    ]


def test_oversized_summary_raises_instead_of_truncating(spark):
    assert len(collect_summary(spark.range(5), 5, "rows")) == 5
    with pytest.raises(SummaryTooLargeError):
        collect_summary(spark.range(6), 5, "rows")


def test_histogram_edges_and_degenerate_ranges(spark):
    def compute_bins(*values):
        return to_sorted_tuples(
            histogram(
                make_df(spark, [(value,) for value in values], "x INT"), "x", bins=3
            ).drop("weight")
        )

    assert compute_bins(-3, 0, 6, 6, None) == [
        (1, -3.0, 0.0, 1),
        (2, 0.0, 3.0, 1),
        (3, 3.0, 6.0, 2),
    ]
    assert compute_bins(0, 9) == [(1, 0.0, 3.0, 1), (2, 3.0, 6.0, 0), (3, 6.0, 9.0, 1)]
    assert compute_bins(4, 4) == [(1, 4.0, 4.0, 2)]
    assert compute_bins(None) == []


def test_frequency_keeps_or_drops_null(spark):
    df = make_df(spark, [(1,), (1,), (None,)], "x INT")
    assert to_sorted_tuples(frequency(df, ["x"])) == [(1, 2), (None, 1)]
    assert to_sorted_tuples(frequency(df, ["x"], drop_null=True)) == [(1, 2)]
