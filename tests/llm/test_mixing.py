from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from hearthline.llm.mixing import (
    Mixture,
    mix_corpus,
    compute_source_targets,
    with_copy_counts,
)
from hearthline.llm.sampling import uniform
from tests.llm.corpus import by_id, add_conflicting_columns, split_words
from tests.support.frames import make_df, records

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    mixture = Mixture(
        {"tiny": 5, "small": 2, "large": 1, None: 1}, budget=1.5, max_copies=2
    )
    sizes = {"tiny": 10, "small": 290, "large": 400, None: 300, "unwanted": 0}
    assert compute_source_targets(sizes, mixture) == {
        "tiny": 20,
        "small": 580,
        "large": 450,
        None: 450,
        "unwanted": 0,
    }


def test_each_source_is_within_half_a_document_of_its_target(spark):
    rng = Random(0)
    rows = [
        (n, rng.choice(["hot", "hot", "b", "c", None]), "w " * rng.randint(1, 60))
        for n in range(900)
    ]
    rows += [
        (900, "b", None),
        (901, "c", ""),
        (902, "blank", " "),
        (None, "c", "w w"),
        (903, "unlisted", "w"),
    ]
    docs = add_conflicting_columns(
        make_df(spark, rows, SCHEMA), "size", "plan", "unit", "copies"
    )
    mixture = Mixture(
        {"hot": 1, "b": 9, "c": 1, None: 1.2, "blank": 1}, budget=1.2, max_copies=2
    )
    allocations = records(with_copy_counts(docs, mixture))
    assert len(allocations) == len(rows) and {row["copies"] for row in allocations} == {
        0,
        1,
        2,
    }
    for source in {row[1] for row in rows}:
        source_rows = [row for row in allocations if row["source"] == source]
        assert source_rows[0]["source_size"] == sum(
            len(split_words(row["text"])) for row in source_rows
        )
        assert (
            abs(
                sum(row["size"] * row["copies"] for row in source_rows)
                - source_rows[0]["target"]
            )
            <= 30
        )

    mixed_df = mix_corpus(docs.repartition(5), mixture)
    assert mixed_df.columns == docs.columns
    copy_counts = Counter((row["doc_id"], row["copies"]) for row in records(mixed_df))
    assert copy_counts == {
        (row["doc_id"], "mine"): row["copies"] for row in allocations if row["copies"]
    }


def test_fixed_size_sample_selects_lowest_pareto_ranks(spark):
    docs = spark.range(3010).selectExpr(
        "id AS doc_id",
        "'s' AS source",
        "'w' AS text",
        "if(id < 10, 1024, if(id < 1010, 4, 1)) AS p",
    )
    mixture = Mixture({"s": 1}, budget=910 / 3010, priority="p", fixed="documents")
    allocations = by_id(
        with_copy_counts(docs.withColumn("u", uniform("doc_id", seed="mix-0")), mixture)
    )
    inclusion_probs = {1024: 1.0, 4: 0.6, 1: 0.15}

    def pareto_rank(row):
        return (
            row["u"]
            / (1 - row["u"])
            * (1 - inclusion_probs[row["p"]])
            / inclusion_probs[row["p"]]
        )

    sampled = [row for row in allocations if row["copies"]]
    assert [row["doc_id"] for row in sampled] == sorted(
        row["doc_id"] for row in sorted(allocations, key=pareto_rank)[:910]
    )
    assert Counter(row["p"] for row in sampled) == pytest.approx(
        {1024: 10, 4: 600, 1: 300}, rel=0.09
    )


def test_duplicate_rows_are_sampled_together_and_empty_input_returns_no_rows(spark):
    rows = [(n, "s", "a b c") for n in range(40)] * 2
    copy_counts = Counter(
        row["doc_id"]
        for row in records(
            mix_corpus(make_df(spark, rows, SCHEMA), Mixture({"s": 1}, budget=0.5))
        )
    )
    assert list(copy_counts.values()) == [2] * 20
    assert mix_corpus(make_df(spark, [], SCHEMA), Mixture({})).isEmpty()
