from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pytest

from hearthline.llm.batches import TextBlock
from hearthline.llm.importance import (
    ImportanceModel,
    fit_importance,
    sample_target_documents,
    resample,
)
from hearthline.llm.ngrams import hash_words
from hearthline.llm.sampling import uniform
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support.frames import physical_plan, to_sorted_tuples


def test_log_weights_match_ngram_count_likelihood_ratio(spark):
    target = ["a b a", "b c"]
    raw = ["a b a", "b c", "d d d a", None]

    def extract_ngrams(text):
        return [*split_words(text), *pairwise(split_words(text))]

    target_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (target, raw)
    )

    def log_ratio(ngram, buckets=2**12):
        raw_probability = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return log(
            (target_counts[ngram] + buckets * raw_probability)
            / (target_counts.total() + buckets)
            / raw_probability
        )

    model = fit_importance(
        make_documents_df(spark, target), make_documents_df(spark, raw), bits=12
    )
    expected = [sum(map(log_ratio, extract_ngrams(text))) for text in raw[:3]]
    assert model.log_weights(TextBlock.of(raw)).tolist() == pytest.approx(
        [*expected, -np.inf]
    )


def test_resample_keeps_unseen_documents_similar_to_target(spark):
    raw = make_documents_df(
        spark,
        [
            generate_text(n, 150) if n % 2 else generate_text(n, 150, "zz qx ### wy")
            for n in range(100)
        ],
    )
    model = fit_importance(
        make_documents_df(spark, [generate_text(n, 150) for n in range(100, 200)]), raw
    )
    assert [row["kept"] for row in by_id(resample(raw, model, k=50))] == [
        False,
        True,
    ] * 50


def test_documents_are_sampled_in_proportion_to_weight(spark):
    log_ratios = np.zeros(2**8)
    log_ratios[hash_words(TextBlock.of(["heavy"])).buckets(8)] = log(3)
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'heavy', 'light') AS text"
    )
    sampled_parities = [
        row.doc_id % 2
        for row in resample(docs, ImportanceModel(log_ratios), k=1000)
        .where("kept")
        .collect()
    ]
    assert len(sampled_parities) == 1000 and sampled_parities.count(0) == pytest.approx(
        750, abs=45
    )


def test_edge_case_and_duplicate_rows_get_consecutive_ranks(spark):
    docs = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "rank", "order", "row"
    )
    empty_df = make_documents_df(spark, [])
    model = fit_importance(empty_df, docs)
    assert np.allclose(model.log_ratios, 0)
    ranked = by_id(resample(docs.union(docs), model, k=5))
    assert sorted(row["rank"] for row in ranked) == list(
        range(1, 2 * len(EDGE_CASE_TEXTS) + 1)
    )
    assert sum(row["kept"] for row in ranked) == 5
    assert min(row["rank"] for row in ranked[:6]) == len(ranked) - 5
    assert resample(empty_df, fit_importance(empty_df, empty_df), k=3).isEmpty()


def test_resample_matches_reference_gumbel_top_k(spark):
    texts = [generate_text(n, 3) for n in range(300)]
    docs = make_documents_df(spark, texts)
    model = ImportanceModel(np.random.default_rng(0).normal(size=2**8))
    draws = [
        row["draw"]
        for row in by_id(docs.withColumn("draw", uniform("doc_id", seed="gumbel-0")))
    ]
    gumbel_keys = model.log_weights(TextBlock.of(texts)) - np.log(-np.log(draws))
    expected_ids = sorted(range(len(texts)), key=lambda n: -gumbel_keys[n])[:40]
    assert [
        row.doc_id
        for row in resample(docs, model, k=40).where("kept").orderBy("rank").collect()
    ] == expected_ids


def test_target_is_bounded_sample_of_good_documents_without_shuffling_text(spark):
    docs = make_documents_df(spark, ["text"] * 100)
    good_ids_df = spark.range(0, 100, 2).toDF("doc_id")
    target_df = sample_target_documents(
        docs, good_ids_df.union(good_ids_df), max_documents=20
    )
    assert [doc_id % 2 for doc_id, *_ in to_sorted_tuples(target_df)] == [0] * 20
    assert (
        "hashpartitioning" not in physical_plan(target_df)
        and sample_target_documents(docs, good_ids_df).count() == 50
    )
