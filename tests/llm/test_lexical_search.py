"""Test BM25 search on synthetic texts against a brute-force reference that scores every query-document pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from hearthline.llm import queries
from hearthline.llm.batches import lengths_to_offsets
from hearthline.llm.lexical_search import Bm25, search
from hearthline.llm.norm_buckets import TopKAccumulator, SparseRows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support.frames import assert_same_rows, make_df

ITEM_SCHEMA = "item_id BIGINT, text STRING"
TEXT_SCHEMA = "doc_id BIGINT, text STRING"


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").encode().lower().decode(),
        )
    )


def reference_bm25_search(
    docs: list[tuple], items: list[tuple], k: int = 10, k1: int = 8, b: int = 75
) -> list[tuple]:
    corpus = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    doc_freqs = Counter(term for _, terms in corpus for term in terms)
    total_terms = sum(t.total() for _, t in corpus)

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 100 - b + b * doc_terms.total() * len(corpus) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + k1 * length_norm))
            for term in query_terms.elements()
            if term in doc_terms
        )

    hits = []
    for item_id, text in items:
        scored = sorted(
            (-score(count_terms(text), terms), doc_id is None, doc_id)
            for doc_id, terms in corpus
        )
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scored[:k], 1)
            if neg_score < 0
        ]
    return hits


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(matrix)
    order = np.lexsort((-matrix[rows, columns], rows))
    return SparseRows(
        lengths_to_offsets((matrix > 0).sum(axis=1)),
        columns[order],
        matrix[rows, columns][order],
    )


@pytest.mark.parametrize(
    ("seed", "highest", "k"), [(0, 2, 5), (1, 1000, 1), (2, 10**7, 10), (3, 5, 70)]
)
def test_pruning_preserves_top_k_and_ties(seed, highest, k):
    rng = np.random.default_rng(seed)
    density = rng.random((1500, 1)) ** 3
    docs = rng.integers(1, highest, (1500, 60)) * (rng.random((1500, 60)) < density)
    items = rng.integers(1, highest, (700, 60)) * (
        (rng.random((700, 60)) < 0.3) | np.eye(1, 60, dtype=bool)
    )
    ids = rng.permutation(len(docs))
    top_k = TopKAccumulator(to_sparse_rows(items), k, n_tie_breakers=1, bucket_rows=64)
    for batch in np.array_split(np.arange(len(docs)), 3):
        top_k.offer(to_sparse_rows(docs[batch]), ids[None, batch])
    scores = items @ docs.T
    expected = [
        (q, row[d], ids[d])
        for q, row in enumerate(scores)
        for d in np.lexsort((ids, -row))[:k]
        if row[d] > 0
    ]
    assert np.array_equal(top_k.entries.T, expected)
    assert (
        2 * top_k.work["scored"] < top_k.work["bounded"] < 0.8 * top_k.work["offered"]
    )


@pytest.mark.parametrize("block_terms", [150, 10_000])
def test_ranking_matches_brute_force(spark, block_terms):
    texts = (
        [generate_text(n, 5 + n % 90) for n in range(300)]
        + [generate_text(7, 12)] * 15
        + EDGE_CASE_TEXTS
    )
    docs = (
        [(500 - n, text) for n, text in enumerate(texts)]
        + [(3, "one")] * 2
        + [(None, "one"), (-(2**63), "one")]
    )
    items = list(
        enumerate(
            [
                *(generate_text(n, 12) for n in range(25)),
                *EDGE_CASE_TEXTS[:-1],
                "unheard",
                "ÉCOLE",
                "a_b ka-KA",
            ]
        )
    )
    conflicting_cols = ("score", "rank", "length", "terms", "query", "name")
    tables = add_conflicting_columns(
        make_df(spark, docs, TEXT_SCHEMA), *conflicting_cols
    ), add_conflicting_columns(
        make_df(spark, items * 2, ITEM_SCHEMA), *conflicting_cols
    )
    assert_same_rows(
        search(*tables, block_terms=block_terms), reference_bm25_search(docs, items)
    )


def test_score_matches_hand_computed_value(spark):
    # The two indexed documents have 3 terms and 1 term. The IDF of "b" is floor(1000 ln 2); the first document's length norm is 137%.
    hits_df = search(
        make_documents_df(spark, ["a B b", "a", "..."]),
        make_df(spark, [(None, "b, b")], ITEM_SCHEMA),
    )
    assert_same_rows(hits_df, [(None, 1, 0, 2 * 693 * (2 * 10**9 // (2000 + 8 * 137)))])


def test_supports_custom_parameters_and_column_names(spark):
    docs = [(n, generate_text(n, 3 + n)) for n in range(60)]
    items = [(topic, generate_text(len(topic), 9)) for topic in ("a", "bc")]
    tables = make_df(spark, docs, "page INT, body STRING"), make_df(
        spark, items, "topic STRING, ask STRING"
    )
    hits_df = search(
        *tables,
        3,
        Bm25(12, 40),
        id_col="page",
        text="body",
        query_id="topic",
        query_text="ask",
    )
    assert hits_df.columns == ["topic", "rank", "page", "score"]
    assert_same_rows(hits_df, reference_bm25_search(docs, items, 3, 12, 40))


@pytest.mark.parametrize(
    ("texts", "items"),
    [
        ([], [(1, "a")]),
        (["a"], []),
        ([None, "?"], [(1, "a")]),
        (["a"] * 600, [(1, "a")]),
    ],
)
def test_empty_inputs_and_zero_idf_terms_return_no_hits(spark, texts, items):
    assert search(
        make_documents_df(spark, texts), make_df(spark, items, ITEM_SCHEMA)
    ).isEmpty()


def test_benchmark_matches_equal_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(queries.BENCHMARK_MATCHES_SQL).to_arrow_table()
    actual = queries.benchmark_matches(spark, sample_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
