"""Test near-duplicate detection on synthetic embeddings against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthline.llm import queries
from hearthline.llm.embedding_duplicates import find_embedding_duplicates
from hearthline.llm.quantised import QuantisedVectors, iter_candidate_pairs
from tests.llm.corpus import add_conflicting_columns
from tests.support.frames import assert_same_rows, make_df
from tests.support.stages import ROWS_SHUFFLED, logged_stages

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def brute_force_duplicates(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows, strict=True))
    adjacency = (
        cosine_similarity_matrix(vectors.astype(np.float32).astype(float)) >= threshold
    ) & (labels[:, None] == labels)
    component_ids = ids
    while (
        (propagated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = propagated_ids
    return list(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids.tolist(),
            (ids == component_ids).tolist(),
        )
    )


def make_clustered_embeddings(seed: int, n_rows: int, width: int = 16) -> list[tuple]:
    """Generate clusters with cosine similarities around 0.98, a transitive chain with dissimilar ends, and exact duplicates."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(20, width))[rng.integers(20, size=n_rows)]
    vectors += rng.normal(scale=0.16, size=vectors.shape)
    angles = np.arange(30) * 0.19
    vectors[:30] = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, width - 2)]
    )
    vectors[30:60] = vectors[60]
    labels = np.where(np.arange(n_rows) < 0.7 * n_rows, 1, rng.integers(3, size=n_rows))
    return list(
        zip(
            (rng.permutation(n_rows) - 50).tolist(),
            vectors.tolist(),
            labels.tolist(),
            strict=True,
        )
    )


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_candidate_pairs_have_no_false_negatives_and_few_false_positives(width):
    rng = np.random.default_rng(width)
    vectors = rng.standard_t(3, size=(40, width))[rng.integers(40, size=2200)]
    vectors *= rng.normal(1, 0.15, size=vectors.shape)
    indices = np.arange(len(vectors))
    is_candidate = np.zeros((len(vectors),) * 2, bool)
    for pairs in iter_candidate_pairs(
        QuantisedVectors.of(vectors), indices, indices, 0.98
    ):
        is_candidate[pairs] = True
    similarities = np.triu(cosine_similarity_matrix(vectors), 1)
    assert (similarities >= 0.98).sum() > 1000 and is_candidate[
        similarities >= 0.98
    ].all()
    assert similarities[is_candidate].min() > 0.85


def test_similarity_bound_holds_for_worst_case_quantisation_error():
    # Every small component rounds to 0, so the quantised codes alone give a cosine similarity of 0.81.
    vectors = np.array([[127.0, 0.0, *[0.499] * 4000], [127.0, 92.0, *[0.499] * 4000]])
    quantised = QuantisedVectors.of(vectors)
    indices = np.arange(2)
    assert quantised.codes.dtype == np.int8 and not quantised.codes[:, 2:].any()
    assert (
        len(
            list(
                iter_candidate_pairs(
                    quantised, indices, indices, cosine_similarity_matrix(vectors)[0, 1]
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize("tile_rows", [25, 1000])
def test_duplicate_groups_match_brute_force(spark, tile_rows):
    rows = make_clustered_embeddings(1, 400)
    expected = brute_force_duplicates(rows)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 300
    assert_same_rows(
        find_embedding_duplicates(
            make_df(spark, rows, EMBEDDING_SCHEMA), tile_rows=tile_rows
        ),
        expected,
    )


def test_duplicate_groups_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("hearthline.skew.BROADCAST_MAX_ROWS", 0)
    rows = make_clustered_embeddings(2, 150)
    actual = find_embedding_duplicates(
        make_df(spark, rows, EMBEDDING_SCHEMA), 0.97, label=None, tile_rows=60
    )
    assert_same_rows(
        actual,
        brute_force_duplicates(
            [(vec_id, vector, 0) for vec_id, vector, _ in rows], 0.97
        ),
    )


def test_threshold_uses_double_precision_at_any_magnitude(spark):
    def make_vector(cosine: float, norm: float) -> list[float]:
        return [norm * cosine, norm * math.sqrt(1 - cosine**2)]

    rows = [(1, [1e300, 0.0], "a"), (2, make_vector(0.98 + 1e-12, 1e-300), "a")]
    rows += [(3, [1.0, 0.0], "b"), (4, make_vector(0.98 - 1e-12, 1.0), "b")]
    actual = find_embedding_duplicates(
        make_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label STRING")
    )
    assert_same_rows(
        actual, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    )


def test_edge_case_rows_match_reference_sql(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(1, [1.0, 2.0], 1)] * 2 + [
        (None, [2.0, 4.0], 1),
        (2, [1.0, 2.0, 0.0], 1),
        (3, [-1.0, -2.0], 1),
    ]
    rows += [(4, [1.0, 2.0], None), (5, [1.0, 2.0], None), (None, [1.0, 2.0], 2)]
    embeddings = make_df(spark, rows, EMBEDDING_SCHEMA).toArrow()
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    actual = queries.embedding_duplicate_groups(spark, str(tmp_path)).toArrow()
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(10, 24), 2, 3, 4, 5, None)
    ]
    assert_same_rows(
        actual, [*singletons, (1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False)]
    )
    expected = (
        duckdb.from_arrow(embeddings)
        .query("embeddings", queries.EMBEDDING_GROUPS_SQL)
        .to_arrow_table()
    )
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tile_rows", [750, 16_384])
def test_large_near_duplicate_cluster_is_distributed_without_shuffling_all_pairs(
    spark, tmp_path, tile_rows
):
    vectors = 1 + np.random.default_rng(3).normal(scale=0.01, size=(1500, 8))
    embeddings_df = make_df(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )
    conflicting_df = add_conflicting_columns(
        embeddings_df, "node", "tile", "width", "kept", "n_links", "vector", "key_a"
    )
    with logged_stages(spark, tmp_path / "events") as stages:
        actual = find_embedding_duplicates(
            conflicting_df, tile_rows=tile_rows
        ).toArrow()
    assert_same_rows(actual, [(n, 1499, 0, n == 0) for n in range(1500)])
    # Each vector is replicated across tasks according to its comparison workload, not once for each of its 1,499 matches.
    assert 8 * 1500 <= max(stage[ROWS_SHUFFLED] for stage in stages) <= 12 * 1500


def test_handles_empty_input_and_rejects_out_of_range_threshold(spark):
    empty_df = make_df(spark, [], EMBEDDING_SCHEMA)
    assert find_embedding_duplicates(empty_df).isEmpty()
    with pytest.raises(ValueError, match="between -1 and 1"):
        find_embedding_duplicates(empty_df, 98)
