from __future__ import annotations

from itertools import combinations, pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from hearthline.llm import near_duplicates
from hearthline.llm.components import connected_components
from hearthline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from hearthline.llm.ngrams import Hashes
from hearthline.llm.similarity_sketch import (
    compute_lsh_band_keys,
    compute_similarity_sketches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    shingles_of,
    add_conflicting_columns,
)
from tests.support.frames import make_df, to_sorted_tuples
from tests.support.stages import MAX_TASK_SHUFFLE_ROWS, ROWS_SHUFFLED, logged_stages


def brute_force(texts: list[str | None]) -> list[tuple]:
    shingles, component_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "edit"
    return " ".join(words)


def get_duplicate_groups(spark, texts, config=SimilarityConfig()) -> list[tuple]:
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "n", "node", "kept", "bands"
    )
    return [tuple(row.values()) for row in by_id(find_near_duplicates(docs, config))]


def test_groups_match_brute_force_on_edge_cases_chains_and_threshold_boundary(spark):
    distinct_words = [f"w{n}" for n in range(200)]
    boundary_texts = [" ".join(distinct_words[:n]) for n in (34, 44, 58)]
    chain = [
        " ".join(generate_text(1, 400).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        *boundary_texts,
        *Random(0).sample(chain, 20),
    ]
    assert get_duplicate_groups(spark, texts) == brute_force(texts)


@pytest.mark.parametrize(("broadcast_limit", "loose_tiles"), [(200_000, 1), (0, 100)])
def test_groups_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, broadcast_limit, loose_tiles
):
    monkeypatch.setattr("hearthline.skew.BROADCAST_MAX_ROWS", broadcast_limit)
    rng = Random(1)
    original = generate_text(1, 70)
    shared_passage = generate_text(2, 80)
    texts = [apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(150)]
    texts += [
        f"{generate_text(n, rng.randint(5, 40))} {shared_passage}"
        for n in range(10, 110)
    ] + [generate_text(3, 50)] * 100
    with patch.object(
        near_duplicates, "_loose_against_all", wraps=near_duplicates._loose_against_all
    ) as fallback_spy:
        assert get_duplicate_groups(
            spark, texts, SimilarityConfig(tile_texts=12, loose_tiles=loose_tiles)
        ) == brute_force(texts)
    assert fallback_spy.called


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (None, text),
        (None, other_text),
        (3, None),
        (4, None),
        (5, "alone"),
    ]
    docs = add_conflicting_columns(
        make_df(spark, rows, "doc_id BIGINT, text STRING"), "verdict", "row_a"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (1, text),
        (3, None),
        (4, None),
        (5, "alone"),
        (None, other_text),
    ]


def test_above_broadcast_limit_shuffles_only_candidates_and_avoids_skew(
    spark, tmp_path
):
    mostly_unique_df = spark.range(1, 40_001).selectExpr(
        "id AS doc_id", "'text ' || least(id, 39000) AS text"
    )
    docs = mostly_unique_df.union(
        spark.range(0, 24_000, numPartitions=12).selectExpr(
            "0L", "'one row, many times'"
        )
    )
    with patch("hearthline.skew.BROADCAST_MAX_ROWS", 500):
        deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(bands=1))
    with logged_stages(spark, tmp_path / "events") as stages:
        assert sorted(deduplicated_df.toArrow()["doc_id"].to_pylist()) == list(
            range(39_001)
        )
    assert max(stage[ROWS_SHUFFLED] for stage in stages) < 24_000 + 1000 + 800
    assert max(stage[MAX_TASK_SHUFFLE_ROWS] for stage in stages) < 24_000 * 0.7


@pytest.mark.parametrize("edges_per_part", [1000, 25])
def test_connected_components_of_path_and_star_graphs(spark, edges_per_part):
    path = Random(2).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((150, neighbor) for neighbor in range(100, 200)),
        (300, 300),
    ]
    roots = dict(
        connected_components(
            make_df(spark, edges, "node BIGINT, root BIGINT"), edges_per_part
        ).collect()
    )
    assert roots == dict.fromkeys(range(60), 0) | dict.fromkeys(
        range(100, 200), 100
    ) | {300: 300}


@pytest.mark.parametrize("size", [4, 40, 1000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    elements = (
        np.random.default_rng(size).integers(0, 2**63, (500, size)).astype(np.uint64)
    )
    full_sketches, subset_sketches = (
        compute_similarity_sketches(
            Hashes(rows.ravel(), np.repeat(np.arange(500), rows.shape[1]), 500), 160
        )
        for rows in (elements, elements[:, : 3 * size // 4])
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert full_sketches.max() < 2**64 - 1
    assert (
        estimates.mean() == pytest.approx(0.75, abs=0.01)
        and estimates.std() < 1.1 * (0.75 * 0.25 / 160) ** 0.5
    )
    assert (
        (
            compute_lsh_band_keys(full_sketches, 4)
            == compute_lsh_band_keys(subset_sketches, 4)
        )
        .any(axis=1)
        .all()
    )
