from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr

from hearthline.llm.fingerprints import (
    fingerprint_to_hex,
    downsample_sketch,
    containment,
    corpus_containment,
    fingerprint,
    fingerprint_similarity,
    merge_sketches,
    jaccard_similarity,
    sketch,
)
from hearthline.llm.queries import similarity_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    shingles_of,
    add_conflicting_columns,
)
from tests.support.frames import make_df, to_sorted_tuples


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    sketches_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"all": sketch("text", scale=1), "some": sketch("text", scale=8)}
    )
    rows = by_id(
        sketches_df.withColumns(
            {
                "coarse": downsample_sketch("all", 8),
                "spelt": fingerprint_to_hex(fingerprint("text", 8)),
            }
        )
    )
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        assert len(row["all"]) == len(shingles_of(text))
        assert (
            row["some"]
            == row["coarse"]
            == sorted(value for value in row["all"] if value < 2**60)
        )
        assert [
            int(value, 16)
            for value in row["spelt"].partition(":")[2].split(",")
            if value
        ] == row["some"]
    assert rows[3]["all"] == rows[4]["all"]


def test_fingerprints_share_one_threshold_and_empty_sketches_match_only_for_equal_texts(
    spark,
):
    texts = [*EDGE_CASE_TEXTS[3:], *(generate_text(n, n % 9 + 1) for n in range(40))]
    columns = {
        "own": fingerprint("text"),
        "spaced": fingerprint(expr("' ' || text")),
        "sketch": sketch("text"),
    }
    columns["other"] = fingerprint(expr("replace('?' || text, ' ', '? ')"))
    fingerprints_df = make_documents_df(spark, texts).withColumns(columns)
    rows = by_id(
        fingerprints_df.withColumns(
            {
                name: fingerprint_similarity(col("own"), col(name))
                for name in ("spaced", "other")
            }
        )
    )
    assert (
        fingerprints_df.where("size(own.sketch) + size(other.sketch) = 0").count() > 5
    )
    assert all(
        (row["own"]["sketch"], row["spaced"], row["other"]) == (row["sketch"], 1.0, 0.0)
        for row in rows
    )


def test_excerpt_has_high_containment_but_low_jaccard_similarity(spark):
    excerpt = generate_text(1, 800)
    half_overlapping = generate_text(1, 400) + " " + generate_text(2, 400)
    document = f"{generate_text(3, 40_000)} {excerpt} {generate_text(4, 40_000)}"
    rows = [
        (0, excerpt, document),
        (1, half_overlapping, document),
        (2, None, document),
        (3, "", None),
    ]
    pairs_df = make_df(spark, rows, "n INT, a STRING, b STRING")
    sketches_df = pairs_df.select("n", sketch("a").alias("a"), sketch("b").alias("b"))
    assert to_sorted_tuples(
        sketches_df.select("n", containment("a", "b"), jaccard_similarity("a", "b"))
    ) == [
        (0, 1.0, pytest.approx(0.01, abs=0.004)),
        (1, pytest.approx(0.5, abs=0.15), pytest.approx(0.005, abs=0.003)),
        (2, None, 0.0),
        (3, None, None),
    ]


def test_merged_sketches_contain_text_spanning_multiple_documents(spark):
    def make_sketches_df(texts):
        return add_conflicting_columns(
            make_documents_df(spark, texts), "hash", "found"
        ).withColumn("sketch", sketch("text"))

    first = generate_text(1, 900)
    second = generate_text(2, 900)
    queries_df = make_sketches_df([f"{first} {second}", generate_text(3, 900), None])
    actual = corpus_containment(
        queries_df.union(queries_df),
        merge_sketches(make_sketches_df([first, first, second, None])),
    )
    assert to_sorted_tuples(actual) == [
        (0, pytest.approx(1, abs=0.02)),
        (1, 0.0),
        (2, None),
    ]
    assert to_sorted_tuples(
        corpus_containment(queries_df, merge_sketches(make_sketches_df([])))
    ) == [(0, 0.0), (1, 0.0), (2, None)]


def test_similarity_report_estimates_shingle_jaccard_similarity(spark):
    pairs = [
        (
            f"{generate_text(1, 3000)} {generate_text(2, n)}",
            f"{generate_text(1, 3000)} {generate_text(3, n)}",
        )
        for n in (0, 500, 4000)
    ]
    rows = [
        (n, text, edited, generate_text(4, 50))
        for n, (text, edited) in enumerate([*pairs, (None, None)])
    ]
    versions_df = make_df(
        spark, rows, "doc_id BIGINT, text STRING, edited_text STRING, next_text STRING"
    )
    *report_rows, null_text_row = by_id(
        similarity_report(add_conflicting_columns(versions_df, "own", "n_chars"))
    )
    for row, (text, edited) in zip(report_rows, pairs, strict=True):
        shingles = shingles_of(text)
        edited_shingles = shingles_of(edited)
        assert row["near_edited"] == pytest.approx(
            len(shingles & edited_shingles) / len(shingles | edited_shingles), abs=0.04
        )
        assert (row["n_chars"], row["near_next"]) == (len(text), 0.0)
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (text == edited)
    assert (
        null_text_row["n_chars"],
        null_text_row["near_edited"],
        null_text_row["near_next"],
    ) == (0, 1.0, 0.0)
