"""Test the built-in queries and the corpus pipeline on realistic, edge-case and empty tables."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from functools import partial
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hearthline.execution import run_concurrently
from hearthline.llm import queries
from hearthline.llm.tables import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_document_rows,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support.frames import assert_same_rows, physical_plan

QUERIES = [
    queries.quality_verdicts,
    queries.token_digests,
    queries.shard_assignment,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.importance_sample,
    queries.personal_data_spans,
    queries.language_predictions,
]
# A fictitious email address.
CONTACT = "a.b@example.org"


def run_all(spark, data_dir: str) -> dict[str, list[dict]]:
    results = run_concurrently(
        spark,
        *(
            partial(lambda query: by_id(query(spark, data_dir)), query)
            for query in QUERIES
        ),
    )
    return {query.__name__: rows for query, rows in zip(QUERIES, results, strict=True)}


def test_queries_return_one_row_per_edge_case_document(spark, tmp_path):
    rows = make_document_rows([CONTACT, *EDGE_CASE_TEXTS])
    rows += [rows[4], {"doc_id": 50}, {"text": "no id"}]
    results = run_all(
        spark,
        write_corpus(tmp_path, rows, [{"doc_id": 4, "quality": 1}, {"doc_id": 5}]),
    )
    assert {len(query_rows) for query_rows in results.values()} == {len(rows)}

    ids = read_vocabulary().encode(CONTACT.encode())
    empty_digest = sha256().hexdigest()
    assert [tuple(row.values()) for row in results["token_digests"][:2]] == [
        (
            0,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(CONTACT.encode()).hexdigest(),
        ),
        (1, 0, empty_digest, empty_digest),
    ]
    assert [tuple(row.values()) for row in results["personal_data_spans"][:2]] == [
        (0, 1, 0, 0, 0, sha256(b"email:0:15").hexdigest(), "email:0:15"),
        (1, 0, 0, 0, 0, empty_digest, ""),
    ]
    shards = results["shard_assignment"]
    assert [(row["size"], row["text_crc32"]) for row in shards[:2]] == [
        (16, zlib.crc32(CONTACT.encode())),
        (1, 0),
    ]
    assert all(row["grown_shard"] in (row["shard"], 16) for row in shards)
    targets = {row["source"]: row["target"] for row in results["source_mix"]}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(len(split_words(row.get("text"))) for row in rows)
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    results, encoded_df = run_concurrently(
        spark,
        lambda: run_all(spark, data_dir),
        lambda: corpus_pipeline.run(spark, data_dir),
    )
    assert not any(results.values()) and encoded_df.isEmpty()


def test_encoding_and_decoding_share_one_python_worker(spark, tmp_path):
    plan = physical_plan(
        queries.token_digests(
            spark, write_corpus(tmp_path, make_document_rows(["text"]))
        )
    )
    assert (
        plan.count("encode_texts(")
        == plan.count("round_trip(")
        == plan.count("round_trip(encode_texts(")
        > 0
    )


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    actual = queries.near_duplicate_groups(spark, sample_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_language_classifier_trains_without_label_leakage(spark, sample_dir, tmp_path):
    rows = by_id(pq.read_table(f"{sample_dir}/documents.parquet"))
    holdout_mask = [zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1 for row in rows]
    masked_rows = [
        row | {"lang": "leak"} if is_holdout else row
        for row, is_holdout in zip(rows, holdout_mask, strict=True)
    ]
    predictions = by_id(
        queries.language_predictions(spark, write_corpus(tmp_path, masked_rows))
    )
    assert [row["held_out"] for row in predictions] == holdout_mask and "leak" not in {
        row["lang_pred"] for row in predictions
    }
    is_correct = [
        row["lang_pred"] == expected["lang"]
        for row, expected in zip(predictions, rows, strict=True)
        if row["held_out"]
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [generate_text(n, 90) for n in range(60)]
    noisy_texts = [generate_text(n, 90).replace(" ", "### ") for n in range(60, 80)]
    rows = make_document_rows(
        [
            *clean_texts,
            *noisy_texts,
            clean_texts[0] + " more",
            f"{generate_text(81, 90)} {CONTACT}",
            *EDGE_CASE_TEXTS,
        ]
    )
    rows += [rows[1], {"doc_id": 200, "text": generate_text(200, 90)}]
    labels = [{"doc_id": n, "quality": int(n < 60)} for n in range(20, 76)]
    data_dir = write_corpus(tmp_path, rows, labels)
    table = pq.read_table(tmp_path / "documents.parquet")
    for name in ("kept", "size", "copies", "spans", "record", "id"):
        table = table.append_column(name, pa.array(["mine"] * len(rows)))
    pq.write_table(table, tmp_path / "documents.parquet")

    encoded = by_id(corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")))
    stage_outputs = [
        pq.read_table(path) for path in sorted((tmp_path / "out").iterdir())
    ]
    assert [stage.column_names for stage in stage_outputs[:-1]] == [
        table.column_names
    ] * 4
    filtered, deduplicated, masked, mixed = map(by_id, stage_outputs[:-1])
    long_doc_id = 81 + len(EDGE_CASE_TEXTS)
    assert [row["doc_id"] for row in filtered] == [
        0,
        1,
        *range(1, 60),
        80,
        81,
        long_doc_id,
        200,
    ]
    assert [row["doc_id"] for row in deduplicated] == [*range(60), 81, long_doc_id, 200]
    (changed_row,) = [row for row in masked if row not in deduplicated]
    assert changed_row["text"] == f"{generate_text(81, 90)} <EMAIL>" and changed_row[
        "n_chars"
    ] == len(changed_row["text"])
    assert set(Counter(row["doc_id"] for row in mixed).values()) == {1, 2} and all(
        row in masked for row in mixed
    )
    decoded = read_vocabulary().decode(
        pa.array([row["ids"] for row in encoded], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [row["text"] for row in mixed]
