"""Test that operators pass extra columns through unchanged, regardless of name or type."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from hearthline.llm import language, sharding
from hearthline.llm.tables import read_table
from tests.llm.corpus import by_id, make_document_rows, generate_text, write_corpus

INTERNAL_COLUMN_NAMES = (
    "ID Record _record fields Kept n node root row row_a set_a count first verdict stays text_hash spans n_words unit"
    " plan size target copies draw priority level value weight slice position number tie lane window _salt bloom_word"
)
COLUMN_NAMES = [
    *INTERNAL_COLUMN_NAMES.split(),
    "meta.url",
    "back`tick",
    "two words",
    "text.length",
    "*x",
]
EXTRA_COLUMNS = dict.fromkeys(COLUMN_NAMES, "mine") | {"tags": [("key", 1)]}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = make_document_rows([generate_text(n % 7, 60) for n in range(8)])
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [*rows, rows[1]],
        [{"doc_id": 0, "quality": 1}],
    )


@pytest.fixture
def docs(spark, folder):
    extra_columns = [lit("mine").alias(name) for name in COLUMN_NAMES]
    return read_table(spark, folder, "documents").select(
        "*", *extra_columns, expr("map('key', 1) AS tags")
    )


def assert_extra_columns_preserved(result_df):
    rows = by_id(result_df)
    assert rows and all(
        {name: row[name] for name in EXTRA_COLUMNS} == EXTRA_COLUMNS for row in rows
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_pipeline_stages_preserve_extra_columns(spark, docs, folder, stage):
    assert_extra_columns_preserved(
        dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    )


def test_sharding_preserves_extra_columns(spark, docs, tmp_path):
    assert_extra_columns_preserved(sharding.assign_shards(docs, [1, 2]))
    sharding.write_shards(docs, str(tmp_path / "shards"), [1, 2])
    assert_extra_columns_preserved(spark.read.parquet(str(tmp_path / "shards")))


def test_language_identification_preserves_extra_columns(docs):
    assert_extra_columns_preserved(
        language.identify_language(docs, language.fit_language_model(docs, steps=1))
    )
