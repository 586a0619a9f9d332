"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support.frames import make_arrow_table, make_df, records

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren sut va pe dor in ul"
) -> str:
    """Generate synthetic sentences. Texts with different seeds share almost no word 5-grams."""
    rng = Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
    return " ".join(sentences)


# Covers null, blank, Unicode, control-character, repetitive and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "École école ÉCOLE no-break em\x85next\x1cfile",
    "nul\x00inside nul\x00inside a\x00 a",
    "😀 汉字没有空格 👨\u200d👩\u200d👧 é",
    "a b c a b c a b d\nsame\n \nsame\nsame\r\n \nsame",
    "#*$%&|<> !? 12 345",
    "echo " * 300,
    "x" * 70_000,
    generate_text(99, 60_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": f"s{doc_id % 3}",
            "n_chars": text and len(text) or 0,
        }
        for doc_id, text in enumerate(texts)
    ]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    return make_df(spark, make_document_rows(texts), DOCUMENT_SCHEMA)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, each set to the literal ``mine``."""
    return df.withColumns(
        dict.fromkeys(["fields", "record", "id", *names], lit("mine"))
    )


def by_id(df: DataFrame) -> list[dict]:
    return sorted(records(df), key=lambda row: (row["doc_id"] is None, row["doc_id"]))


def write_corpus(
    output_dir: Path, documents: list[dict], labels: Iterable[dict] = ()
) -> str:
    for name, rows, schema in (
        ("documents", documents, DOCUMENT_SCHEMA),
        ("labels", labels, LABEL_SCHEMA),
    ):
        pq.write_table(
            make_arrow_table(rows, StructType.fromDDL(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
