"""Corpus preprocessing pipeline: quality filtering, deduplication, PII redaction, source mixing and tokenization.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``. Each stage is written to shared storage as Parquet and
read back, which truncates the lineage so that losing an executor does not recompute earlier stages. Every stage except
the last preserves its input columns, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when, xxhash64

from hearthline.execution import new_scratch_path
from hearthline.llm import bpe, mixing, near_duplicates, pii, quality_rules
from hearthline.llm.columns import unique_column_name
from hearthline.llm.queries import standard_mixture, standard_tagger
from hearthline.llm.tables import read_table, read_vocabulary
from hearthline.session import build_session
from hearthline.sources.tables import save_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Text is never truncated, duplicate rows get the same result, and other columns pass through unchanged.
    """
    model = quality_rules.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.filter_by_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Documents with no words are always kept."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows with no PII or no text are unchanged.

    Text is never truncated, duplicate rows are preserved, and other columns pass through unchanged.
    """
    hash_col = unique_column_name(docs, "text_hash")
    masked = pii.redact(
        docs.withColumn(hash_col, xxhash64("text")), standard_tagger(docs)
    )
    n_chars = when(xxhash64("text") == col(hash_col), col("n_chars")).otherwise(
        length("text")
    )
    return masked.withColumn("n_chars", n_chars).drop(hash_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mixture, emitting each row 0, 1 or 2 times. Copies keep the original ID."""
    return mixing.mix_corpus(docs, standard_mixture(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``ids`` and ``n_tokens``. Null text produces no tokens.

    Text is never truncated, duplicate rows are preserved, and existing columns with the same names are overwritten.
    """
    encoded = bpe.encode(docs, read_vocabulary())
    return encoded.withColumn("n_tokens", size("ids").cast("bigint")).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each under ``output_dir`` or a scratch directory."""
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        docs = save_table(
            stage(spark, docs, sf_dir), f"{base_dir}/{stage_number}-{name}"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder that gets one new Parquet folder per stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
