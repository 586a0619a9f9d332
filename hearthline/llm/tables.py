"""Readers for corpus tables, each stored as a Parquet file or directory under a common root."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hearthline.llm.vocabulary import Vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``corpus_dir``.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
    (page_id, url), ``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text).
    """
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def read_vocabulary(
    name: str = DEFAULT_TOKENIZER, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Vocabulary.from_file(Path(tokenizer_dir, name))
