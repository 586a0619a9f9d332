"""Scaled (FracMinHash) sketches, which retain every shingle hash in the lowest ``1 / scale`` of the hash range.

Fixed-size sketches estimate containment poorly when one text is much shorter than the other. A scaled sketch grows with
the text and samples shingles consistently across texts, so an excerpt's sketch is a subset of its document's sketch,
and a corpus's sketch is the union of its documents' sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    lit,
    size,
    transform,
    try_divide,
)

from hearthline.llm.batches import TextBlock, list_array, make_text_udf
from hearthline.llm.ngrams import Hashes, hash_shingles
from hearthline.llm.similarity_sketch import hash_sets
from hearthline.skew import salted_join

DEFAULT_SCALE = 4
SHINGLE_WORDS = 5


def sketch(
    text_col: Column | str,
    scale: int = DEFAULT_SCALE,
    shingle_size: int = SHINGLE_WORDS,
) -> Column:
    """Return a text's retained 63-bit shingle hashes, sorted ascending: about one in ``scale`` distinct shingles.

    The sketch is empty for null texts and texts without words, and may be empty for those not much over ``scale`` words.
    """
    max_hash = _max_hash(scale)
    return make_text_udf(
        lambda block: _build_sketches(hash_shingles(block, shingle_size), max_hash),
        "array<bigint>",
    )(text_col)


def fingerprint(
    text_col: Column | str,
    scale: int = DEFAULT_SCALE,
    shingle_size: int = SHINGLE_WORDS,
) -> Column:
    """Return a text's :func:`sketch` and a shingle ``checksum`` that distinguishes texts with empty sketches."""
    max_hash = _max_hash(scale)

    def compute_fingerprints(block: TextBlock) -> dict:
        shingle_hashes = hash_shingles(block, shingle_size)
        return {
            "sketch": _build_sketches(shingle_hashes, max_hash),
            "checksum": hash_sets(shingle_hashes, 0),
        }

    return make_text_udf(compute_fingerprints, "sketch array<bigint>, checksum bigint")(
        text_col
    )


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``. This is equivalent to sketching the text at that scale."""
    return F.filter(hashes, lambda value: value <= _max_hash(scale))


def fingerprint_to_hex(fingerprint_col: Column) -> Column:
    """Format a fingerprint in hexadecimal as ``checksum:hash,hash,...``."""
    hashes = array_join(
        transform(fingerprint_col["sketch"], lambda value: F.hex(value)), ","
    )
    return concat_ws(":", F.hex(fingerprint_col["checksum"]), hashes)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of shingles in ``query`` that are also in ``reference``; null if ``query`` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; null if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fingerprints' :func:`jaccard_similarity`. Two empty sketches score 1 if checksums match, else 0."""
    checksums_match = left["checksum"] == right["checksum"]
    return coalesce(
        jaccard_similarity(left["sketch"], right["sketch"]),
        checksums_match.cast("double"),
    )


def merge_sketches(
    sketches: DataFrame, group_cols: Sequence[str] = (), sketch_col: str = "sketch"
) -> DataFrame:
    """Union the sketches in each group. A merged sketch grows with its group, so return one row per ``hash``."""
    return sketches.select(*group_cols, explode(sketch_col).alias("hash")).distinct()


def corpus_containment(
    sketches: DataFrame,
    corpus_sketch: DataFrame,
    id_col: str = "doc_id",
    sketch_col: str = "sketch",
) -> DataFrame:
    """Return each id's ``containment`` in a corpus sketch produced by :func:`merge_sketches`.

    Containment is null for an empty sketch. ``sketches`` is scanned twice, so prefer a materialized table.
    """
    hashes = sketches.select(
        col(id_col).alias("id"), explode_outer(sketch_col).alias("hash")
    )
    corpus_hashes = (
        corpus_sketch.select("hash").distinct().withColumn("found", lit(True))
    )
    joined = salted_join(hashes, corpus_hashes, ["hash"], spread_by="id")
    match_ratio = try_divide(count("found"), count("hash"))
    return joined.groupBy(col("id").alias(id_col)).agg(match_ratio.alias("containment"))


def _build_sketches(shingle_hashes: Hashes, max_hash: int) -> pa.Array:
    hashes = Hashes(
        shingle_hashes.values >> np.uint64(1),
        shingle_hashes.owner,
        shingle_hashes.n_texts,
    )
    retained = hashes.where(hashes.values <= np.uint64(max_hash)).distinct()
    return list_array(retained.values.view(np.int64), retained.counts())


def _max_hash(scale: int) -> int:
    if scale < 1:
        raise ValueError("scale must be at least 1")
    return 2**63 // scale - 1
