"""Byte-pair encoding with chunk-level deduplication.

Texts are split by content-defined chunking with a rolling hash, so a passage produces the same chunks wherever it
occurs. Each chunk is encoded independently or looked up. Chunk boundaries usually fall inside a word, so the text
around each one is re-encoded over a growing window until the result matches the chunks' tokens at both ends.
The token ids are identical to those from encoding the whole text.

Every chunk that is repeated in the corpus is encoded once. Only texts containing such a chunk are shuffled; all others
are encoded map-side. Chunks shared by distinct texts are encoded into a distributed lookup table that is joined back to
those texts. Chunks shared only by duplicates of one text need no lookup, as the duplicates are colocated in one task.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    inline_outer,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from hearthline.execution import materialize
from hearthline.key_list import KeyList
from hearthline.llm.batches import (
    TextBlock,
    iter_text_blocks,
    list_array,
    release_memory,
    make_text_udf,
)
from hearthline.llm.columns import unique_column_name
from hearthline.llm.ngrams import mix64
from hearthline.llm.vocabulary import WHITE_SPACE, Vocabulary
from hearthline.skew import BloomFilter, join_lookup, salted_join, sparse_join

MEAN_CHUNK_BYTES = 1024

ChunkKey = tuple[int, int]
_CHUNK_KEY = ["chunk_a", "chunk_b"]
# Rows containing texts or token ids are wide, so use a lower hot-key threshold.
_HOT_KEY_ROWS = 1000
_GEAR = (mix64(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_MIN_CHUNK_BYTES = 32
# Matches a space or newline not preceded by whitespace. The split pattern restarts there regardless of earlier text.
_WORD_END = re.compile(
    b"[ \n]"
    + b"".join(b"(?<!%b[ \n])" % re.escape(space.encode()) for space in WHITE_SPACE)
)


class ChunkEncoder:
    """Encodes texts chunk by chunk. ``shared`` maps each :func:`chunk_key` to token ids packed as int32 bytes.

    Consecutive identical texts reuse the previous result.
    """

    def __init__(
        self, vocabulary: Vocabulary, shared: Mapping[ChunkKey, bytes], mean_bytes: int
    ) -> None:
        self._vocabulary = vocabulary
        self.shared = shared
        self._mean_bytes = mean_bytes
        self._last_text, self._last_ids = b"", array("i")

    def encode(self, block: TextBlock) -> pa.Array:
        encoded = []
        for text, bounds in zip(
            block.texts, chunk_bounds(block, self._mean_bytes), strict=True
        ):
            if text != self._last_text:
                self._last_text, self._last_ids = text, self._encode_text(text, bounds)
            encoded.append(self._last_ids)
        return list_array(
            np.frombuffer(b"".join(encoded), np.int32), [len(ids) for ids in encoded]
        )

    def _encode_text(self, text: bytes, bounds: Sequence[int]) -> array:
        chunks = [text[start:end] for start, end in pairwise(bounds)]
        encoded = {
            chunk: self.shared.get(chunk_key(chunk)) or self._vocabulary.encode(chunk)
            for chunk in set(chunks)
        }
        ids = array("i", encoded[chunks[0]])
        for chunk, boundary in zip(chunks[1:], bounds[1:-1], strict=True):
            self._append(ids, array("i", encoded[chunk]), text, boundary)
        return ids

    def _append(self, ids: array, next_ids: array, text: bytes, boundary: int) -> None:
        """Append the next chunk's token ids to ``ids`` in place, re-encoding the text around ``boundary``.

        Each attempt widens the window by one word on each side. The word split by the boundary can never match, so
        the first window extends past it.
        """
        tokens = self._vocabulary.tokens
        start = boundary
        end = boundary
        n_kept = len(ids)
        n_skipped = 0
        step_words = 2
        while True:
            words_remaining = step_words
            while words_remaining and n_kept:
                n_kept -= 1
                start -= len(tokens[ids[n_kept]])
                words_remaining -= text[start] <= 32 and bool(
                    _WORD_END.match(text, start)
                )
            words_remaining = step_words
            while words_remaining and n_skipped < len(next_ids):
                end += len(tokens[next_ids[n_skipped]])
                n_skipped += 1
                words_remaining -= (
                    end < len(text)
                    and text[end] <= 32
                    and bool(_WORD_END.match(text, end))
                )
            window_ids = self._vocabulary.encode(text[start:end])
            left_matches = n_kept == 0 or window_ids[0] == ids[n_kept]
            right_matches = (
                n_skipped == len(next_ids) or window_ids[-1] == next_ids[n_skipped - 1]
            )
            if left_matches and right_matches:
                ids[n_kept:] = array("i", window_ids) + next_ids[n_skipped:]
                return
            step_words = 1


def chunk_bounds(
    block: TextBlock, mean_bytes: int = MEAN_CHUNK_BYTES
) -> list[list[int]]:
    """Return each text's chunk start offsets in bytes, followed by the text's length.

    A character is a candidate boundary if the gear hash of the last 16 bytes is below a threshold. It must also closely
    follow a word end, since a boundary deep inside a very long word would require re-encoding the entire word.
    """
    rolling_hash = _GEAR.take(block.data)
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << np.uint32(shift)
    candidates = np.flatnonzero(rolling_hash < 2**32 // mean_bytes)
    candidates = candidates[block.data[candidates] & 0xC0 != 0x80]
    text_indices = np.searchsorted(block.offsets, candidates, side="right") - 1
    bounds = [[0] for _ in block.texts]
    for i, offset in zip(
        text_indices.tolist(),
        (candidates - block.offsets[text_indices]).tolist(),
        strict=True,
    ):
        text, min_offset = block.texts[i], bounds[i][-1] + _MIN_CHUNK_BYTES
        if min_offset <= offset < len(text) and _WORD_END.search(
            text, offset - _MIN_CHUNK_BYTES, offset
        ):
            bounds[i].append(offset)
    return [
        [*starts, len(text)] for starts, text in zip(bounds, block.texts, strict=True)
    ]


def chunk_key(chunk: bytes) -> ChunkKey:
    """Return a chunk's 128-bit hash as two 64-bit integers."""
    return struct.unpack("<qq", xxh3_128_digest(chunk))


def encode_shared_chunks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    mean_bytes: int = MEAN_CHUNK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return a lookup table of token ``ids`` by chunk key, and the ``text_key`` of each text with a repeated chunk.

    The second table's chunk key is null unless the chunk needs a lookup. Chunks are counted by key, and their bytes are
    then read from one text containing them. Heavily duplicated texts span tasks, so their chunks need a lookup too.
    """

    def encode_chunks(block: TextBlock) -> list[bytes]:
        return [array("i", vocabulary.encode(chunk)).tobytes() for chunk in block.texts]

    texts = docs.select(
        xxhash64(text_col).alias("text_key"), col(text_col).alias("text")
    ).where("text != ''")
    occurrences = materialize(
        _split_into_chunks(texts, mean_bytes, with_bytes=False).drop("chunk")
    )
    needs_lookup = expr(
        f"min(text_key) != max(text_key) OR count(*) > {_HOT_KEY_ROWS // 4}"
    ).alias("travels")
    aggregations = [
        count("*").alias("n"),
        F.min("text_key").alias("text_key"),
        needs_lookup,
    ]
    repeated = materialize(
        occurrences.groupBy(*_CHUNK_KEY).agg(*aggregations).where("n > 1")
    )
    matched = join_lookup(
        occurrences,
        repeated.select(*_CHUNK_KEY, "travels"),
        _CHUNK_KEY,
        "text_key",
        "inner",
    )
    chunk_refs = matched.select(
        "text_key", *(when(col("travels"), col(key)).alias(key) for key in _CHUNK_KEY)
    )
    lookup_keys = repeated.where("travels")
    source_chunks = _split_into_chunks(
        KeyList(lookup_keys, "text_key").sift(texts), mean_bytes, with_bytes=True
    )
    distinct_chunks = (
        KeyList(lookup_keys, "chunk_a")
        .sift(source_chunks)
        .select(*_CHUNK_KEY, "chunk")
        .distinct()
    )
    lookup = distinct_chunks.select(
        *_CHUNK_KEY, make_text_udf(encode_chunks, "binary")("chunk").alias("ids")
    )
    return lookup, materialize(chunk_refs.distinct())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    mean_bytes: int = MEAN_CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the ``ids`` column with each text's token ids. Null or empty texts get an empty array.

    All rows are preserved, including duplicates, and texts are never truncated. ``mean_bytes`` affects only speed.
    ``docs`` is scanned several times, so prefer a materialized table.
    """
    encoder = ChunkEncoder(vocabulary, {}, mean_bytes)

    @arrow_udf("array<int>")
    def encode_texts(texts: pa.Array, shared_chunks: pa.Array) -> pa.Array:
        *keys, ids = (field.to_pylist() for field in shared_chunks.flatten().flatten())
        encoder.shared = dict(zip(zip(*keys, strict=True), ids, strict=True))
        encoded = [encoder.encode(block) for block in iter_text_blocks(texts)]
        release_memory()
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded])

    lookup, chunk_refs = encode_shared_chunks(docs, vocabulary, text_col, mean_bytes)
    chunks = salted_join(
        chunk_refs.dropna(),
        lookup.hint("merge"),
        _CHUNK_KEY,
        "text_key",
        _HOT_KEY_ROWS,
        how="inner",
    )
    chunks = chunks.unionByName(
        chunk_refs.where("chunk_a IS NULL"), allowMissingColumns=True
    )
    chunks_by_text = chunks.groupBy("text_key").agg(
        collect_list(F.struct(*_CHUNK_KEY, "ids")).alias("known")
    )
    rows = docs.select(
        F.struct("*").alias("record"), xxhash64(text_col).alias("text_key")
    )
    joined = sparse_join(
        rows,
        chunks_by_text,
        ["text_key"],
        BloomFilter(chunk_refs, "text_key", chunk_refs.count()),
        _HOT_KEY_ROWS,
    )
    chunks_col = unique_column_name(docs, "known")
    unpacked = joined.select("record.*", col("known").alias(chunks_col))
    return unpacked.withColumn("ids", encode_texts(text_col, chunks_col)).drop(
        chunks_col
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string."""

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode_ids(ids)


def _split_into_chunks(
    texts: DataFrame, mean_bytes: int, with_bytes: bool
) -> DataFrame:
    """Explode texts into one row per chunk: ``text_key``, the chunk key and, optionally, the ``chunk`` bytes."""

    def split_block(block: TextBlock) -> list[list[tuple]]:
        texts_with_bounds = zip(
            block.texts, chunk_bounds(block, mean_bytes), strict=True
        )
        chunked = (
            [text[start:end] for start, end in pairwise(bounds)]
            for text, bounds in texts_with_bounds
        )
        return [
            [(*chunk_key(chunk), chunk if with_bytes else None) for chunk in chunks]
            for chunks in chunked
        ]

    chunk_array = make_text_udf(
        split_block, "array<struct<chunk_a: bigint, chunk_b: bigint, chunk: binary>>"
    )("text")
    return texts.select("text_key", inline_outer(chunk_array))
