"""Rank documents for a set of queries by BM25, using integer arithmetic so ranks are reproducible on any cluster.

A score is the inner product of a query's term weights and a document's term *impacts*. Queries are broadcast in
blocks of bounded size, so document text is never shuffled. For each block, one scan materializes every document's
length and its frequencies of the block's terms. Corpus statistics are aggregated from these, then each task searches
its own impact vectors with :mod:`~hearthline.llm.norm_buckets` and returns only its local top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    translate,
    when,
    xxhash64,
)

from hearthline.execution import materialize
from hearthline.llm.batches import (
    TextBlock,
    list_array,
    lengths_to_offsets,
    make_text_udf,
)
from hearthline.llm.columns import with_struct_fields
from hearthline.llm.ngrams import extract_tokens
from hearthline.llm.norm_buckets import TopKAccumulator, SparseRows
from hearthline.operators.ordering import with_sequential_id
from hearthline.skew import join_lookup

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_TERM_BYTE = np.array(
    [byte >= 0x80 or chr(byte) in ascii_lowercase + digits for byte in range(256)]
)

BLOCK_TERMS = 1 << 18
# Each task buffers about this many bytes of term counts before sorting those documents by length.
_SORT_BUFFER_BYTES = 16 << 20
# Per-task results are first merged in this many salt buckets, so no single task receives all of a query's rows.
_LANES = 256
_HITS_SCHEMA = "query bigint, score bigint, unnamed bigint, id bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1, in tenths) and length normalization (b, in percent)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weight(self, doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return floor(1000 * log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def length_factors(
        self, lengths: list[int], n_documents: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, where 100 corresponds to the mean length."""
        relative_lengths = [
            self.b_percent * length * n_documents // total_length for length in lengths
        ]
        return 100 - self.b_percent + np.array(relative_lengths, np.int64)

    def impacts(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * length_factors)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    id_col: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return each query's top ``k`` positive-scoring documents: query id, 1-based ``rank``, document id and ``score``.

    Texts are tokenized in full with ASCII lowercasing, and terms are weighted by their frequency in the query. Null
    documents and those without terms are excluded from the corpus; such queries return no results. Ties are broken by
    ascending integer document id, nulls last. Duplicate document rows count as separate documents. Query rows that
    share an id form one query from their distinct texts. Other columns are ignored, and empty input returns no rows.

    The corpus is scanned once per block of queries. A block can exceed ``block_terms`` by at most one query's terms.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = docs.select(col(id_col).cast("bigint").alias("id"), col(text).alias("text"))
    terms = _query_terms(queries.select(query_id, query_text).toDF("name", "text"))
    (max_query_offset,) = terms.agg(coalesce(F.max("query"), lit(-1))).first()
    hits = [
        docs.sparkSession.range(0).selectExpr(
            "id AS query", "id AS score", "id AS unnamed", "id"
        )
    ]
    for start in range(0, max_query_offset + 1, block_terms):
        block = (
            terms.where(col("query").between(start, start + block_terms - 1))
            .drop("name")
            .toArrow()
        )
        if len(block):
            hits.append(_search_block(texts, block, k, bm25))

    ranked_df = reduce(DataFrame.union, hits).withColumn(
        "lane", pmod(xxhash64("id"), lit(_LANES))
    )
    for partition_cols in (["query", "lane"], ["query"]):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), "unnamed", "id"
        )
        ranked_df = ranked_df.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )
    results_df = join_lookup(
        ranked_df, terms.select("query", "name").distinct(), ["query"], spread_by="rank"
    )
    doc_id = when(col("unnamed") == 0, col("id"))
    return results_df.select(
        col("name").alias(query_id), "rank", doc_id.alias(id_col), "score"
    )


def _query_terms(queries: DataFrame) -> DataFrame:
    """Count each ``term`` per query as ``repeats``. The ``query`` key is the offset of the query's first row."""
    tokens = regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(TERM_PATTERN), 0
    )
    terms = queries.distinct().select("name", explode(tokens).alias("term"))
    term_counts = terms.groupBy("name", "term").agg(count("*").alias("repeats"))
    indexed_df = with_sequential_id(term_counts, ["name", "term"], "query", start=0)
    return materialize(
        indexed_df.withColumn("query", F.min("query").over(Window.partitionBy("name")))
    )


def _search_block(texts: DataFrame, block: pa.Table, k: int, bm25: Bm25) -> DataFrame:
    """Return each partition's top ``k`` documents for every query in the block."""
    spark = texts.sparkSession
    terms = block["term"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    term_counts = materialize(_term_counts(texts, terms.dictionary))
    n_documents, total_length = term_counts.agg(count("*"), F.sum("length")).first()
    idf = np.zeros(len(terms.dictionary), np.int64)
    doc_freqs = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    idf[doc_freqs["term"].to_numpy()] = [
        bm25.weight(n, n_documents) for n in doc_freqs["count"].to_pylist()
    ]

    query_keys = block["query"].to_numpy()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    weights = block["repeats"].to_numpy() * idf[term_ids]
    unique_keys, sizes = np.unique(query_keys, return_counts=True)
    order = np.lexsort((-weights, query_keys))
    broadcast_queries = spark.sparkContext.broadcast(
        (unique_keys, lengths_to_offsets(sizes), term_ids[order], weights[order])
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, *query_vectors = broadcast_queries.value
        top_k = TopKAccumulator(SparseRows(*query_vectors), k, n_tie_breakers=2)
        for rows in _coalesce_batches(batches):
            factors = bm25.length_factors(
                rows["length"].to_pylist(), n_documents, total_length
            )
            n_terms = pc.list_value_length(rows["terms"]).to_numpy()
            doc_terms, counts = (
                pc.list_flatten(rows[name]).to_numpy().astype(np.int64)
                for name in ("terms", "counts")
            )
            vectors = SparseRows(
                lengths_to_offsets(n_terms),
                doc_terms,
                bm25.impacts(counts, np.repeat(factors, n_terms)),
            )
            top_k.offer(
                vectors,
                np.stack(
                    [
                        rows["id"].is_null().to_numpy(),
                        rows["id"].fill_null(0).to_numpy(),
                    ]
                ),
            )
        query_indices, *hit_columns = top_k.entries
        yield pa.record_batch(
            [keys[query_indices], *hit_columns],
            names=["query", "score", "unnamed", "id"],
        )

    return term_counts.where("size(terms) > 0").mapInArrow(
        search_partition, _HITS_SCHEMA
    )


def _term_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the token ``length``, in-vocabulary ``terms`` and their ``counts`` for each document that has tokens."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_terms(block: TextBlock) -> dict:
        lowered = block.lower()
        vocab_size = len(broadcast_vocab.value)
        tokens, doc_indices = extract_tokens(lowered, _IS_TERM_BYTE[lowered.data])
        term_ids = pc.index_in(tokens, broadcast_vocab.value).fill_null(-1).to_numpy()
        keys, counts = np.unique(
            (doc_indices * vocab_size + term_ids)[term_ids >= 0], return_counts=True
        )
        sizes = np.bincount(keys // vocab_size, minlength=len(block))
        return {
            "length": np.bincount(doc_indices, minlength=len(block)),
            "terms": list_array(keys % vocab_size, sizes),
            "counts": list_array(counts, sizes),
        }

    counts = make_text_udf(
        count_terms, "length bigint, terms array<int>, counts array<int>"
    )("text")
    return with_struct_fields(texts, counts).drop("text").where("length > 0")


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _SORT_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
