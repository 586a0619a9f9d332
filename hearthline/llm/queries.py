"""Predefined queries that each apply one operator to a whole corpus using its standard settings."""

from __future__ import annotations

from hashlib import sha256
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    bool_or,
    coalesce,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
)

from hearthline.execution import collect_summary
from hearthline.llm import (
    bpe,
    importance,
    language,
    mixing,
    near_duplicates,
    pii,
    quality_rules,
    sharding,
)
from hearthline.llm.columns import with_struct_fields
from hearthline.llm.embedding_duplicates import find_embedding_duplicates
from hearthline.llm.fingerprints import (
    fingerprint_to_hex,
    containment,
    fingerprint,
    fingerprint_similarity,
)
from hearthline.llm.lexical_search import search
from hearthline.llm.periodic_runs import RUN_FIELDS, find_runs, most_repeated_run
from hearthline.llm.pii_lexicon import extract_dictionary_words
from hearthline.llm.pii_patterns import PATTERN_KINDS
from hearthline.llm.pii_tagger import Tagger
from hearthline.llm.tables import read_table, read_vocabulary
from hearthline.llm.url_filter import ListedRule, judge_urls, mine_rules, url_path
from hearthline.skew import join_lookup

N_SHARDS = 16
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
LISTED_URL_RULES = (
    ListedRule("block", "net"),
    ListedRule("allow", "example.net", "/en/"),
    ListedRule("block", "example.com", "/de/"),
    ListedRule("allow", "org", "/fr/"),
)

# DuckDB reference query for near_duplicate_groups. Compares all pairs of documents that share a shingle.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_no, doc_id,
        list_distinct([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) + 1)
                       IF i = 1 OR i + 4 <= len(words)]) AS shingles
    FROM worded
), members AS MATERIALIZED (
    SELECT row_no, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.row_no AS here, b.row_no AS there
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.n, b.n
    HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached(row_no, other_id) AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT there, other_id FROM reached JOIN links ON here = row_no
), components AS (
    SELECT row_no, min(other_id) AS component_id FROM reached GROUP BY row_no
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN components USING (row_no)
"""

# DuckDB reference query for embedding_duplicate_groups. Compares all pairs of vectors with the same label.
EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.row_no AS here, b.row_no AS there
    FROM usable a JOIN usable b ON a.label = b.label AND a.row_no <> b.row_no
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reached(row_no, other_id) AS (
    SELECT row_no, vec_id FROM numbered
    UNION
    SELECT there, other_id FROM reached JOIN links ON here = row_no
), components AS (
    SELECT row_no, min(other_id) AS component_id FROM reached GROUP BY row_no
)
SELECT vec_id, (SELECT count(*) FROM links WHERE here = row_no) AS n_links, component_id,
       vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered JOIN components USING (row_no)
"""

# DuckDB reference query for benchmark_matches. Scores every document that shares a term with a benchmark item.
BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT false, 0, item_id, text FROM benchmark
), found AS (
    SELECT is_document, row_no, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), counts AS MATERIALIZED (
    SELECT is_document, row_no, id, term, count(*) AS tf FROM found GROUP BY ALL
), postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY row_no) AS length, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT row_no) OVER () AS n_documents, sum(tf) OVER () AS total_length
    FROM counts WHERE is_document
), scores AS (
    SELECT item.id AS item_id, p.id AS doc_id,
           sum(item.tf * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * p.tf // (1000 * p.tf + 8 * (25 + 75 * length * n_documents // total_length)))
           )::BIGINT AS score
    FROM counts item JOIN postings p USING (term)
    WHERE NOT item.is_document
    GROUP BY item.id, p.row_no, p.id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def similarity_report(versions: DataFrame) -> DataFrame:
    """Report the similarity of each ``text`` to its ``edited_text`` and, as a baseline, to ``next_text`` (another document)."""
    text_cols = {"own": "text", "edited": "edited_text", "next": "next_text"}
    original_fp, edited_fp, next_fp = map(F.col, text_cols)
    with_stats = versions.select(
        "doc_id",
        *text_cols.values(),
        length(coalesce("text", lit(""))).cast("bigint").alias("n_chars"),
        sha2(coalesce("edited_text", lit("")), 256).alias("edited_sha256"),
    )
    return with_struct_fields(
        with_stats,
        struct(*(fingerprint(col).alias(name) for name, col in text_cols.items())),
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_to_hex(original_fp).alias("fingerprint"),
        fingerprint_to_hex(edited_fp).alias("edited_fingerprint"),
        fingerprint_similarity(original_fp, edited_fp).alias("near_edited"),
        fingerprint_similarity(original_fp, next_fp).alias("near_next"),
        containment(original_fp["sketch"], edited_fp["sketch"]).alias(
            "contained_in_edited"
        ),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics, its quality probability and whether it passes the quality filter."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality_rules.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = quality_rules.score_quality(docs, model)
    return scored.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_probability"
    )


def classify_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching listed rule, falling back to rules mined from labels."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(labelled_urls(pages, read_table(spark, sf_dir, "labels")))
    return judge_urls(pages, mined_rules, LISTED_URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return URLs whose path ends in a labelled document's ID, marked ``blocked`` if it is toxic or low quality."""
    is_rejected = (F.col("quality") == 0) | (F.col("toxic") == 1)
    doc_labels = (
        labels.groupBy("doc_id").agg(bool_or(is_rejected).alias("blocked")).dropna()
    )
    url_doc_id = regexp_extract(url_path("url"), r"/([0-9]+)[^0-9]*$", 1).try_cast(
        "bigint"
    )
    keyed_pages = pages.select("page_id", "url", url_doc_id.alias("doc_id")).where(
        "doc_id IS NOT NULL"
    )
    return join_lookup(keyed_pages, doc_labels, ["doc_id"], "page_id", "inner").select(
        "url", "blocked"
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    vocabulary = read_vocabulary()

    # This UDF is the only consumer of the token IDs, so it runs in the same Python worker as the encoder.
    @arrow_udf("n_tokens bigint, ids_sha256 string, decoded string")
    def round_trip(ids: pa.Array) -> pa.Array:
        digests = pa.array(
            [sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids],
            pa.string(),
        )
        fields = [ids.value_lengths().cast("int64"), digests, vocabulary.decode(ids)]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "ids_sha256", "decoded"])

    encoded = bpe.encode(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary
    )
    summaries = encoded.select("doc_id", round_trip("ids").alias("summary"))
    decoded_sha256 = sha2("decoded", 256).alias("decoded_sha256")
    return with_struct_fields(summaries, F.col("summary")).select(
        "doc_id", "n_tokens", "ids_sha256", decoded_sha256
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more shard were added."""
    utf8 = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(utf8).cast("bigint") + 1).alias("size"),
        crc32(utf8).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        records, [1] * N_SHARDS, ties=["size", "text_crc32"]
    )
    shard_after_resize = sharding.shard_for_key("doc_id", [1] * (N_SHARDS + 1))
    return sharded.select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize.alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return near_duplicates.find_near_duplicates(read_table(spark, sf_dir, "documents"))


def standard_mixture(docs: DataFrame) -> mixing.Mixture:
    """Build a mixture 1.5x the corpus size, with at most two copies per document and sorted sources cycling weights 5, 2, 1."""
    sources = [
        row.source
        for row in collect_summary(
            docs.select("source").distinct(), mixing.MAX_SOURCES, "sources"
        )
    ]
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return mixing.Mixture(
        dict(zip(sorted_sources, cycle(SOURCE_WEIGHT_CYCLE))), budget=1.5, max_copies=2
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document contributes to the standard mixture, with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    with_copies = mixing.with_copy_counts(docs, standard_mixture(docs))
    return with_copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the corpus towards documents labelled good, using the positive label rate as the sampling fraction."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, sf_dir, "labels")
        .select("doc_id", "quality")
        .dropna()
        .distinct()
    )
    model = importance.fit_importance(
        importance.sample_target_documents(docs, labels.where("quality = 1")), docs
    )
    (positive_rate,) = labels.agg(coalesce(avg("quality"), lit(1.0))).first()
    return importance.resample(docs, model, round(positive_rate * docs.count()))


def standard_tagger(docs: DataFrame, seed: int = 0) -> Tagger:
    """Bootstrap a PII tagger for ``docs``, treating the words in the default vocabulary as ordinary words."""
    return pii.bootstrap_tagger(
        docs, seed=seed, dictionary=extract_dictionary_words(read_vocabulary().tokens)
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a digest of the matches, and all PII spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pii.detect_pii(docs, standard_tagger(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    held_out = (
        (crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    )
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    model = language.fit_language_model(docs.where("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its group and whether deduplication keeps it."""
    return find_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run, and digests of its runs and collapsed text."""
    with_runs = find_runs(docs.select("doc_id", "text")).withColumn(
        "worst", most_repeated_run("runs")
    )
    lines = transform(
        "runs",
        lambda run: concat(concat_ws(",", *(run[f] for f in RUN_FIELDS)), lit("\n")),
    )
    return with_runs.select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "worst.*",
        expr("1000 * worst.length DIV worst.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten matching documents per benchmark item, as the first candidates to check for contamination."""
    return search(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
