"""Cluster documents by the Jaccard similarity of their word shingles, and keep one document per cluster.

Documents with identical shingle sets collapse into one node. Each node's fast similarity sketch is split into LSH
bands, nodes that match in a band share a bucket, and every edge is verified on the full sets. Candidate pairs are never
materialized. Instead, each bucket is assigned to the neighbourhood of its most central member, the pivot. A
neighbourhood is hash-partitioned into tiles of bounded size, with the pivot replicated to each. A task compares the
texts in a tile and returns one row per text.

This resolves any neighbourhood that fits in one tile, or whose members all connect to the pivot, regardless of size.
Otherwise the unlinked members (those not connected to the pivot) are compared against every tile. When there are many,
they usually share one passage and little else, so the neighbourhood is first rebucketed by its members' rarest
shingles, which loses no edges. Either way, every similar pair that shares a band ends up in the same component.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_min,
    array_remove,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from hearthline import skew
from hearthline.execution import materialize
from hearthline.llm.batches import TextBlock, list_array, make_text_udf
from hearthline.llm.columns import with_struct_fields
from hearthline.llm.components import connected_components
from hearthline.llm.ngrams import hash_shingles
from hearthline.llm.similarity_sketch import (
    compute_lsh_band_keys,
    compute_similarity_sketches,
    label_connected_components,
    hash_sets,
    find_similar_pairs,
)
from hearthline.skew import BloomFilter, join_lookup, sparse_join

_SET_KEY = ["set_a", "set_b"]
_ROW_KEY = ["row_a", "row_b"]
_IS_UNLINKED_TO_PIVOT = "root != pivot"
# Assumed number of buckets a pivot shares with each neighbour. At worst its tiles are too large by this factor.
_BUCKETS_PER_NEIGHBOUR = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` percent.

    With the default bands, LSH misses a pair at exactly 75 percent with probability below one in a million. The
    other settings affect only performance. The target tile size is ``tile_texts`` texts or ``tile_shingles``
    shingles, and a neighbourhood is rebucketed if its unlinked members need more than ``loose_tiles`` tiles.
    """

    percent: int = 75
    width: int = 5
    bands: int = 40
    rows_per_band: int = 4
    tile_texts: int = 128
    tile_shingles: int = 150_000
    loose_tiles: int = 32


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's id, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    ASCII letters are lowercased. A text shorter than the shingle width is one shingle; a text that is null or has no
    words has none and forms its own component. Rows that share an id are separate documents. ``kept`` is true when the
    id equals ``component_id``, which is null only if every id in the component is null.
    """
    components = _assign_components(docs, similarity, id_col, text)
    is_kept = col("id").eqNullSafe(col("component_id"))
    return components.select(
        col("id").alias(id_col),
        col("n").alias("n_shingles"),
        "component_id",
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component of :func:`find_near_duplicates`.

    Exactly one row with the component's id is kept, even if that id is repeated. If there are too many duplicates to
    broadcast their keys, a Bloom filter limits the shuffle to those rows and a few others.
    """
    components = _assign_components(docs, similarity, id_col, text).where(
        "group_rows > 1"
    )
    is_canonical = col("id").eqNullSafe(col("component_id")) & (
        col("row_a") == col("first_row")
    )
    duplicate_keys = materialize(
        components.groupBy(*_ROW_KEY, is_canonical.alias("stays"))
        .count()
        .where("NOT stays OR count > 1")
    )
    keyed_df = docs.select(struct("*"), *_row_key(id_col, text).values()).toDF(
        "record", *_ROW_KEY
    )
    if (n_keys := duplicate_keys.count()) <= skew.BROADCAST_MAX_ROWS:
        flagged_df = keyed_df.join(broadcast(duplicate_keys), _ROW_KEY, "left")
    else:
        flagged_df = sparse_join(
            keyed_df,
            duplicate_keys,
            _ROW_KEY,
            BloomFilter(duplicate_keys, "row_a", n_keys),
        )
    deduplicated_df = flagged_df.where("stays IS NULL")
    if not duplicate_keys.where("stays").isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.where("stays").dropDuplicates(_ROW_KEY)
        )
    return deduplicated_df.select("record.*")


def _row_key(id_col: str, text: str) -> dict[str, Column]:
    """Return a 96-bit fingerprint of a row's id and text, as two hash columns."""
    return dict(
        zip(_ROW_KEY, (xxhash64(id_col, text), F.hash(id_col, text)), strict=True)
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text: str
) -> DataFrame:
    """Return each row's key, shingle count ``n``, and component (``component_id``, ``first_row``, ``group_rows``)."""
    keyed_df = docs.select(
        col(id_col).alias("id"), col(text).alias("text")
    ).withColumns(_row_key("id", "text"))
    signatures = materialize(
        with_struct_fields(keyed_df, _signature("text", similarity)).drop("text")
    )
    canonical_row = F.min(
        struct(col("id").isNull().alias("unnamed"), "id", *_ROW_KEY)
    ).alias("first")
    shingle_sets = (
        signatures.where("n > 0")
        .groupBy(*_SET_KEY, "n", "bands")
        .agg(canonical_row, count("*").alias("n_rows"))
    )
    nodes = materialize(shingle_sets.withColumn("node", monotonically_increasing_id()))

    node_sets = nodes.select("node", struct(*_SET_KEY, "first", "n_rows").alias("set"))
    node_edges = (
        _find_links(nodes, keyed_df, similarity)
        .unionByName(node_sets, allowMissingColumns=True)
        .groupBy("node")
    )
    node_edges = node_edges.agg(
        any_value("set", True).alias("set"), collect_set("root").alias("roots")
    )
    node_roots = _with_component_root(
        materialize(
            node_edges.select("node", "roots", "set.*").where(
                "n_rows > 1 OR size(roots) > 0"
            )
        )
    )
    components = node_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("group_rows")
    )
    components = components.selectExpr(
        "root", "first.id AS component_id", "first.row_a AS first_row", "group_rows"
    )
    set_components = join_lookup(
        node_roots.select(*_SET_KEY, "root"), components, ["root"], "set_a", "inner"
    )
    row_components = join_lookup(
        signatures.drop("bands"),
        set_components.drop("root"),
        _SET_KEY,
        spread_by="row_a",
    )
    return row_components.withColumn("component_id", coalesce("component_id", "id"))


def _signature(text: str, similarity: SimilarityConfig) -> Column:
    def compute_signatures(block: TextBlock) -> dict:
        sets = hash_shingles(block, similarity.width).distinct()
        sketches = compute_similarity_sketches(
            sets, similarity.bands * similarity.rows_per_band
        )
        bands = compute_lsh_band_keys(sketches, similarity.rows_per_band).view(np.int64)
        digests = {name: hash_sets(sets, seed) for seed, name in enumerate(_SET_KEY)}
        return digests | {
            "n": sets.counts(),
            "bands": list_array(bands.ravel(), [similarity.bands] * len(block)),
        }

    return make_text_udf(
        compute_signatures, "set_a bigint, set_b bigint, n bigint, bands array<bigint>"
    )(text)


def _with_component_root(nodes: DataFrame) -> DataFrame:
    """Add the ``root`` of each node's connected component. A node with multiple ``roots`` merges their components."""
    node_roots = nodes.withColumn("root", coalesce(array_min("roots"), "node"))
    root_edges = node_roots.select("root", explode(array_remove("roots", col("root"))))
    merged_df = join_lookup(
        node_roots,
        connected_components(root_edges).toDF("root", "merged"),
        ["root"],
        spread_by="node",
    )
    return merged_df.withColumn("root", coalesce("merged", "root"))


def _find_links(
    nodes: DataFrame, keyed_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified ``node``-``root`` edges to connect every similar pair that shares a band."""
    row_key = [f"first.{name}" for name in _ROW_KEY]
    bucket_members = nodes.selectExpr(
        "node", "n", *row_key, "n AS reach", "explode(bands) AS bucket"
    )
    candidates = _find_candidates(bucket_members, similarity)
    texts = join_lookup(
        keyed_df, candidates.select("node", *_ROW_KEY), _ROW_KEY, "id", "inner"
    )

    results = [_verify_candidates(_build_tiles(candidates, texts), similarity)]
    unresolved_df = _find_unresolved_members(results[-1], similarity)
    is_oversized = col("n_batches") > similarity.loose_tiles
    (max_batches,) = unresolved_df.agg(F.max("n_batches")).first()
    if max_batches and max_batches > similarity.loose_tiles:
        oversized_df = (
            unresolved_df.where(is_oversized)
            .dropDuplicates(["node"])
            .select("node", "text")
        )
        prefix_candidates = _find_candidates(
            _prefix_filter(oversized_df, similarity), similarity
        )
        results.append(
            _verify_candidates(
                _build_tiles(prefix_candidates, oversized_df), similarity
            )
        )
        unresolved_df = unresolved_df.where(~is_oversized).union(
            _find_unresolved_members(results[-1], similarity)
        )
    if max_batches:
        results.append(
            _verify_candidates(_loose_against_all(unresolved_df), similarity)
        )
    return reduce(DataFrame.union, results).where("is_linked").select("node", "root")


def _find_candidates(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes that share a ``bucket``, with their ``buckets``, ``centrality`` and ``n_tiles`` needed as a pivot.

    ``reach`` is an upper bound on a node's shingle overlap with any match that depends on this bucket. A node is
    pruned from the bucket if that bound cannot meet the threshold even against the smallest member.
    """
    bucket_stats = [
        count("*").alias("size"),
        F.sum("n").alias("total_n"),
        F.min("n").alias("least_n"),
    ]
    collisions = join_lookup(
        members,
        members.groupBy("bucket").agg(*bucket_stats).where("size > 1"),
        ["bucket"],
        "node",
        "inner",
    )
    can_match = (100 + similarity.percent) * col("reach") >= similarity.percent * (
        col("n") + col("least_n")
    )
    n_texts, n_shingles = (
        F.expr(f"sum({expr}) / {_BUCKETS_PER_NEIGHBOUR}")
        for expr in ("size - 1", "total_n - n")
    )
    node_stats = [
        collect_list("bucket").alias("buckets"),
        F.sum("size").alias("centrality"),
        _required_tile_count(n_texts, n_shingles, similarity).alias("n_tiles"),
    ]
    return materialize(
        collisions.where(can_match)
        .groupBy(*members.drop("reach", "bucket").columns)
        .agg(*node_stats)
    )


def _build_tiles(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Assign each node and its text to one ``tile`` per ``pivot``, replicating a pivot to all of its tiles."""
    members = candidates.withColumn("bucket", explode("buckets"))
    most_central = F.max(
        struct("centrality", col("node").alias("pivot"), "n_tiles")
    ).alias("best")
    member_pivots = join_lookup(
        members,
        members.groupBy("bucket").agg(most_central),
        ["bucket"],
        "node",
        "inner",
    )
    pivots = member_pivots.groupBy("node").agg(collect_set("best").alias("pivots"))
    neighbours = texts.dropDuplicates(["node"]).join(pivots.hint("merge"), "node")
    tile_ids = when(
        col("node") == col("pivot"), _all_partition_ids("n_tiles")
    ).otherwise(array(_hash_partition_id("n_tiles")))
    tiles = neighbours.select("node", "text", inline("pivots")).withColumn(
        "tile", explode(tile_ids)
    )
    return tiles.withColumn("is_divided", col("n_tiles") > 1)


def _verify_candidates(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify matches within each tile and label each node with its component's ``root``: the pivot, if connected.

    Text is retained for neighbourhoods that span multiple tiles (``is_divided``), as they may need further comparison.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.take(
            np.argsort(
                tile["node"].to_numpy() != tile["pivot"].to_numpy(), kind="stable"
            )
        )
        sets = hash_shingles(
            TextBlock(tile["text"].cast(pa.large_binary()).to_pylist()),
            similarity.width,
        ).distinct()
        roots = label_connected_components(find_similar_pairs(sets, similarity.percent))
        result_cols = {
            "n": sets.counts(),
            "root": tile["node"].take(roots),
            "is_linked": np.bincount(roots)[roots] > 1,
        }
        texts = (
            tile["text"]
            if tile["is_divided"][0].as_py()
            else pa.nulls(len(tile), tile["text"].type)
        )
        return pa.table(
            {"pivot": tile["pivot"], "node": tile["node"], **result_cols, "text": texts}
        )

    schema = "pivot bigint, node bigint, n bigint, root bigint, is_linked boolean, text string"
    by_tile = tiles.select("pivot", "tile", "is_divided", "node", "text").groupBy(
        "pivot", "tile"
    )
    return materialize(by_tile.applyInArrow(compare_tile, schema))


def _find_unresolved_members(
    verified_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the non-pivot members of multi-tile neighbourhoods that still have unlinked members.

    ``n_batches`` is the number of tiles needed for the unlinked members, and ``n_tiles`` the number for all members.
    """
    members = verified_df.where("text IS NOT NULL AND node != pivot")
    unlinked_size = when(F.expr(_IS_UNLINKED_TO_PIVOT), col("n"))
    tile_counts = members.groupBy("pivot").agg(
        _required_tile_count(
            count(unlinked_size), F.sum(unlinked_size), similarity
        ).alias("n_batches"),
        _required_tile_count(count("n"), F.sum("n"), similarity).alias("n_tiles"),
    )
    return join_lookup(
        members, tile_counts.where("n_batches > 0"), ["pivot"], "node", "inner"
    )


def _prefix_filter(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket nodes by their prefix shingles. Ordered by ascending frequency, similar sets have overlapping prefixes.

    A node's ``reach`` at a shingle counts that shingle and all later ones. Shingles unique to one text sort first.
    """

    def extract_shingles(block: TextBlock) -> dict:
        sets = hash_shingles(block, similarity.width).distinct()
        return {
            "n": sets.counts(),
            "shingles": list_array(sets.values.view(np.int64), sets.counts()),
        }

    shingles_df = with_struct_fields(
        texts,
        make_text_udf(extract_shingles, "n bigint, shingles array<bigint>")("text"),
    )
    members = materialize(shingles_df.drop("text")).select(
        "node", "n", explode("shingles").alias("bucket")
    )
    shared_shingles = join_lookup(
        members,
        members.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
        "node",
        "inner",
    )
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "bucket")
    )
    ranked_df = shared_shingles.select(
        "node", "n", max_overlap.alias("reach"), "bucket"
    )
    return materialize(
        ranked_df.where(
            100 * col("reach").cast("bigint") >= similarity.percent * col("n")
        )
    )


def _loose_against_all(unsettled: DataFrame) -> DataFrame:
    """Build tiles that pair every batch of unlinked members with every partition of their neighbourhood."""
    member_tiles = transform(
        _all_partition_ids("n_batches"),
        lambda batch_id: batch_id * col("n_tiles") + _hash_partition_id("n_tiles"),
    )
    unlinked_tiles = transform(
        _all_partition_ids("n_tiles"),
        lambda partition_id: _hash_partition_id("n_batches") * col("n_tiles")
        + partition_id,
    )
    tile_ids = when(
        F.expr(_IS_UNLINKED_TO_PIVOT), array_union(member_tiles, unlinked_tiles)
    ).otherwise(member_tiles)
    return unsettled.withColumn("tile", explode(tile_ids)).withColumn(
        "is_divided", lit(False)
    )


def _required_tile_count(
    n_texts: Column, n_shingles: Column, similarity: SimilarityConfig
) -> Column:
    return ceil(
        least(
            n_texts,
            greatest(
                n_texts / similarity.tile_texts, n_shingles / similarity.tile_shingles
            ),
        )
    )


def _hash_partition_id(n_partitions_col: str) -> Column:
    return pmod(xxhash64("node", lit(n_partitions_col)), n_partitions_col)


def _all_partition_ids(n_partitions_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(n_partitions_col) - 1)
