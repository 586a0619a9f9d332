"""Deduplicate embeddings by thresholding exact cosine similarity and keeping one per connected component.

Identical vectors collapse into one node. Each label's nodes are partitioned into bounded-size tiles, and each tile pair
is compared in one task using int8 codes, a quarter of the bytes. A rigorous bound on the quantisation error identifies
candidate nodes. Only these are shuffled again in full precision, and only their candidate pairs are verified. A tile
pair emits one row per node rather than per edge, so a large cluster of near-duplicates adds only compute cost.

There are no false negatives, but the number of int8 dot products is quadratic in a label's distinct vectors. For very
large datasets, use labels that act as a blocking key, such as cluster ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.group import GroupedData

from hearthline.execution import materialize, get_shuffle_partitions
from hearthline.llm.batches import limit_arrow_batches
from hearthline.llm.components import connected_components, local_connected_components
from hearthline.llm.quantised import (
    QuantisedVectors,
    iter_candidate_pairs,
    rescale_vectors,
)
from hearthline.skew import join_lookup

DEFAULT_THRESHOLD = 0.98
TILE_ROWS = 16_384
# To bound shuffle size, tiles are compared in passes. Each pass pairs a tile with at most twice this many tiles.
TILE_OFFSETS_PER_PASS = 8
# Tile pairs with many candidates are split for verification, keeping this many candidates per vector in each split.
_CANDIDATES_PER_SPLIT = 128
_MAX_TILE_SPLITS = 16
_VERIFY_BATCH_VALUES = 1 << 18

_VECTOR_KEY = ["key_a", "key_b"]
_GROUP_KEY = ["label", "width"]
_TILE_PAIR_KEY = [*_GROUP_KEY, "low", "high"]


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label: str | None = "label",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each input row's id, ``n_links``, ``component_id`` (the minimum id in its component) and ``kept``.

    Two rows are linked if they have the same label and vector dimension, and their double-precision cosine similarity
    is at least ``threshold``. With ``label=None`` all rows are compared. A row has no links if its label is null, or
    its vector is null, empty, zero, or has a null or non-finite element. Duplicate rows count as separate, mutually
    linked vectors. ``component_id`` is null only if all ids in the component are null. Other columns are ignored, and
    empty input returns no rows. ``tile_rows`` affects only speed and memory: a task holds about two tiles.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a threshold on the cosine must lie between -1 and 1")
    limit_arrow_batches(embeddings.sparkSession)
    renamed = embeddings.select(
        id_col, vector_col, lit(0) if label is None else label
    ).toDF("id", "vector", "label")
    keys = {
        name: when(_is_valid_vector(), xxhash64(lit(name), "label", "vector"))
        for name in _VECTOR_KEY
    }
    rows = renamed.withColumns(keys)
    nodes = _build_tiled_nodes(rows.where("key_a IS NOT NULL"), tile_rows)
    components = _assign_components(nodes, _find_links(nodes, threshold))
    joined = join_lookup(
        rows.select("id", *_VECTOR_KEY).fillna(0, _VECTOR_KEY),
        components,
        _VECTOR_KEY,
        spread_by="id",
    )
    component_id = coalesce("component_id", "id")
    return joined.select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _is_valid_vector() -> Column:
    """Check for a labelled, finite, non-zero vector without nulls. NaN sorts above infinity, so min and max suffice."""
    max_abs = greatest(
        *(
            F.abs(array_fn("vector").cast("double"))
            for array_fn in (array_min, array_max)
        )
    )
    has_no_nulls = size(array_compact("vector")) == size("vector")
    return (
        col("label").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def _build_tiled_nodes(rows: DataFrame, tile_rows: int) -> DataFrame:
    """Return one ``node`` per distinct label and vector, with ``n_rows``, ``least_id``, ``tile`` and ``n_tiles``."""
    grouped = rows.groupBy(*_VECTOR_KEY, "label", "vector")
    distinct = grouped.agg(count("*").alias("n_rows"), F.min("id").alias("least_id"))
    nodes = materialize(
        distinct.withColumns(
            {"node": monotonically_increasing_id(), "width": size("vector")}
        )
    )
    tile_counts = nodes.groupBy(*_GROUP_KEY).agg(
        ceil(count("*") / tile_rows).alias("n_tiles")
    )
    return join_lookup(nodes, tile_counts, _GROUP_KEY, spread_by="node").withColumn(
        "tile", pmod("key_a", "n_tiles")
    )


def _find_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return a row per linked ``node`` and tile pair, with its linked row count ``n_linked`` and local ``root``."""
    codes = materialize(_quantise(nodes))
    (max_tiles,) = codes.agg(F.max("n_tiles")).first()
    pass_results = []
    for min_offset in range(0, max_tiles or 1, TILE_OFFSETS_PER_PASS):
        candidates = _find_candidates(
            _replicate_to_tile_pairs(
                codes, range(min_offset, min_offset + TILE_OFFSETS_PER_PASS)
            ),
            threshold,
        )
        tile_pairs = candidates.groupBy("node").agg(
            collect_list(struct("tile", "low", "high")).alias("meetings")
        )
        candidate_nodes = join_lookup(
            nodes, tile_pairs, ["node"], spread_by="node", how="inner"
        )
        exploded = candidate_nodes.select(
            *_GROUP_KEY, "node", "n_rows", "vector", inline("meetings")
        )
        pass_results.append(materialize(_verify_candidates(exploded, threshold)))
    return reduce(DataFrame.union, pass_results)


def _quantise(nodes: DataFrame) -> DataFrame:
    """Replace each node's vector with its quantised ``code``, ``scale`` and ``error``."""
    metadata = nodes.select(*_GROUP_KEY, "n_tiles", "tile", "node")

    def quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in pc.unique(batch["width"]):
                same_width = batch.filter(pc.equal(batch["width"], width))
                quantised = QuantisedVectors.of(_to_matrix(same_width["vector"]))
                encoded = same_width.drop_columns("vector").append_column(
                    "code", pa.array(map(bytes, quantised.codes))
                )
                yield encoded.append_column("scale", quantised.scale).append_column(
                    "error", quantised.error
                )

    schema = f"{metadata.schema.toNullable().toDDL()}, code binary, scale double, error double"
    return nodes.select(*metadata.columns, "vector").mapInArrow(
        quantise_batches, schema
    )


def _replicate_to_tile_pairs(codes: DataFrame, offsets: range) -> DataFrame:
    """Replicate each node for every tile at one of the ``offsets`` from its own. ``low`` and ``high`` key the pair."""
    steps = sorted({sign * offset for offset in offsets for sign in (-1, 1)})
    replicated = codes.withColumn("step", explode(lit(steps))).withColumn(
        "other", col("tile") + col("step")
    )
    pair_cols = {"low": least("tile", "other"), "high": greatest("tile", "other")}
    return replicated.where("other >= 0 AND other < n_tiles").withColumns(pair_cols)


def _find_candidates(tile_pairs: DataFrame, threshold: float) -> DataFrame:
    """Use the quantised codes to find candidate nodes and the tile pairs in which to verify them.

    Tile pairs containing a dense cluster are split further to spread verification across tasks.
    """

    def screen_tile_pair(tile_pair: pa.Table) -> pa.Table:
        tile_pair, left, right = _sides(tile_pair)
        codes = np.frombuffer(b"".join(tile_pair["code"].to_pylist()), np.int8).reshape(
            len(tile_pair), -1
        )
        quantised = QuantisedVectors(
            codes, tile_pair["scale"].to_numpy(), tile_pair["error"].to_numpy()
        )
        is_candidate = np.zeros(len(tile_pair), bool)
        n_endpoints = 0
        for src, dst in iter_candidate_pairs(quantised, left, right, threshold):
            is_candidate[src] = is_candidate[dst] = True
            n_endpoints += 2 * len(src)
        n_splits = np.clip(
            n_endpoints // (_CANDIDATES_PER_SPLIT * is_candidate.sum() + 1),
            1,
            _MAX_TILE_SPLITS,
        )
        nodes, tiles, low, high = (
            tile_pair[name].to_numpy()[is_candidate]
            for name in ("node", "tile", "low", "high")
        )
        subtiles = np.repeat(
            tiles * _MAX_TILE_SPLITS + np.arange(len(nodes)) % n_splits, n_splits
        )
        other_subtiles = (
            (low + high - tiles)[:, None] * _MAX_TILE_SPLITS + np.arange(n_splits)
        ).ravel()
        pair_cols = {
            "low": np.minimum(subtiles, other_subtiles),
            "high": np.maximum(subtiles, other_subtiles),
        }
        return pa.table(
            {"node": np.repeat(nodes, n_splits), "tile": subtiles} | pair_cols
        )

    projected = tile_pairs.select(
        *_TILE_PAIR_KEY, "tile", "node", "code", "scale", "error"
    )
    return _group_by_tile_pair(projected).applyInArrow(
        screen_tile_pair, "node bigint, tile bigint, low bigint, high bigint"
    )


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Verify each tile pair's candidates in double precision and aggregate the links per node."""

    def verify_tile_pair(tile_pair: pa.Table) -> pa.Table:
        tile_pair, left, right = _sides(tile_pair)
        vectors = rescale_vectors(_to_matrix(tile_pair["vector"]))
        n_rows = tile_pair["n_rows"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        n_linked = np.zeros(len(tile_pair), np.int64)
        roots = np.arange(len(tile_pair))
        for src, dst in iter_candidate_pairs(
            QuantisedVectors.of(vectors), left, right, threshold
        ):
            is_linked = (
                _dot_products(vectors, src, dst) / (norms[src] * norms[dst])
                >= threshold
            )
            src, dst = src[is_linked], dst[is_linked]
            np.add.at(n_linked, src, n_rows[dst])
            np.add.at(n_linked, dst, n_rows[src])
            roots = local_connected_components(len(roots), roots[src], roots[dst])[
                roots
            ]
        columns = {
            "node": tile_pair["node"],
            "n_linked": n_linked,
            "root": tile_pair["node"].take(roots),
        }
        return pa.table(columns).filter(n_linked > 0)

    return _group_by_tile_pair(candidates).applyInArrow(
        verify_tile_pair, "node bigint, n_linked bigint, root bigint"
    )


def _group_by_tile_pair(rows: DataFrame) -> GroupedData:
    """Group by tile pair. Pairs are compute-heavy for their size, so repartition explicitly to stop AQE coalescing."""
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *_TILE_PAIR_KEY
    ).groupBy(*_TILE_PAIR_KEY)


def _sides(tile_pair: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the table sorted by tile and node, and the row indices of its low and high tiles (possibly the same)."""
    tile_pair = tile_pair.sort_by([("tile", "ascending"), ("node", "ascending")])
    low, high = (
        np.flatnonzero(pc.equal(tile_pair["tile"], tile_pair[side]).to_numpy())
        for side in ("low", "high")
    )
    return tile_pair, low, high


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(vectors), -1)
    )


def _dot_products(vectors: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    batch_size = max(_VERIFY_BATCH_VALUES // vectors.shape[1], 1)
    batches = (
        slice(start, start + batch_size) for start in range(0, len(src), batch_size)
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", vectors[src[batch]], vectors[dst[batch]])
            for batch in batches
        ]
    )


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for every vector that has an exact duplicate or a link."""
    link_counts = links.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    with_roots = link_counts.join(
        connected_components(links.select("node", "root")).hint("merge"), "node"
    )
    joined = join_lookup(
        nodes.select(*_VECTOR_KEY, "node", "n_rows", "least_id"),
        with_roots,
        ["node"],
        spread_by="node",
    )
    n_links = coalesce("n_linked", lit(0)) + col("n_rows") - 1
    members = joined.withColumns({"n_links": n_links, "root": coalesce("root", "node")})
    members = materialize(members.where("n_links > 0"))
    component_ids = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return join_lookup(members, component_ids, ["root"], spread_by="node").select(
        *_VECTOR_KEY, "n_links", "component_id"
    )
