"""Self-join documents on the Jaccard similarity of their word shingles, using an LSH forest.

1. Identical texts are deduplicated into one *vertex* with a copy count.
2. A single range sort builds the tries for all trees. A label's longest prefix match is adjacent
   to it in sort order, so one pass filters out the vast majority of labels, which have no match.
3. The remaining vertices are assigned to size-bounded *blocks*, co-locating trie neighbours.
   Two blocks that share a trie node form a *tile*. A text is shuffled once to each tile that needs
   it, regardless of how many trees or candidates it matches there, and a pair is in at most one tile.
4. Each tile verifies its candidates exactly and emits counts and a spanning forest, never pairs.
5. The search covers every prefix length from the full label down to the length at which even a link
   at the threshold reaches the target recall, so finding a pair never depends on the other texts.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from motorbook.llm.lsh_forest import DIGITS, LshForest, bits_below, common_prefix_length
from motorbook.llm.rows import (
    column,
    text_join_key,
    to_valid_text,
    unpack_rows,
    pack_rows,
)
from motorbook.llm.words import TokenizedTexts
from motorbook.llm.workers import (
    with_computed_columns,
    ddl_to_arrow_schema,
    prepare_workers,
)
from motorbook.operators.components import connected_components
from motorbook.operators.skew import LookupTable, salted_join
from motorbook.scratch import materialize, materialize_with_metrics
from motorbook.session import map_concurrently

log = logging.getLogger(__name__)

_EDGES_PER_TASK = 1_000_000
_LINKS_SCHEMA = "vertex bigint, root bigint, links bigint, similarity double, by_depth array<bigint>"


@dataclass(frozen=True)
class BlockSize:
    """Approximate size limits for a block. They bound task memory and don't affect results."""

    texts: int = 500
    words: int = 400_000


def _find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each one's connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    (src, dst), parent = endpoints.reshape(2, len(src)), np.arange(len(nodes))
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return nodes, nodes[parent]


def _build_vertices(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Return one row per distinct text that has at least one word."""

    def compute_signatures(chunk: pa.Array):
        words = TokenizedTexts.of(chunk)
        return {"words": words.counts, "labels": list(forest.labels(words))}

    return materialize(
        with_computed_columns(
            texts,
            F.col("text"),
            compute_signatures,
            "words bigint, labels array<bigint>",
        )
        .filter(F.col("words") > 0)
        .groupBy("key", "words", "labels")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("vertex", monotonically_increasing_id())
    )


def _build_tries(vertices: DataFrame, forest: LshForest) -> DataFrame:
    """Return labels that may share the shortest prefix with another, with an upper bound on the match length."""
    min_depth = forest.shortest_prefix

    def filter_matching_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels = batch["label"].to_numpy()
            # Neighbours across a batch boundary are unknown, so assume a full match.
            prefix_lengths = common_prefix_length(np.pad(labels[1:] ^ labels[:-1], 1))
            max_prefix = np.maximum(prefix_lengths[1:], prefix_lengths[:-1])
            yield batch.append_column(
                "matched", pa.array(max_prefix, pa.int32())
            ).filter(max_prefix >= min_depth)

    sort_cols = ("tree", "label", "vertex")
    return materialize(
        vertices.select(posexplode("labels").alias("tree", "label"), "vertex")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            filter_matching_labels, "tree int, label bigint, vertex bigint, matched int"
        )
    )


def _trie_node_key(depth: int) -> Column:
    return xxhash64("tree", shiftright("label", bits_below(depth))).alias("node")


def _assign_blocks(
    vertices: DataFrame, tries: DataFrame, forest: LshForest, block_size: BlockSize
) -> DataFrame:
    """Assign trie vertices to blocks, packing those with the same lowest neighbour into as few as possible."""
    members = tries.select("vertex", _trie_node_key(forest.shortest_prefix))
    min_vertices = members.groupBy("node").agg(F.min("vertex").alias("lowest"))
    anchors = (
        salted_join(members, min_vertices, ["node"])
        .groupBy("vertex")
        .agg(F.min("lowest").alias("anchor"))
    )
    anchored = materialize(vertices.join(anchors, "vertex"))
    load = greatest(lit(1 / block_size.texts), F.col("words") / block_size.words)
    block_counts = anchored.groupBy("anchor").agg(ceil(F.sum(load)).alias("blocks"))
    block = xxhash64("anchor", pmod(xxhash64("key"), "blocks")).alias("block")
    return materialize(
        salted_join(anchored, block_counts, ["anchor"]).select(
            "vertex", "key", "copies", "labels", block
        )
    )


def _find_host_blocks(tries: DataFrame, depth: int) -> DataFrame:
    """Pair each vertex with every ``host`` block, including its own, where another vertex shares ``depth`` digits."""
    buckets = tries.filter(F.col("matched") >= depth).groupBy(
        _trie_node_key(depth), "block"
    )
    buckets = buckets.agg(collect_list("vertex").alias("members"))
    return (
        buckets.join(buckets.select("node", F.col("block").alias("host")), "node")
        .filter((F.col("block") != F.col("host")) | (size("members") > 1))
        .groupBy("block", "host")
        .agg(array_distinct(flatten(collect_list("members"))).alias("members"))
        .select(explode("members").alias("vertex"), "host")
    )


def _find_candidate_pairs(
    tile: pa.Table, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs whose longest common prefix has at least ``depth`` digits, and its length.

    If the tile has two blocks, only cross-block pairs are considered.
    """
    labels = pc.list_flatten(tile["labels"]).to_numpy().reshape(len(tile), -1)
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    max_prefix = common_prefix_length(
        reduce(np.minimum, map(np.bitwise_xor.outer, labels[left].T, labels[right].T))
    )
    is_candidate = max_prefix >= depth
    row, col = np.nonzero(
        np.triu(is_candidate, 1) if blocks.min() == blocks.max() else is_candidate
    )
    return left[row], right[col], max_prefix[row, col]


def _verify_candidates(
    tile: pa.Table, forest: LshForest, depth: int, schema: pa.Schema
) -> pa.Table:
    """Verify the tile's candidate pairs that share ``depth`` digits and return one row per linked vertex."""
    src, dst, max_prefix = _find_candidate_pairs(tile, depth)
    if not len(src):
        return schema.empty_table()
    (left, row), (right, col) = np.unique(src, return_inverse=True), np.unique(
        dst, return_inverse=True
    )
    similarity = forest.similarities(tile["text"].combine_chunks(), left, right)[
        row, col
    ]
    is_linked = similarity >= forest.threshold
    src = src[is_linked]
    dst = dst[is_linked]
    similarity = similarity[is_linked]

    n_links = np.zeros(len(tile), np.int64)
    max_similarity = np.zeros(len(tile))
    for node, neighbour in ((src, dst), (dst, src)):
        np.add.at(n_links, node, tile["copies"].to_numpy()[neighbour])
        np.maximum.at(max_similarity, node, similarity)
    bins = src * (DIGITS + 1) + max_prefix[is_linked]
    by_depth = np.bincount(bins, minlength=len(tile) * (DIGITS + 1)).reshape(
        len(tile), -1
    )
    (nodes, roots), vertex = _find_local_components(src, dst), tile["vertex"].to_numpy()
    return pa.table(
        [
            vertex[nodes],
            vertex[roots],
            n_links[nodes],
            max_similarity[nodes],
            by_depth[nodes].tolist(),
        ],
        schema=schema,
    )


def _search_tiles(
    tries: DataFrame, members: DataFrame, forest: LshForest
) -> tuple[DataFrame, int]:
    """Verify the candidates in every tile and return the link summaries with their row count."""
    schema = ddl_to_arrow_schema(_LINKS_SCHEMA)
    min_depth = forest.shortest_prefix
    tile_results = (
        _find_host_blocks(tries, min_depth)
        .join(members, "vertex")
        .groupBy(
            least("block", "host").alias("low"), greatest("block", "host").alias("high")
        )
        .applyInArrow(
            lambda tile: _verify_candidates(tile, forest, min_depth, schema),
            _LINKS_SCHEMA,
        )
    )
    depths = range(DIGITS, min_depth - 1, -1)
    by_depth = {f"depth{depth}": F.sum(F.col("by_depth")[depth]) for depth in depths}
    links, metrics = materialize_with_metrics(tile_results, rows=count("*"), **by_depth)
    for depth, n_links in zip(
        depths, accumulate(metrics[name] or 0 for name in by_depth)
    ):
        log.info(
            "%d links between distinct texts share a prefix of %d digits",
            n_links,
            depth,
        )
    return links, metrics["rows"]


def _find_components(links: DataFrame, n_links: int) -> DataFrame:
    """Return each linked vertex's connected component. Each partition's edges are first reduced to star graphs."""

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            endpoints = (
                values.to_numpy()
                for values in pa.Table.from_batches(edge_batches).columns
            )
            yield pa.record_batch(
                list(_find_local_components(*endpoints)), ["vertex", "root"]
            )

    edges = links.select("vertex", "root").repartition(
        max(1, math.ceil(n_links / _EDGES_PER_TASK))
    )
    components = connected_components(
        edges.mapInArrow(reduce_to_stars, "vertex bigint, root bigint"),
        "vertex",
        "root",
    )
    return components.select(F.col("node").alias("vertex"), "component")


def _build_duplicate_lookup(
    docs: DataFrame, forest: LshForest, block: BlockSize, doc_id: str, text: str
) -> LookupTable:
    """Build a lookup from text key to cluster and link statistics, for texts with exact or near duplicates."""
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        column(doc_id).alias("id"),
        text_join_key(text).alias("key"),
        to_valid_text(text).alias("text"),
    )
    vertices = _build_vertices(texts, forest)
    tries = _build_tries(vertices, forest)
    blocks = _assign_blocks(vertices, tries, forest, block)
    vertex_texts = (
        LookupTable(blocks.select("key", "vertex"), ["key"])
        .attach(texts)
        .select("vertex", "text")
        .distinct()
    )
    tile_inputs = [
        tries.join(blocks.select("vertex", "block"), "vertex"),
        blocks.drop("key").join(vertex_texts, "vertex"),
    ]
    links, n_links = _search_tiles(
        *map_concurrently(spark, tile_inputs, materialize), forest
    )

    link_stats = links.groupBy("vertex").agg(
        F.sum("links").alias("links"), F.max("similarity").alias("similarity")
    )
    duplicates = materialize(
        vertices.join(
            link_stats.join(_find_components(links, n_links), "vertex"),
            "vertex",
            "left",
        )
        .select(
            "key",
            "first_id",
            coalesce("component", "vertex").alias("component"),
            (zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            when(F.col("copies") > 1, 1.0)
            .otherwise(F.col("similarity"))
            .alias("similarity"),
        )
        .filter(F.col("n_links") > 0)
    )
    representative = F.min(struct(isnull("first_id"), "first_id", "key")).alias("head")
    clusters = salted_join(
        duplicates, duplicates.groupBy("component").agg(representative), ["component"]
    ).select(
        "key",
        "n_links",
        "similarity",
        F.col("head.first_id").alias("class_id"),
        (F.col("head.key") == F.col("key")).alias("is_head"),
    )
    return LookupTable(clusters, ["key"])


def link_similar_documents(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    block: BlockSize = BlockSize(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``class_id``, ``n_links`` and ``best_similarity`` columns to ``docs``.

    Two rows are linked if the similarity of their full texts meets the forest's threshold. ``n_links``
    counts a row's links, including exact duplicates, and ``best_similarity`` is the highest similarity
    among them (null if there are none). Each connected component of linked rows forms a cluster, whose
    ``class_id`` is its lowest document id.

    Null texts and texts without words are never linked. Duplicate rows count as exact duplicates.
    Null and duplicate ids are passed through; a cluster with only null ids has a null ``class_id``.
    Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    rows = pack_rows(docs, id=column(doc_id), key=text_join_key(text))
    return unpack_rows(
        _build_duplicate_lookup(docs, forest, block, doc_id, text).attach(rows, "left"),
        class_id=coalesce("class_id", "id"),
        n_links=zeroifnull("n_links"),
        best_similarity=F.col("similarity"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    block: BlockSize = BlockSize(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``link_similar_documents`` cluster: the one with the lowest id, nulls last.

    Ties on the id are broken by a hash of the row's values, so the result is deterministic.
    """
    clusters = _build_duplicate_lookup(docs, forest, block, doc_id, text)
    rows = pack_rows(docs, id=column(doc_id), key=text_join_key(text))
    representatives = (
        clusters.attach(rows)
        .filter(F.col("is_head") & F.col("id").eqNullSafe(F.col("class_id")))
        .groupBy("key")
        .agg(min_by("row", xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return unpack_rows(
        clusters.attach(rows, "anti").select("row").union(representatives.select("row"))
    )
