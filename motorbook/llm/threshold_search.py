"""Exact top-k inner-product search using the threshold algorithm of Fagin, Lotem and Naor (2003).

Vectors and queries are each hash-partitioned into blocks of bounded size, and a task searches one
vector block for one query block. It sorts the vectors by each dimension and scans the sorted lists
from the ends that maximise the query scores, scoring each new vector. The values at the current scan
depth give an upper bound on the score of any unseen vector, so a query stops once its kth score
exceeds that bound. The fewer dimensions dominate the scores, the earlier it stops.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from motorbook.llm.rows import column
from motorbook.llm.workers import prepare_workers
from motorbook.scratch import materialize_with_metrics

_NO_SCORE = np.iinfo(np.int64).min
_SCORE_BATCH_SIZE = 2_000_000


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component x to floor(scale * x), or null if that doesn't fit in a 64-bit integer."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


class BlockSearch:
    """Finds the top ``k`` vectors in a block for each query, breaking ties by lowest row index.

    ``found`` holds their row indices, padded with -1 if there are too few, and ``scores`` their scores.
    ``scored`` holds the number of vectors scored for each query.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        ids: np.ndarray,
        queries: np.ndarray,
        skip_ids: np.ndarray | None,
        k: int,
    ):
        self._ids = ids
        self._own_ids = skip_ids
        self._k = k
        self.found = np.full((len(queries), k), -1)
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.scored = np.zeros(len(queries), np.int64)
        # float64 multiplication is much faster, and is exact as long as every sum fits in 53 bits.
        score_bound = (
            np.abs(queries).astype(float) @ np.abs(vectors).max(axis=0).astype(float)
        ).max()
        dtype, self._slack = (
            (np.float64, 0.0)
            if score_bound < 2.0**52
            else (np.int64, score_bound * 1e-9)
        )
        self._vectors = vectors.astype(dtype)
        self._queries = queries.astype(dtype)
        self._run()

    def _run(self) -> None:
        asc_order = np.argsort(self._vectors, axis=0)
        desc_order = asc_order[::-1]
        dims = np.arange(asc_order.shape[1])
        seen = np.zeros(len(asc_order), bool)
        active = np.arange(len(self._queries))
        depth = 0
        while len(active) and not seen.all():
            weights = self._queries[active].astype(float)
            scan = slice(depth, depth + depth // 2 + 1)
            top = desc_order[scan, (weights >= 0).any(axis=0)]
            bottom = asc_order[scan, (weights < 0).any(axis=0)]
            candidates = np.union1d(top, bottom)
            unseen = candidates[~seen[candidates]]
            seen[unseen] = True
            batch_size = _SCORE_BATCH_SIZE // len(active) + 1
            for start in range(0, len(unseen), batch_size):
                self._score(active, unseen[start : start + batch_size])
            depth = min(scan.stop, len(asc_order) - 1)
            max_values = self._vectors[desc_order[depth], dims]
            min_values = self._vectors[asc_order[depth], dims]
            upper_bound = (
                np.maximum(weights, 0) @ max_values
                + np.minimum(weights, 0) @ min_values
            )
            active = active[
                (self.found[active, -1] < 0)
                | (self.scores[active, -1] <= upper_bound + self._slack)
            ]

    def _score(self, active: np.ndarray, candidates: np.ndarray) -> None:
        scores = (self._queries[active] @ self._vectors[candidates].T).astype(np.int64)
        if self._own_ids is not None:
            scores[self._own_ids[active, None] == self._ids[candidates]] = _NO_SCORE
        scores = np.hstack([self.scores[active], scores])
        indices = np.hstack(
            [
                self.found[active],
                np.broadcast_to(candidates, (len(active), len(candidates))),
            ]
        )
        rows, columns = np.nonzero(
            scores >= np.partition(scores, -self._k, axis=1)[:, [-self._k]]
        )
        scores = scores[rows, columns]
        indices = indices[rows, columns]
        row_offsets = np.searchsorted(rows, np.arange(len(active)))
        top_k = np.lexsort((indices, ~scores, rows))[
            row_offsets[:, None] + np.arange(self._k)
        ]
        self.scores[active], self.found[active] = scores[top_k], indices[top_k]
        self.scored[active] += len(candidates)


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_block(
    items: pa.Table, queries: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(items) or not len(queries):
        return pa.table(
            dict.fromkeys(("query_id", "variant", "id", "score"), np.empty(0, np.int64))
        )
    items = items.sort_by("id")
    items = items.take(
        np.repeat(np.arange(len(items)), np.minimum(items["copies"].to_numpy(), k))
    )
    width = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (items, queries)
        ),
    )
    ids = items["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    skip_ids = query_ids if exclude_self else None
    search = BlockSearch(
        _to_matrix(items["vector"], width),
        ids,
        _to_matrix(queries["vector"], width),
        skip_ids,
        k,
    )
    query_idx, rank_idx = np.nonzero(search.found >= 0)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "variant": queries["variant"].take(query_idx),
            "id": ids[search.found[query_idx, rank_idx]],
            "score": search.scores[query_idx, rank_idx],
        }
    )


def _select_valid_vectors(
    rows: DataFrame, vec_id: str, vector: str
) -> tuple[DataFrame, int]:
    """Return the deduplicated rows that can be scored, and their count."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    deduplicated = (
        rows.select(
            column(vec_id).cast("bigint").alias("id"),
            column(vector).cast("array<bigint>").alias("vector"),
        )
        .groupBy("id", "vector")
        .agg(F.count("*").alias("copies"))
        .filter(col("id").isNotNull() & (squared_norm < 9e18))
        .withColumn("variant", xxhash64("id", "vector"))
    )
    table, metrics = materialize_with_metrics(deduplicated, rows=F.count("*"))
    return table, metrics["rows"]


def _group_by_tile(rows: DataFrame, block_col: str, block_counts: dict[str, int]):
    """Group rows by tile, hash-partitioning on ``block_col`` and replicating across the other side's blocks."""
    for name, count in block_counts.items():
        block = pmod("variant", lit(count)).cast("int")
        rows = rows.withColumn(
            name,
            block if name == block_col else explode(sequence(lit(0), lit(count - 1))),
        )
    return rows.groupBy(*block_counts)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_vectors: int = 8192,
    block_queries: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both tables must have an integer id and an integer vector; see ``quantise``. Ties go to the smaller
    id. With ``exclude_self``, rows with the same id as the query are skipped. The block sizes limit
    memory per task and don't affect the result.

    Rows with a null id, vector or component are dropped, as are vectors whose norm is large enough
    (3e9) to overflow a score. Vectors with fewer dimensions are zero-padded. Duplicate candidates each
    get a rank, while queries are deduplicated. Other columns are ignored. If there are fewer than ``k``
    candidates, all are returned. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    prepare_workers(spark)
    # Run these sequentially: Spark evaluates in-memory tables during planning, and two threads sharing
    # an array function, such as the one in ``quantise``, would overwrite each other's components.
    items, n_items = _select_valid_vectors(vectors, vec_id, vector)
    valid_queries, n_queries = _select_valid_vectors(queries, vec_id, vector)
    block_counts = {
        "item_block": max(1, math.ceil(n_items / block_vectors)),
        "query_block": max(1, math.ceil(n_queries / block_queries)),
    }
    top_k_per_block = (
        _group_by_tile(items, "item_block", block_counts)
        .cogroup(_group_by_tile(valid_queries, "query_block", block_counts))
        .applyInArrow(
            lambda item_block, query_block: _search_block(
                item_block, query_block, k, exclude_self
            ),
            "query_id bigint, variant bigint, id bigint, score bigint",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "id")
    )
    ranked = top_k_per_block.select(
        "query_id", rank.alias("rank"), col("id").alias("vec_id"), "score"
    )
    return ranked.filter(col("rank") <= k)
