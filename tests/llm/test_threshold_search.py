"""Tests for threshold-algorithm top-k search against a brute-force reference."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from motorbook.llm import queries
from motorbook.llm.threshold_search import BlockSearch, quantise, top_inner_products
from tests.builders import collect_sorted_rows, table
from tests.comparing import assert_matches_sql

SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(vectors, query_vectors, k):
    results = []
    for query_id, query in query_vectors:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in vectors
            if key != query_id
        ]
        results += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("largest", [2, 10**9], ids=["many ties", "beyond doubles"])
def test_top_k_is_exact_across_blocks_with_ties_duplicates_and_mixed_dimensions(
    spark, largest
):
    rng = random.Random(largest)
    vectors = [
        (key, [rng.randint(-largest, largest) for _ in range(rng.randrange(5))])
        for key in range(-9, 200)
    ]
    vectors += [vectors[20]] * 100
    query_vectors = vectors[:30]
    result_df = top_inner_products(
        table(spark, vectors, SCHEMA),
        table(spark, query_vectors * 2, SCHEMA),
        k=4,
        block_vectors=40,
        block_queries=12,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, query_vectors, 4
    )


def test_search_terminates_early():
    rng = np.random.default_rng(1)
    vectors, query_vectors = (
        rng.normal(0, 1000, (n_rows, 3)).astype(np.int64) for n_rows in (20_000, 10)
    )
    search = BlockSearch(vectors, np.arange(len(vectors)), query_vectors, None, 5)
    assert (
        search.found
        == np.argsort(-query_vectors @ vectors.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert search.scored.max() < len(vectors) / 4


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan")],
        [float("inf")],
        [-1e300],
        [1e9],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (None, [9.0]),
        *enumerate(invalid_embeddings, start=2),
    ]
    vectors = table(spark, rows, "vec_id bigint, embedding array<double>").select(
        "vec_id",
        quantise(col("embedding"), 256).alias("embedding"),
        lit("extra").alias("score"),
    )
    assert collect_sorted_rows(top_inner_products(vectors, vectors)) == [
        (0, 1, 1, 255 * 128),
        (1, 1, 0, 255 * 128),
    ]
    assert top_inner_products(vectors.limit(0), vectors).isEmpty()
    assert top_inner_products(vectors, vectors.limit(0)).isEmpty()


def test_queries_from_same_in_memory_dataframe_preserve_embeddings(spark):
    int_vectors = list(
        enumerate(np.random.default_rng(2).integers(-999, 999, (2000, 32)).tolist())
    )
    rows = [(key, [x / 256 for x in vector]) for key, vector in int_vectors]
    input_df = table(spark, rows, "vec_id bigint, embedding array<double>")
    vectors = input_df.withColumn("embedding", quantise(col("embedding"), 256))
    result_df = top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"))
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        int_vectors, int_vectors[::50], 5
    )


def test_sample_nearest_vectors_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.nearest_vectors(spark, corpus), corpus, queries.NEAREST_VECTORS_SQL
    )
