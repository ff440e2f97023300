"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of length n converges in about log n iterations rather than n.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from motorbook.operators.skew import salted_join
from motorbook.scratch import materialize, release
from motorbook.session import get_shuffle_partitions

Join = Callable[..., DataFrame]


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each connected ``node`` with its ``component`` (the minimum node id) and the component's ``size``."""
    oriented_edges = df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(oriented_edges.filter(col("high") != col("low")).distinct())
    converged, join_fn = _check_convergence_and_skew(edges)
    while not converged:
        edges, previous_edges = (
            materialize(_small_star(_large_star(edges, join_fn), join_fn)),
            edges,
        )
        release(previous_edges)
        converged, join_fn = _check_convergence_and_skew(edges)

    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    sizes = leaves.groupBy("component").agg((count("*") + 1).alias("size"))
    roots = sizes.withColumn("node", col("component"))
    return (
        join_fn(leaves, sizes, ["component"])
        .unionByName(roots)
        .select("node", "component", "size")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, join_fn: Join) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_fn(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, join_fn: Join) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = join_fn(edges, _find_min_neighbours(edges), ["high"])
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _check_convergence_and_skew(edges: DataFrame) -> tuple[bool, Join]:
    """Return whether the graph has converged and which join function to use.

    It has converged when every node with a smaller neighbour has degree one. The join is salted if
    the highest-degree node would cause skew.
    """
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), count("*").alias("edges")
    )
    n_unconverged = count_if((col("has_lower") == 1) & (col("edges") > 1))
    has_hot_key = F.max("edges") * 4 * get_shuffle_partitions(
        edges.sparkSession
    ) >= F.sum("edges")
    converged, is_skewed = node_stats.agg(n_unconverged == 0, has_hot_key).first()
    return converged, salted_join if is_skewed else type(edges).join
