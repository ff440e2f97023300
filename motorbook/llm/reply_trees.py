"""Depth-first ordering for trees of any size and shape, using Euler tour ranking (Tarjan and Vishkin, 1985).

An Euler tour enters and exits every node once, and each step's predecessor depends only on the node's
parent, siblings and children. This turns each tree into a linked list with no hot keys, however many
replies a message has. Pointer jumping then ranks a list of length n in about log n joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, stack

from motorbook.functions.columns import integer_divide
from motorbook.operators.ordered import with_window_measures, lag_measure
from motorbook.scratch import materialize_with_metrics


def _entry_step(node: str) -> Column:
    return 2 * col(node)


def _exit_step(node: str) -> Column:
    return 2 * col(node) + 1


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Return each ``step``, its predecessor ``before``, and the change in node count and depth between them."""
    children = nodes.filter(isnotnull("parent"))
    siblings = with_window_measures(
        children, ["parent"], ["node"], probe=children, elder=lag_measure("node")
    )
    last_children = (
        children.groupBy("parent").agg(F.max("node")).toDF("node", "youngest")
    )
    adjacency = nodes.join(siblings.select("node", "elder"), "node", "left").join(
        last_children, "node", "left"
    )
    steps = stack(
        lit(2),
        *(
            _entry_step("node"),
            coalesce(_exit_step("elder.node"), _entry_step("parent")),
            lit(1),
            lit(1),
        ),
        *(
            _exit_step("node"),
            coalesce(_exit_step("youngest"), _entry_step("node")),
            lit(0),
            lit(-1),
        ),
    )
    tour = adjacency.select(
        col("node").alias("root"), steps.alias("step", "before", "entered", "descent")
    )
    return tour.withColumns(
        {name: col(name).cast("bigint") for name in ("entered", "descent")}
    )


def traverse_depth_first(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its tree's ``root`` and its zero-based preorder ``position`` and ``depth``.

    ``nodes`` must have a unique numeric ``node`` id and a ``parent`` id, which is null for roots. A
    parent's id must be less than its children's. Siblings are visited in id order.
    """
    is_entry = col("step") % 2 == 0
    has_predecessor = isnotnull("before")
    steps, metrics = materialize_with_metrics(
        _build_euler_tour(nodes), unranked=count_if(is_entry & has_predecessor)
    )
    frontier = steps
    while metrics["unranked"]:
        pending = frontier.filter(has_predecessor).alias("own")
        predecessors = steps.alias("earlier")
        jumped = pending.join(
            predecessors, col("own.before") == col("earlier.step")
        ).select(
            "earlier.root",
            "own.step",
            "earlier.before",
            *(
                (col(f"own.{name}") + col(f"earlier.{name}")).alias(name)
                for name in ("entered", "descent")
            ),
        )
        frontier, metrics = materialize_with_metrics(
            jumped, unranked=count_if(is_entry & has_predecessor)
        )
        steps = steps.filter(~has_predecessor).unionByName(frontier)
    return steps.filter(is_entry).select(
        integer_divide(col("step"), 2).alias("node"),
        "root",
        (col("entered") - 1).alias("position"),
        (col("descent") - 1).alias("depth"),
    )
