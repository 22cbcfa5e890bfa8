"""Hierarchies and connected components of any depth, in a logarithmic number of iterations.

Each iteration is materialized to shared storage to truncate lineage, so a lost executor costs one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, greatest, least

from salescube.functions.measures import sums
from salescube.operators.joins import lookup_join
from salescube.runtime.actions import union_by_name
from salescube.runtime.scratch import materialize


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given ``node`` and ``parent`` (null for a root).

    Both are null for nodes in a cycle and their descendants. Pointer jumping doubles the distance
    covered in each iteration. Depths are contiguous, so it is safe to stop once an iteration
    resolves no new nodes.
    """
    is_root = col("parent").isNull()
    pointers = materialize(
        nodes.select(
            "node",
            coalesce("parent", "node").alias("reached"),
            (~is_root).cast("long").alias("steps"),
            is_root.alias("done"),
        )
    )
    unresolved_count = pointers.filter("NOT done").count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_hops = lookup_join(
            pointers,
            pointers.toDF("reached", "beyond", "more_steps", "arrived"),
            "reached",
        )
        pointers = materialize(
            next_hops.selectExpr(
                "node",
                "beyond AS reached",
                "steps + more_steps AS steps",
                "arrived AS done",
            )
        )
        unresolved_count, previous_count = (
            pointers.filter("NOT done").count(),
            unresolved_count,
        )
    return pointers.selectExpr(
        "node", "if(done, reached, NULL) AS root", "if(done, steps, NULL) AS depth"
    )


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each node and its descendants, given ``node`` and ``parent`` columns.

    After iteration k, a node holds its 2^k-th ancestor and the sums over the top 2^k levels of its
    subtree. It propagates those sums to that ancestor, so ancestor lists are never built. Sums would
    propagate around a cycle indefinitely, so every node in a cycle instead gets the total of the
    cycle and all its descendants. ``nodes`` is read several times.
    """
    state = nodes.selectExpr("node", "parent AS ancestor", "node AS least", *measures)
    previous_count = None
    while True:
        ancestors = state.selectExpr(
            "node AS ancestor", "ancestor AS beyond", "least AS least_above"
        )
        with_ancestors = lookup_join(state, ancestors, "ancestor", "left")
        propagated = state.filter("ancestor IS NOT NULL").selectExpr(
            "ancestor AS node", "true AS handed", *measures
        )
        state = materialize(
            union_by_name([with_ancestors, propagated])
            .groupBy("node")
            .agg(
                F.max("beyond").alias("ancestor"),
                F.min(least("least", "least_above")).alias("least"),
                (count("handed") > 0).alias("reached"),
                count_if(col("least_above") < col("least")).alias("lowered"),
                *sums(measures),
            )
        )
        # Once the reached set stops shrinking, it contains exactly the cycle nodes.
        # Once the minimum ids converge, each one identifies its cycle.
        reached_count, updated_count = (
            state.filter("reached").agg(count("*"), F.sum("lowered")).first()
        )
        if reached_count == 0:
            return state.select("node", *measures)
        if reached_count == previous_count and updated_count == 0:
            break
        previous_count = reached_count

    cycle_nodes = state.filter("reached").selectExpr("node", "least AS loop")
    contributors = lookup_join(
        state.select("node", "ancestor"),
        cycle_nodes.toDF("ancestor", "loop"),
        "ancestor",
    ).join(nodes, "node")
    cycle_totals = lookup_join(
        cycle_nodes, contributors.groupBy("loop").agg(*sums(measures)), "loop"
    )
    return union_by_name([state.filter("NOT reached"), cycle_totals]).select(
        "node", *measures
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an edge list with its ``component``, the minimum id in that component.

    The minimum node itself is omitted. Uses the alternating large-star, small-star algorithm of
    Kiveris et al. (2014). Neighbourhoods are aggregated to their minimum and never collected, so
    nodes may have any degree.
    """
    src, dst = edges.columns
    oriented = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    current_edges = materialize(oriented.filter("high != low").distinct())
    while not _is_star_forest(current_edges):
        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star_input = lookup_join(
            current_edges,
            _min_neighbour(current_edges).toDF("low", "least"),
            "low",
            "left",
        )
        large_star = large_star_input.select(
            "high", coalesce("least", "low").alias("low")
        )
        # Small star: connect each node and its smaller neighbours to their minimum.
        small_star_input = lookup_join(
            large_star, _min_neighbour(large_star), "high", like=current_edges
        )
        small_star = small_star_input.selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
        current_edges = materialize(small_star.distinct())
    return current_edges.toDF("node", "component")


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
