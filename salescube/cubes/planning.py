"""Cuboid size estimation and selection of the cuboids to materialize."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col

from salescube.operators.cube_sizes import count_cells, estimate_cells
from salescube.operators.lattice import GID
from salescube.plans.sales import NATURAL_LATTICE, counted_sales, sales_summary
from salescube.runtime.actions import create_literal_df
from salescube.sources.source import SourceLike, open_source


def estimate_cuboid_sizes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the cell count of each of the 256 cuboids without building them."""
    dimension_count = len(NATURAL_LATTICE.dimensions) - bit_count(GID)
    estimates_df = estimate_cells(
        counted_sales(open_source(spark, source)), NATURAL_LATTICE
    )
    return estimates_df.select(
        GID,
        dimension_count.alias("dimension_count"),
        col("cells").alias("estimated_cells"),
    )


def choose_cuboids(
    spark: SparkSession, source: SourceLike, picks: int = 10
) -> DataFrame:
    """Select cuboids to materialize alongside the base cuboid to reduce the query cost of all 256 grouping sets."""
    base_cuboid_df = sales_summary(
        open_source(spark, source), NATURAL_LATTICE.dimensions
    )
    # A summary must retain sales with a null type, so count them under a sentinel key.
    sizes = count_cells(base_cuboid_df.fillna(0, "type_key"), NATURAL_LATTICE)
    selected = [
        (pick_no, *pick)
        for pick_no, pick in zip(range(1, picks + 1), select_cuboids_greedily(sizes))
    ]
    return create_literal_df(
        spark, selected, "pick_no int, gid int, cells long, total_cost long"
    )


def select_cuboids_greedily(sizes: Mapping[int, int]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(gid, cell count, total cost)`` in the greedy order of Harinarayan, Rajaraman and Ullman (1996).

    A cuboid's query cost is the cell count of the smallest materialized cuboid containing all its dimensions.
    """
    query_costs = dict.fromkeys(sizes, sizes[0])

    def compute_savings(candidate_gid: int) -> dict[int, int]:
        return {
            gid: max(0, query_costs[gid] - sizes[candidate_gid])
            for gid in sizes
            if gid & candidate_gid == candidate_gid
        }

    candidate_gids = sorted(set(sizes) - {0})
    while candidate_gids:
        best_gid = max(
            candidate_gids, key=lambda gid: sum(compute_savings(gid).values())
        )
        candidate_gids.remove(best_gid)
        for gid, saving in compute_savings(best_gid).items():
            query_costs[gid] -= saving
        yield best_gid, sizes[best_gid], sum(query_costs.values())
