"""Exact and approximate cell counts for every grouping set of a cube."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
)

from salescube.operators.cube import cube
from salescube.operators.lattice import GID, Lattice
from salescube.runtime.sizing import repartition_if_small

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def count_cells(fact: DataFrame, lattice: Lattice) -> dict[int, int]:
    """Return the exact cell count per gid, computing equivalent grouping sets only once.

    Functionally dependent dimensions must not be null.
    """
    canonical_gids = lattice.copies(lattice.gids())
    counts = dict(
        cube(fact, lattice, (), map(lattice.grouped, canonical_gids))
        .groupBy(GID)
        .count()
        .collect()
    )
    return {gid: counts.get(lattice.with_implied(gid), 0) for gid in lattice.gids()}


def estimate_cells(fact: DataFrame, lattice: Lattice) -> DataFrame:
    """Estimate ``cells`` per ``gid`` in a single pass, using a HyperLogLog sketch per grouping set.

    Functionally dependent dimensions must not be null; grouping sets that differ only in them share a sketch.
    """
    equivalent_gids = lattice.copies(
        gid for gid in lattice.gids() if gid != lattice.total
    )

    # Hash each dimension once. A cell's hash is the XOR of its dimension hashes, or null if any is null.
    hashes = [
        when(col(name).isNotNull(), xxhash64(lit(name), name)).alias(name)
        for name in lattice.dimensions
    ]
    dimension_hashes = repartition_if_small(fact, fact.columns).select(*hashes)
    cell_hashes = dimension_hashes.selectExpr(
        "spark_partition_id() AS task",
        *(
            " ^ ".join(f"`{name}`" for name in lattice.grouped(gid)) + f" AS cell_{gid}"
            for gid in equivalent_gids
        ),
    )

    def build_sketch_sql(gid: int) -> str:
        gids = ", ".join(map(str, equivalent_gids[gid]))
        return f"struct(array({gids}) AS gids, hll_sketch_agg(cell_{gid}, {_SKETCH_BITS}) AS sketch)"

    # Shuffle the partial sketches by grouping set so that no single task has to merge them all.
    per_task = cell_hashes.groupBy("task").agg(
        expr(f"array({', '.join(map(build_sketch_sql, equivalent_gids))})").alias(
            "sketches"
        )
    )
    merged = (
        per_task.select(inline("sketches"))
        .groupBy("gids")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    estimates = merged.select(
        explode("gids").alias(GID), hll_sketch_estimate("sketch").alias("cells")
    )
    all_gids = fact.sparkSession.range(0, lattice.total + 1, numPartitions=1).select(
        col("id").cast("int").alias(GID)
    )
    default_count = (col(GID) == lattice.total).cast("long")
    return all_gids.join(estimates, GID, "left").withColumn(
        "cells", coalesce("cells", default_count)
    )
