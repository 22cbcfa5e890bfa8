"""Queries served from a materialized aggregate instead of the raw sales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salescube.functions.labels import replace_keys_with_names
from salescube.functions.measures import MEASURES, round_measures
from salescube.operators.cube import cuboid, full_cube, slice_cuboid
from salescube.operators.lattice import GID, Lattice
from salescube.plans.sales import sales_summary
from salescube.runtime.actions import union_by_name
from salescube.runtime.scratch import output_folder, write_table
from salescube.sources.source import SourceLike, open_source

_STORE_LATTICE = Lattice(
    ("type_key", "store_id", "channel_key", "month", "year"), large=("store_id",)
)

_REQUESTS = {
    "type_year": ("type_name", "year"),
    "category": ("category_id",),
    "channel_year": ("channel_name", "year"),
}


def slice_cube_by_nulls(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    dimensions: Sequence[str] = ("type_name", "channel_name", "month"),
) -> DataFrame:
    """Write a cube by type, store, channel, month and year without a gid, then select a cuboid by its null pattern."""
    cube_df = full_cube(
        sales_summary(open_source(spark, source), _STORE_LATTICE.dimensions),
        _STORE_LATTICE,
        MEASURES,
    )
    # Sort by gid so that a slice can skip other cuboids using Parquet's null-count statistics.
    output_df = replace_keys_with_names(
        round_measures(cube_df.sortWithinPartitions(GID).drop(GID))
    )
    stored_df = write_table(output_df, output_folder(spark, target, "store-cube"))
    return slice_cuboid(
        stored_df,
        Lattice(tuple(c for c in stored_df.columns if c not in MEASURES)),
        dimensions,
    )


def answer_requests(
    summary_df: DataFrame, requests: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Roll up an unrounded summary for each ``{request: dimensions}`` entry. Unused dimensions are null."""
    cuboid_dfs = [
        cuboid(summary_df, dims, MEASURES).withColumn("request", lit(name))
        for name, dims in requests.items()
    ]
    dimensions = [
        c for c in summary_df.columns if any(c in dims for dims in requests.values())
    ]
    return round_measures(union_by_name(cuboid_dfs)).select(
        "request", *dimensions, *MEASURES
    )


def answer_from_summary(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    requests: Mapping[str, Sequence[str]] = _REQUESTS,
) -> DataFrame:
    """Write a summary by type, category, channel, month and year, then roll it up to coarser grouping sets.

    Cube cells cannot be used for this because they are rounded and exclude sales with a null key.
    The summary retains full precision and null keys, so its results match the raw sales to the cent.
    """
    summary_df = sales_summary(
        open_source(spark, source),
        ["type_key", "category_id", "channel_key", "month", "year"],
    )
    return answer_requests(
        write_table(
            replace_keys_with_names(summary_df), output_folder(spark, target, "summary")
        ),
        requests,
    )
