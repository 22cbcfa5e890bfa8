"""Compute individual cuboids directly from the source, without a cube or surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salescube.functions.labels import label, replace_keys_with_names
from salescube.functions.measures import MEASURES, round_measures
from salescube.operators.cube import cuboid
from salescube.operators.joins import star_join
from salescube.plans.dimensions import get_dimensions
from salescube.plans.sales import sales_summary
from salescube.plans.star import Grouping
from salescube.sources.source import Source, SourceLike, open_source


def compute_cuboid(source: Source, grouping: Grouping) -> DataFrame:
    """Compute the warehouse's cells for one grouping set, with natural keys and labels.

    Dimension tables are joined after aggregation. As in the cube, a sale with no matching member in a
    requested dimension is excluded.
    """
    dimensions = get_dimensions(grouping)
    natural_keys = [dimension.natural for dimension in dimensions]
    cells = round_measures(
        cuboid(sales_summary(source, natural_keys), natural_keys, MEASURES)
    )
    matched_cells = star_join(
        cells, {d.natural: d.members(source) for d in dimensions if d.members}
    )
    return matched_cells.withColumns(
        {d.labels[0]: label(col(d.natural), d.names) for d in dimensions if d.names}
    )


def cuboid_on_demand(
    spark: SparkSession,
    source: SourceLike,
    grouping: Grouping = ("type", "store", "month"),
) -> DataFrame:
    """Aggregate sales by any subset of the eight dimensions without building the cube."""
    natural_keys = [dimension.natural for dimension in get_dimensions(grouping)]
    return replace_keys_with_names(
        compute_cuboid(open_source(spark, source), grouping).select(
            *natural_keys, *MEASURES
        )
    )


def grand_total(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the overall quantity and amount, used as the warehouse's control total."""
    return cuboid_on_demand(spark, source, ())
