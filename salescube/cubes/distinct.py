"""Cubes of distinct counts, which are non-additive and cannot be summed from finer cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from salescube.functions.dates import extract_month_and_year
from salescube.functions.labels import replace_keys_with_names
from salescube.functions.measures import sums
from salescube.operators.cube import fan_out, zero_total
from salescube.operators.lattice import GID, Lattice
from salescube.plans.sales import join_channel, join_employee_store, join_product
from salescube.runtime.actions import union_by_name
from salescube.runtime.scratch import output_folder, write_table
from salescube.runtime.sizing import task_count
from salescube.sources.source import SourceLike, open_source

_LATTICE = Lattice(("category_id", "store_id", "channel_key", "month", "year"))

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def distinct_customer_cube(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count exact distinct customers and baskets in all grouping sets of category, store, channel, month and year.

    A basket can span only categories, while a customer can span every dimension except channel. Each is
    therefore deduplicated across the dimensions it spans, and its counts are summed across the rest.
    """
    tables = open_source(spark, source)
    sales = join_channel(
        join_employee_store(join_product(tables["sale_records"], tables), tables),
        tables,
    )
    cell_keys = [*_LATTICE.dimensions, GID]

    by_category = _expand_grouping_sets(
        sales.select("*", *extract_month_and_year(), lit(0).alias(GID)), ["category_id"]
    )
    baskets = by_category.select(
        *cell_keys, "customer_id", "employee_id", "sold_at"
    ).distinct()
    by_store = (
        _expand_grouping_sets(baskets, ["store_id"])
        .groupBy(*cell_keys, "customer_id")
        .agg(count("*").alias("baskets"))
    )
    # The calendar bounds the cells per customer, category and store, so roll up time within each partition.
    by_customer = by_store.repartition(
        task_count(sales, growth=100), "customer_id", "category_id", "store_id"
    )
    customers = (
        _expand_grouping_sets(by_customer, ["month", "year"])
        .groupBy(*cell_keys, "customer_id")
        .agg(*sums(["baskets"]))
    )
    by_channel = customers.groupBy(*cell_keys).agg(
        count("*").alias("customer_count"), *sums(["baskets"])
    )

    count_columns = ["customer_count", "baskets"]
    zero_total_df = zero_total(spark, count_columns).withColumn(
        GID, lit(_LATTICE.total)
    )
    return replace_keys_with_names(
        union_by_name(
            [_expand_grouping_sets(by_channel, ["channel_key"]), zero_total_df]
        )
        .groupBy(*cell_keys)
        .agg(*sums(count_columns))
    )


def _expand_grouping_sets(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Replicate each row once per subset of ``dimensions``, with that subset rolled up."""
    mask = _LATTICE.bits(dimensions)
    submasks = [gid for gid in _LATTICE.gids() if gid & mask == gid]
    return fan_out(
        df,
        _LATTICE,
        {
            gid: [gid | submask for submask in submasks]
            for gid in _LATTICE.gids()
            if not gid & mask
        },
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct customers by category and year, by each alone, and overall."""
    return sketches.cube("category_id", "year").agg(
        grouping_id().cast("int").alias(GID),
        *sums(["sale_count"]),
        hll_sketch_estimate(hll_union_agg("customers")).alias("estimated_customers"),
    )


def approx_customer_reach(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch of the customers per category and month, and estimate reach from the sketches."""
    tables = open_source(spark, source)
    sketches = (
        join_product(tables["sale_records"], tables)
        .groupBy("category_id", *extract_month_and_year())
        .agg(
            count("*").alias("sale_count"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
        )
    )
    return estimate_customer_reach(
        write_table(sketches, output_folder(spark, target, "customer-sketches"))
    )
