"""Store hierarchy analytics. The source does not validate the hierarchy, so it may be deep or contain cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from salescube.functions.measures import to_cents
from salescube.operators.graphs import find_roots, subtree_totals
from salescube.operators.joins import lookup_join
from salescube.plans.sales import sales_summary
from salescube.runtime.scratch import materialize
from salescube.sources.source import Source, SourceLike, open_source


def store_hierarchy(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each store's root store and depth; ``looped`` flags stores that have no root because of a cycle."""
    return find_roots(_build_hierarchy_edges(open_source(spark, source))).select(
        col("node").alias("store_id"),
        col("root").alias("top_store_id"),
        col("depth").cast("int"),
        col("root").isNull().alias("looped"),
    )


def store_hierarchy_sales(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each store's own revenue and its rolled-up revenue including all descendants."""
    tables = open_source(spark, source)
    revenue = sales_summary(tables, ["store_id"]).select(
        col("store_id").alias("node"), "amount"
    )
    with_revenue = (
        _build_hierarchy_edges(tables)
        .join(revenue, "node", "left")
        .withColumn("amount", coalesce("amount", lit(0)))
    )
    stores = materialize(with_revenue)
    totals = subtree_totals(stores.withColumn("stores", lit(1)), ["stores", "amount"])
    return totals.join(stores.selectExpr("node", "amount AS own"), "node").select(
        col("node").alias("store_id"),
        (col("stores") - 1).alias("branch_count"),
        to_cents("own").alias("own_amount"),
        to_cents("amount").alias("total_amount"),
    )


def _build_hierarchy_edges(source: Source) -> DataFrame:
    """Map each store (``node``) to its head store (``parent``), or null if missing, unknown or a self-reference."""
    stores = source["stores"]
    parents = stores.selectExpr("store_id AS head_store_id", "store_id AS known_head")
    resolved = lookup_join(
        stores.select("store_id", "head_store_id"), parents, "head_store_id", "left"
    )
    return resolved.selectExpr(
        "store_id AS node", "nullif(known_head, store_id) AS parent"
    )
