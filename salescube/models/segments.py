"""Segment regular customers by the mix of categories they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    from_json,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from salescube.operators.joins import lookup_join
from salescube.operators.keys import add_surrogate_keys
from salescube.plans.sales import distinct_keys, join_product
from salescube.runtime.scratch import materialize, output_folder, write_table
from salescube.sources.source import Source, SourceLike, open_source


def segment_customers(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    segments: int = 6,
    minimum_sales: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Cluster customers by category share with k-means, returning each one's segment and distance to its centroid.

    Writes each segment's size and centroid (a map from category id to share) to ``target``. Profiles
    are sparse, so the cost scales with customer purchases rather than the number of categories.
    """
    profiles = _build_profiles(open_source(spark, source), minimum_sales)
    assignments = materialize(_cluster(profiles, segments, seed).drop("features"))
    shares = assignments.select(
        "customer_id", "sale_count", "segment", inline("profile")
    )
    # Safe to broadcast: there is only one row per segment.
    sizes = broadcast(assignments.groupBy("segment").agg(count("*").alias("customers")))
    totals = (
        shares.groupBy("segment", "category_id")
        .agg(F.sum("share").alias("total"))
        .join(sizes, "segment")
    )
    centroids = materialize(
        totals.selectExpr(
            "segment", "customers", "category_id", "total / customers AS mean"
        )
    )
    share_map = map_from_entries(
        sort_array(collect_list(struct("category_id", "mean")))
    ).alias("shares")
    write_table(
        centroids.groupBy("segment", "customers").agg(share_map),
        output_folder(spark, target, "segments"),
    )

    # Each category that a customer did not buy adds its squared mean to the squared distance.
    norms = centroids.groupBy("segment").agg(
        expr("sum(mean * mean) AS norm"), count("*").alias("categories")
    )
    grouped = lookup_join(shares, centroids, ["segment", "category_id"]).groupBy(
        "customer_id", "sale_count", "segment"
    )
    terms = grouped.agg(
        *map(
            expr,
            [
                "sum(pow(share - mean, 2)) AS own",
                "sum(mean * mean) AS met",
                "count(*) AS n",
            ],
        )
    )
    distance = expr(
        "sqrt(own + if(n = categories, 0, greatest(norm - met, 0))) AS distance"
    )
    return terms.join(broadcast(norms), "segment").select(
        "customer_id", "sale_count", "segment", distance
    )


def _build_profiles(source: Source, minimum_sales: int) -> DataFrame:
    """Compute each regular customer's share of sales per category, sorted so that seeded runs are reproducible."""
    index = materialize(
        add_surrogate_keys(
            distinct_keys(source["products"], "category_id"),
            ["category_id"],
            "axis",
            -1,
        )
    )
    purchases = join_product(source["sale_records"].filter(col("quantity") > 0), source)
    counts = lookup_join(
        purchases.groupBy("customer_id", "category_id").count(), index, "category_id"
    )
    customers = counts.groupBy("customer_id").agg(
        F.sum("count").alias("sale_count"),
        expr("sort_array(collect_list(struct(axis, category_id, count))) AS held"),
    )
    profile = expr(
        "transform(held, h -> struct(h.category_id AS category_id, h.count / sale_count AS share))"
    )
    eligible = customers.filter(col("sale_count") >= minimum_sales).withColumn(
        "profile", profile
    )
    features = _sparse_vector(index.count(), col("held.axis"), col("profile.share"))
    return materialize(
        eligible.withColumn("features", features)
        .drop("held")
        .sortWithinPartitions("customer_id")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function to construct one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(
        to_json(struct(vector.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]


def _cluster(profiles: DataFrame, segments: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    # The row solver also handles inputs with fewer distinct profiles than segments.
    kmeans = KMeans(
        predictionCol="segment",
        k=segments,
        seed=seed,
        maxIter=50,
        tol=1e-3,
        solver="row",
    )
    return kmeans.fit(profiles).transform(profiles)
