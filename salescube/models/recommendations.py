"""Recommend products that a customer has not bought yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from salescube.functions.dates import start_of_day
from salescube.operators.joins import lookup_join
from salescube.operators.running import top_per_key, with_row_number
from salescube.plans.sales import join_product
from salescube.runtime.actions import union_by_name
from salescube.runtime.scratch import materialize, output_folder, write_table
from salescube.runtime.sizing import task_count
from salescube.sources.source import SourceLike, open_source

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_GLOBAL_RANKING = "all"
# Number of purchased products at which a customer's category affinity and the global prior are weighted equally.
_PRIOR_PRODUCTS = 15
# Maximum number of ranking positions exploded from a single row.
_PAGE_SIZE = 1000


def recommend_products(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    cutoff: date = date(2025, 1, 1),
    places: int = 10,
) -> DataFrame:
    """Return the top ``places`` unpurchased products per existing customer, based on sales before ``cutoff``.

    A product's score is the customer's affinity for its category times its share of the category's
    buyers. Writes the ``recommendations`` to ``target``, along with the post-cutoff ``hits`` of both
    the model and a best-seller baseline.
    """
    tables = open_source(spark, source)
    output_dir = output_folder(spark, target, "recommendations")
    sales = join_product(tables["sale_records"].filter(col("quantity") > 0), tables)
    before_cutoff = col("sold_at") < start_of_day(cutoff)
    purchases = materialize(
        sales.filter(before_cutoff)
        .select(*_CUSTOMER_PRODUCT_KEY, "category_id")
        .distinct()
    )

    candidates = materialize(_score_candidates(purchases, places))
    top_n = top_per_key(
        candidates, ["customer_id"], [desc("score"), "product_id"], places
    )
    recs = write_table(
        top_n.select("customer_id", "place", "product_id", "score"),
        f"{output_dir}/recommendations",
    )

    best_sellers = top_per_key(
        candidates, ["customer_id"], [desc("buyers"), "product_id"], places
    )
    write_table(
        _count_hits(recs, best_sellers, sales.filter(~before_cutoff)),
        f"{output_dir}/hits",
    )
    return recs


def _score_candidates(purchases: DataFrame, places: int) -> DataFrame:
    """Return each customer's candidate products with their ``buyers`` and ``score``.

    The score is monotonic in the buyer count within a category, and also across all categories the
    customer has never bought from. Each of these rankings can therefore be truncated to ``places``
    plus the number of its products the customer has already purchased, without changing the result.
    """
    candidates = lookup_join(
        _candidate_positions(purchases, places),
        _rank_products(purchases),
        ["ranking", "position"],
    )
    affinity = when(
        col("ranking") != _GLOBAL_RANKING, col("owned") / col("category_buyers")
    ).otherwise(0)
    global_prior = _PRIOR_PRODUCTS / max(purchases.count(), 1)
    score = (
        col("buyers") * (affinity + global_prior) / (col("all_owned") + _PRIOR_PRODUCTS)
    )
    scored = candidates.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
        F.max("buyers").alias("buyers"), F.max(score).alias("score")
    )
    return scored.join(purchases, _CUSTOMER_PRODUCT_KEY, "left_anti")


def _explode_rankings(df: DataFrame) -> DataFrame:
    """Explode each row into two: one for its category ``ranking`` and one for the global ranking."""
    return df.withColumn(
        "ranking",
        explode(array(col("category_id").cast("string"), lit(_GLOBAL_RANKING))),
    )


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Return each product's ``position`` by buyer count, both within its category and globally."""
    products = materialize(
        purchases.groupBy("category_id", "product_id").agg(count("*").alias("buyers"))
    )
    categories = products.groupBy("category_id").agg(
        F.sum("buyers").alias("category_buyers")
    )
    exploded = _explode_rankings(products).withColumn("descending", -col("buyers"))
    ranked = with_row_number(
        exploded, ["ranking"], ["descending", "product_id"], "position"
    )
    return materialize(lookup_join(ranked, categories, "category_id", like=products))


def _candidate_positions(purchases: DataFrame, places: int) -> DataFrame:
    """Return one row per customer, ranking and candidate ``position``. Long rankings are partitioned by page."""
    counts = (
        _explode_rankings(purchases)
        .groupBy("customer_id", "ranking")
        .agg(count("*").alias("owned"))
    )
    counts = materialize(
        counts.withColumn(
            "all_owned", F.max("owned").over(Window.partitionBy("customer_id"))
        )
    )
    depth = col("owned") + places
    pages = counts.withColumn(
        "first", explode(sequence(lit(1), depth, lit(_PAGE_SIZE)))
    )
    shuffled = pages.repartition(
        task_count(purchases, growth=10 * places), "customer_id", "ranking", "first"
    )
    return shuffled.withColumn(
        "position",
        explode(sequence("first", least(col("first") + _PAGE_SIZE - 1, depth))),
    )


def _count_hits(
    recs: DataFrame, baseline: DataFrame, holdout_sales: DataFrame
) -> DataFrame:
    all_recs = union_by_name(
        [
            recs.withColumn("by_model", lit(True)),
            baseline.withColumn("by_model", lit(False)),
        ]
    )
    hits = all_recs.join(
        holdout_sales.select(*_CUSTOMER_PRODUCT_KEY).distinct(), _CUSTOMER_PRODUCT_KEY
    )
    return hits.selectExpr(
        "count_if(by_model) AS model_hits", "count_if(NOT by_model) AS baseline_hits"
    )
