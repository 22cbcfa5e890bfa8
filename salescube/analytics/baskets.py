"""Market basket analysis. A basket is the set of sales with the same customer, employee and timestamp."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    lit,
    percentile_approx,
    size,
    sort_array,
    struct,
    try_divide,
    year,
)

from salescube.functions.labels import replace_keys_with_names
from salescube.functions.measures import exact_total, line_amount
from salescube.operators.cooccurrence import frequent_pairs
from salescube.operators.joins import lookup_join
from salescube.plans.sales import join_channel, join_product
from salescube.runtime.actions import create_literal_df
from salescube.runtime.scratch import materialize
from salescube.sources.source import SourceLike, open_source

BASKET_KEYS = ("customer_id", "employee_id", "sold_at")

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_APPROX_ACCURACY = 5000


def basket_product_pairs(
    spark: SparkSession, source: SourceLike, minimum_baskets: int = 3
) -> DataFrame:
    """Return product pairs found in at least ``minimum_baskets`` baskets, with their ``lift``. Excludes returns."""
    sales = open_source(spark, source)["sale_records"].filter(col("quantity") > 0)
    basket_items = materialize(
        sales.select(*BASKET_KEYS, col("product_id").alias("item")).distinct()
    )
    num_baskets = basket_items.select(*BASKET_KEYS).distinct().count()
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= minimum_baskets)
    )

    candidates = lookup_join(basket_items, frequent_items, "item", "left_semi").select(
        struct(*BASKET_KEYS).alias("basket"), "item"
    )
    pairs = frequent_pairs(candidates, minimum_baskets).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    for side in "ab":
        product_col = f"product_{side}"
        counts = frequent_items.toDF(product_col, f"baskets_{side}")
        pairs = lookup_join(
            pairs,
            counts,
            product_col,
            like=basket_items.withColumnRenamed("item", product_col),
        )
    lift = (
        col("pair_baskets")
        * float(num_baskets)
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def frequent_category_sets(
    spark: SparkSession,
    source: SourceLike,
    minimum_baskets: int = 5,
    minimum_support: float = 0.005,
) -> DataFrame:
    """Mine frequent category itemsets from baskets with FP-growth. Excludes returns."""
    tables = open_source(spark, source)
    sales = join_product(tables["sale_records"].filter(col("quantity") > 0), tables)
    # The collected set is bounded by the number of categories, regardless of basket size.
    baskets = materialize(
        sales.groupBy(*BASKET_KEYS)
        .agg(collect_set("category_id").alias("items"))
        .select("items")
    )
    num_baskets = baskets.count()
    min_count = max(
        minimum_baskets, math.ceil(Fraction(str(minimum_support)) * num_baskets), 1
    )
    if min_count > num_baskets:
        itemsets = create_literal_df(spark, [], "items array<long>, freq long")
    else:
        # FP-growth rounds its threshold up; subtract 0.5 so floating-point error cannot push it past min_count.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / num_baskets,
            numPartitions=spark.sparkContext.defaultParallelism,
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias(
            "category_ids"
        ),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        try_divide("freq", lit(num_baskets)).alias("support"),
    )


def approx_basket_percentiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate p50, p90 and p99 basket value per channel and year using mergeable sketches."""
    tables = open_source(spark, source)
    # Keep each basket's lowest sale id so a hot customer's baskets can be salted like individual sales.
    basket_values = (
        tables["sale_records"]
        .groupBy(*BASKET_KEYS)
        .agg(
            exact_total(line_amount()).alias("value"), F.min("sale_id").alias("sale_id")
        )
    )
    estimates = percentile_approx(
        "value", list(_PERCENTILES.values()), _PERCENTILE_APPROX_ACCURACY
    )
    grouped = join_channel(basket_values, tables).groupBy(
        "channel_key", year("sold_at").alias("year")
    )
    percentile_cols = [estimates[i].alias(name) for i, name in enumerate(_PERCENTILES)]
    return replace_keys_with_names(
        grouped.agg(count("*").alias("baskets"), *percentile_cols)
    )
