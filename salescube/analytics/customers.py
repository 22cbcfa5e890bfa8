"""Customer analytics: rankings, RFM scores, cohort retention, channel attribution and households."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    lit,
    months_between,
    posexplode,
    trunc,
    when,
)

from salescube.functions.labels import CHANNEL_NAMES, label, sales_channel
from salescube.functions.measures import (
    MEASURES,
    exact_total,
    line_amount,
    safe_divide,
    round_measures,
    sale_totals,
)
from salescube.functions.text import extract_phone_numbers
from salescube.operators.graphs import connected_components
from salescube.operators.joins import lookup_join
from salescube.operators.running import running_totals, top_per_key
from salescube.plans.dimensions import customer_members
from salescube.plans.sales import join_to_sales, with_measures, sales_summary
from salescube.runtime.scratch import materialize
from salescube.sources.source import SourceLike, open_source

_NUM_SCORE_BUCKETS = 5


def top_customers_per_store(
    spark: SparkSession, source: SourceLike, places: int = 5
) -> DataFrame:
    """Return the top known customers per store and year, ranked by rounded amount with ties broken by id."""
    tables = open_source(spark, source)
    totals = round_measures(sales_summary(tables, ["store_id", "year", "customer_id"]))
    enriched = lookup_join(
        totals, customer_members(tables), "customer_id", like=tables["sale_records"]
    )
    top_customers = top_per_key(
        enriched, ["store_id", "year"], [desc("amount"), "customer_id"], places
    )
    return top_customers.select(
        "store_id", "year", "place", "customer_id", "customer_name", *MEASURES
    )


def customer_rfm_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Score buyers 1 to 5 on recency, frequency and monetary value, by the fraction ranked strictly lower."""
    day = col("sold_at").cast("date").alias("day")
    customers = materialize(
        open_source(spark, source)["sale_records"]
        .groupBy("customer_id", day)
        .agg(F.sum(line_amount()).alias("amount"))
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("last_day"),
            count("*").alias("visit_days"),
            exact_total("amount").alias("spending"),
        )
    )
    num_buyers, latest_date = customers.agg(count("*"), F.max("last_day")).first()
    recency = datediff(lit(latest_date).cast("date"), "last_day")
    metrics = {
        "r_score": -recency,
        "f_score": col("visit_days"),
        "m_score": col("spending"),
    }

    # The three metrics share one running count, so each metric's ranks are offset by its index * num_buyers.
    metric_values = customers.select(
        posexplode(array(*metrics.values())).alias("scale", "merit")
    )
    ranked = running_totals(
        metric_values.groupBy("scale", "merit").count(),
        ["scale", "merit"],
        up_to=col("count"),
    )
    bucket = expr(
        f"({_NUM_SCORE_BUCKETS} * (up_to - count - scale * {num_buyers}L)) div {max(num_buyers, 1)}"
    ).alias("step")
    # Collect only the score thresholds (at most twelve) to avoid joining the ranks back.
    thresholds = (
        ranked.groupBy("scale", bucket)
        .agg(F.min("merit").alias("merit"))
        .filter("step > 0")
        .collect()
    )

    def compute_score(metric_index: int, metric: Column) -> Column:
        candidate_buckets = [
            when(metric >= row.merit, row.step)
            for row in thresholds
            if row.scale == metric_index
        ]
        return array_max(array(lit(0), *candidate_buckets)) + 1

    scores = [
        compute_score(i, metric).alias(name)
        for i, (name, metric) in enumerate(metrics.items())
    ]
    return customers.select(
        "customer_id", recency.alias("recency_days"), "visit_days", "spending", *scores
    )


def cohort_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month. Excludes returns."""
    purchases = open_source(spark, source)["sale_records"].filter(col("quantity") > 0)
    # One row per customer and month, then per cohort and month, so the month count bounds both windows' partitions.
    active_months = purchases.select(
        "customer_id", trunc(col("sold_at").cast("date"), "month").alias("month")
    ).distinct()
    with_cohort = active_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_counts = with_cohort.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers")
    )
    with_size = active_counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size.withColumn(
        "retention", safe_divide("active_customers", "cohort_size")
    )


def channel_at_sale_time(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare the warehouse channel with ``channel_then``, derived from logins as of the sale time.

    A login with a null registration date is treated as having always existed.
    """
    tables = open_source(spark, source)
    registered_at = col("registered_at")
    accounts = (
        tables["logins"]
        .groupBy("customer_id")
        .agg(
            bool_or(registered_at.isNull()).alias("undated"),
            F.min(registered_at).alias("first_login"),
        )
    )
    channels = {
        "channel_name": sales_channel(col("undated").isNotNull()),
        "channel_then": sales_channel(
            col("undated") | (col("first_login") <= col("sold_at"))
        ),
    }
    sales = with_measures(
        join_to_sales(tables["sale_records"], tables, accounts, "customer_id", "left")
    )
    totals = (
        sales.withColumns(channels)
        .groupBy("year", "month", *channels)
        .agg(*sale_totals())
    )
    return round_measures(totals).withColumns(
        {name: label(col(name), CHANNEL_NAMES) for name in channels}
    )


def customer_households(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group customers connected by shared phone numbers into households, keyed by their lowest customer id."""
    customers = open_source(spark, source)["customers"]
    phones = customers.select(
        "customer_id",
        explode(extract_phone_numbers("home_phone", "mobile_phone")).alias("number"),
    )
    # Linking to the lowest customer id per phone number needs one edge per customer instead of one per pair.
    min_id_per_phone = phones.groupBy("number").agg(
        F.min("customer_id").alias("first_holder")
    )
    components = connected_components(
        lookup_join(phones, min_id_per_phone, "number").select(
            "customer_id", "first_holder"
        )
    )

    with_component = customers.join(
        components.toDF("customer_id", "head"), "customer_id", "left"
    )
    members = with_component.select(
        "customer_id", coalesce("head", "customer_id").alias("household_id")
    )
    households = components.select(col("component").alias("household_id"))
    sizes = households.groupBy("household_id").agg(
        (count("*") + 1).alias("household_size")
    )
    with_size = lookup_join(
        members, sizes, "household_id", "left", like=households
    ).fillna(1, "household_size")
    return with_size.select("customer_id", "household_id", "household_size")
