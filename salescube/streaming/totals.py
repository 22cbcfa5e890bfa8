"""Incrementally maintained sales aggregates. Late-arriving sales count towards their event-time period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, window, year

from salescube.changes.upkeep import (
    PERIOD_COLUMN,
    JournalledTable,
    merge_totals,
    append_new,
    difference,
    filter_by_incoming_keys,
    collect_periods,
)
from salescube.functions.labels import (
    IN_STORE,
    ONLINE,
    sales_channel,
    replace_keys_with_names,
)
from salescube.functions.measures import (
    COUNTED_MEASURES,
    round_measures,
    sale_totals,
    scale_measures,
)
from salescube.operators.cube import cube
from salescube.operators.lattice import Lattice
from salescube.plans.sales import (
    distinct_keys,
    join_product,
    with_measures,
    sales_summary,
    with_sales,
)
from salescube.runtime.actions import union_by_name
from salescube.runtime.scratch import materialize
from salescube.sources.snapshots import Draft
from salescube.sources.source import Source
from salescube.streaming.batches import run_batches

CUBE = "type_category_cube"
WINDOWS = "category_windows"
CHANNEL_TOTALS = "channel_totals"
OFFLINE_MONTHS = JournalledTable(
    "offline_months", ("customer_id", "year", "month", "batch")
)

_ONLINE_CUSTOMERS = "online_customers"
_LATTICE = Lattice(("type_key", "category_id", "channel_key", "month", "year"))


def maintain_cube(
    sales: DataFrame, source: Source, target: str, every: str | None = None
) -> DataFrame:
    """Incrementally update and return a cube by type, category, channel, month and year.

    ``source`` supplies the products, employees and logins. Measures are stored unrounded.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        summary_df = sales_summary(with_sales(source, batch_df), _LATTICE.dimensions)
        merge_totals(draft, CUBE, cube(summary_df, _LATTICE, COUNTED_MEASURES))

    return replace_keys_with_names(
        round_measures(run_batches(sales, target, process_batch, every)[CUBE])
    ).drop("sale_count")


def maintain_category_windows(
    sales: DataFrame,
    source: Source,
    target: str,
    days: int = 7,
    every: str | None = None,
) -> DataFrame:
    """Upsert and return per-category totals over sliding windows that start each day at midnight.

    Spark's window state is bounded by the number of categories times calendar days, so no watermark is needed.
    """
    windows_df = (
        with_measures(join_product(sales, source))
        .groupBy("category_id", window("sold_at", f"{days} days", "1 day"))
        .agg(*sale_totals())
        .select(
            "category_id",
            col("window.start").cast("date").alias("window_start"),
            *COUNTED_MEASURES,
        )
        .withColumn(PERIOD_COLUMN, year("window_start"))
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df)
        if WINDOWS not in draft:
            draft.create(WINDOWS, updates_df.schema, PERIOD_COLUMN)
        if years := collect_periods(updates_df):
            unchanged_df = draft.read(WINDOWS, years).join(
                updates_df, ["category_id", "window_start"], "left_anti"
            )
            draft.overwrite(
                WINDOWS,
                union_by_name([unchanged_df, updates_df]).repartition(PERIOD_COLUMN),
                years,
            )

    return round_measures(
        run_batches(windows_df, target, process_batch, every)[WINDOWS]
    ).drop(PERIOD_COLUMN)


def maintain_channel_totals(
    sales: DataFrame,
    logins: DataFrame,
    target: str,
    every: str | None = None,
    buckets: int = 32,
) -> DataFrame:
    """Incrementally update and return monthly totals per channel from the sales and login streams.

    Monthly totals are also stored for each customer without a login, hash-partitioned by customer into
    ``buckets``; the first batch fixes the bucket count. On a customer's first login, their totals are read
    from that bucket, reassigned to the online channel and deleted from the bucket, so no sale is read twice.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        bucket = pmod(
            F.hash("customer_id"), lit(draft.notes.setdefault("buckets", buckets))
        )
        registered_df = distinct_keys(batch_df.filter("is_login"), "customer_id")
        newly_online_df = append_new(
            draft, _ONLINE_CUSTOMERS, registered_df, "customer_id"
        )

        sales_df = with_measures(batch_df.filter("NOT is_login")).withColumn(
            "batch", lit(draft.version)
        )
        sales_df = materialize(
            sales_df.groupBy(*OFFLINE_MONTHS.key).agg(*sale_totals())
        )
        online_df = filter_by_incoming_keys(
            draft[_ONLINE_CUSTOMERS], sales_df, "customer_id"
        ).withColumn("has_login", lit(True))
        enriched_df = sales_df.join(online_df, "customer_id", "left")
        offline_df = (
            enriched_df.filter("has_login IS NULL")
            .drop("has_login")
            .withColumn(PERIOD_COLUMN, bucket)
        )
        deltas = [
            enriched_df.withColumn("channel_key", sales_channel(col("has_login")))
        ]
        if OFFLINE_MONTHS.name not in draft:
            OFFLINE_MONTHS.create(draft, offline_df)
        else:
            affected_buckets = collect_periods(
                newly_online_df.withColumn(PERIOD_COLUMN, bucket)
            )
            existing_df = OFFLINE_MONTHS.read(
                draft,
                affected_buckets,
                lambda df: filter_by_incoming_keys(df, newly_online_df, "customer_id"),
            )
            reassigned_df = OFFLINE_MONTHS.record(
                draft, difference(existing_df, offline_df)
            ).filter("sign < 0")
            deltas.append(
                scale_measures(reassigned_df, -1).withColumn(
                    "channel_key", lit(IN_STORE)
                )
            )
            deltas.append(reassigned_df.withColumn("channel_key", lit(ONLINE)))
        merge_totals(
            draft,
            CHANNEL_TOTALS,
            union_by_name(deltas).select(
                "channel_key", "year", "month", *COUNTED_MEASURES
            ),
        )

    events_df = union_by_name(
        [
            sales.selectExpr("*", "false AS is_login"),
            logins.selectExpr("customer_id", "true AS is_login"),
        ]
    )
    return replace_keys_with_names(
        round_measures(
            run_batches(events_df, target, process_batch, every)[CHANNEL_TOTALS]
        )
    )
