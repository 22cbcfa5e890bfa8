"""Sessionisation of a sales stream into shopping trips."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exists, explode, lit, make_date

from salescube.changes.upkeep import (
    PERIOD_COLUMN,
    JournalledTable,
    difference,
    filter_by_incoming_keys,
    collect_periods,
)
from salescube.functions.dates import year_month
from salescube.functions.measures import COUNTED_MEASURES, round_measures, sale_measures
from salescube.operators.timelines import merge_sessions
from salescube.runtime.actions import union_by_name
from salescube.runtime.scratch import materialize
from salescube.sources.snapshots import Draft
from salescube.streaming.batches import run_batches

TRIPS = JournalledTable("trips", ("customer_id", "started_at"))

_MAX_GAP = timedelta(days=28)


def maintain_trips(
    sales: DataFrame,
    target: str,
    gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> DataFrame:
    """Sessionise each customer's sales into trips with at most ``gap`` between sales, and return the stored trips.

    Trips are partitioned by start month. A late-arriving sale may extend a trip or merge two, so each
    batch reads its customers' trips from the affected partitions and appends any changes to the journal.
    """
    if gap > _MAX_GAP:
        raise ValueError(
            "a pause within a trip cannot be longer than the shortest month"
        )

    def build_trips(intervals_df: DataFrame) -> DataFrame:
        return merge_sessions(
            intervals_df, "customer_id", gap, COUNTED_MEASURES
        ).withColumn(PERIOD_COLUMN, year_month("started_at"))

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        sold_at = col("sold_at")
        intervals_df = batch_df.select(
            "customer_id",
            sold_at.alias("started_at"),
            sold_at.alias("ended_at"),
            *sale_measures(),
        )
        if TRIPS.name not in draft:
            TRIPS.create(draft, build_trips(intervals_df))
        elif months := _affected_months(draft, batch_df, gap):
            existing_df = materialize(
                TRIPS.read(
                    draft,
                    months,
                    lambda df: filter_by_incoming_keys(df, batch_df, "customer_id"),
                )
            )
            TRIPS.record(
                draft,
                difference(
                    existing_df,
                    build_trips(
                        union_by_name([existing_df.drop(PERIOD_COLUMN), intervals_df])
                    ),
                ),
            )

    return round_measures(
        TRIPS.read(run_batches(sales, target, process_batch, every))
    ).drop(PERIOD_COLUMN)


def _affected_months(draft: Draft, sales: DataFrame, gap: timedelta) -> list[int]:
    """Return the months within ``gap`` of a sale, plus the start months of stored trips that overlap them."""
    month_array = array(
        *(year_month(col("sold_at") + lit(sign * gap)) for sign in (-1, 0, 1))
    )
    batch_months = collect_periods(
        sales.select(explode(month_array).alias(PERIOD_COLUMN))
    )
    if not batch_months:
        return batch_months
    earlier_months = [
        month
        for month in draft.partitions(TRIPS.name)
        if month < batch_months[-1] and month not in batch_months
    ]
    trips_df = union_by_name(
        [draft.read(TRIPS.name, earlier_months), draft[TRIPS.journal]]
    )
    # A simple comparison allows predicate pushdown, so Parquet statistics can skip months whose trips ended earlier.
    lower_bound = make_date(
        lit(batch_months[0] // 100), lit(batch_months[0] % 100), lit(1)
    ).cast("timestamp_ntz")
    overlaps_batch = exists(
        lit(batch_months),
        lambda month: month.between(col(PERIOD_COLUMN), year_month("ended_at")),
    )
    return sorted(
        {
            *batch_months,
            *collect_periods(
                trips_df.filter(col("ended_at") >= lower_bound).filter(overlaps_batch)
            ),
        }
    )
