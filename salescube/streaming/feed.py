"""Streaming jobs that ingest and apply the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from salescube.changes.feed import (
    ACCEPTED_TABLE,
    DML_OPERATIONS,
    QUARANTINE_TABLE,
    accepted_lines,
    validate_feed,
    get_rejected_records,
)
from salescube.changes.ledger import SALES_TABLE, partition_by_month, merge_changes
from salescube.changes.upkeep import merge_totals, append_new
from salescube.functions.measures import COUNTED_MEASURES, round_measures
from salescube.plans.sales import with_measures
from salescube.runtime.actions import union_by_name, together
from salescube.runtime.scratch import materialize
from salescube.sources.snapshots import Draft, open_snapshot
from salescube.streaming.batches import run_batches

DAILY_TOTALS = "daily_totals"


def load_feed(feed: DataFrame, target: str, every: str | None = None) -> DataFrame:
    """Write each feed record once to the typed accepted table or to quarantine, and return daily record counts."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        validated_df = materialize(validate_feed(batch_df))
        together(
            draft.spark,
            lambda: append_new(
                draft, ACCEPTED_TABLE, accepted_lines(validated_df), "log_id"
            ),
            lambda: append_new(
                draft, QUARANTINE_TABLE, get_rejected_records(validated_df), "log_id"
            ),
        )

    snapshot = run_batches(feed, target, process_batch, every)
    records_df = union_by_name(
        [
            snapshot[ACCEPTED_TABLE].select("logged_at", "dml"),
            snapshot[QUARANTINE_TABLE].select("logged_at"),
        ]
    )
    return records_df.groupBy(col("logged_at").cast("date").alias("log_date")).agg(
        *(
            count_if(col("dml") == dml).alias(f"{dml.lower()}s")
            for dml in DML_OPERATIONS
        ),
        count_if(col("dml").isNull()).alias("rejected"),
    )


def apply_corrections(
    feed: DataFrame, initial_sales_df: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Merge the change feed into the sales table and its daily totals, and return the totals.

    An empty target is initialised from ``initial_sales_df``. Each batch appends its changes to the table's journal.
    """
    snapshot = open_snapshot(feed.sparkSession, target)
    if SALES_TABLE.name not in snapshot:
        initial_draft = snapshot.draft()
        SALES_TABLE.create(initial_draft, partition_by_month(initial_sales_df))
        merge_totals(
            initial_draft, DAILY_TOTALS, _project_daily_measures(initial_sales_df)
        )
        initial_draft.publish()

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        merge_totals(
            draft, DAILY_TOTALS, _project_daily_measures(merge_changes(draft, batch_df))
        )

    return round_measures(run_batches(feed, target, process_batch, every)[DAILY_TOTALS])


def _project_daily_measures(sales_df: DataFrame) -> DataFrame:
    return with_measures(sales_df).select(
        col("sold_at").cast("date").alias("sale_date"), *COUNTED_MEASURES
    )
