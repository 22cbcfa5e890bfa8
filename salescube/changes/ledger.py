"""A stored sales table, partitioned by month, that supports out-of-order changes.

A separate log tracks the changes applied so far. A record is applied only if it is newer than every logged
change for its sale, so redelivered and stale records are ignored, even after a delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescube.changes.feed import (
    QUARANTINE_TABLE,
    accepted_lines,
    validate_feed,
    get_latest_changes,
    get_rejected_records,
    get_upserted_sales,
)
from salescube.changes.upkeep import (
    PERIOD_COLUMN,
    JournalledTable,
    append_new,
    difference,
    filter_by_incoming_keys,
)
from salescube.functions.dates import year_month
from salescube.runtime.actions import together
from salescube.runtime.scratch import materialize, output_folder
from salescube.sources.schemas import SALE_RECORDS
from salescube.sources.snapshots import Draft, open_snapshot
from salescube.sources.source import SourceLike, open_source

SALES_TABLE = JournalledTable("sales", ("sale_id",))
APPLIED_CHANGES_TABLE = "applied_changes"


def partition_by_month(sales: DataFrame) -> DataFrame:
    """Select the sale columns and add the year-month partition column."""
    return sales.select(
        *SALE_RECORDS.columns, year_month("sold_at").alias(PERIOD_COLUMN)
    )


def log_changes(draft: Draft, feed: DataFrame) -> DataFrame:
    """Quarantine invalid records, and log and return each sale's latest change unless it is stale."""
    validated_feed = materialize(validate_feed(feed))
    changes = get_latest_changes(accepted_lines(validated_feed))
    if APPLIED_CHANGES_TABLE in draft:
        applied_changes = filter_by_incoming_keys(
            draft[APPLIED_CHANGES_TABLE], validated_feed, "sale_id"
        )
        max_log_ids = applied_changes.groupBy("sale_id").agg(
            F.max("log_id").alias("newest")
        )
        changes = (
            changes.join(max_log_ids, "sale_id", "left")
            .filter("newest IS NULL OR log_id > newest")
            .drop("newest")
        )
    new_changes, _ = together(
        draft.spark,
        lambda: draft.append(APPLIED_CHANGES_TABLE, changes),
        lambda: append_new(
            draft, QUARANTINE_TABLE, get_rejected_records(validated_feed), "log_id"
        ),
    )
    return new_changes


def get_affected_sales(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows whose ``sale_id`` appears in ``changes``."""
    return filter_by_incoming_keys(sales, changes, "sale_id")


def compute_net_delta(old_sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows removed (``sign`` -1) and added (``sign`` 1) by applying ``changes`` to ``old_sales``.

    No-op updates produce no rows.
    """
    return difference(
        partition_by_month(old_sales), partition_by_month(get_upserted_sales(changes))
    )


def merge_changes(draft: Draft, feed: DataFrame) -> DataFrame:
    """Apply feed records to the sales table and return the net delta."""
    changes = log_changes(draft, feed)
    old_sales = SALES_TABLE.read(
        draft, narrow=lambda sales: get_affected_sales(sales, changes)
    )
    return SALES_TABLE.record(draft, compute_net_delta(old_sales, changes))


def merge_sale_feed(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored sales table, and return the table.

    An empty target gets an initial full load first. The merge is atomic for readers.
    """
    tables = open_source(spark, source)
    snapshot = open_snapshot(spark, output_folder(spark, target, "sales"))
    if SALES_TABLE.name not in snapshot:
        initial_draft = snapshot.draft()
        SALES_TABLE.create(initial_draft, partition_by_month(tables["sale_records"]))
        snapshot = initial_draft.publish()
    draft = snapshot.draft()
    merge_changes(draft, tables["sale_feed"])
    SALES_TABLE.fold(draft)
    return SALES_TABLE.read(draft.publish()).drop(PERIOD_COLUMN)
