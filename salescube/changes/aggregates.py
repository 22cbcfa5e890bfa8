"""Incremental aggregate updates, computed from the sales affected by the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from salescube.changes.feed import (
    accepted_lines,
    apply_changes,
    validate_feed,
    get_latest_changes,
)
from salescube.changes.ledger import (
    APPLIED_CHANGES_TABLE,
    get_affected_sales,
    log_changes,
    compute_net_delta,
)
from salescube.changes.upkeep import PERIOD_COLUMN, merge_totals, collect_periods
from salescube.functions.dates import year_month
from salescube.functions.measures import COUNTED_MEASURES, round_measures, to_cents
from salescube.operators.cube import cube
from salescube.operators.lattice import Lattice
from salescube.plans.sales import sales_summary, with_sales
from salescube.runtime.scratch import materialize, output_folder
from salescube.sources.snapshots import Snapshot, open_snapshot
from salescube.sources.source import Source, SourceLike, open_source

CUBE_TABLE = "category_store_cube"

_LATTICE = Lattice(("category_id", "store_id", "month", "year"), large=("store_id",))


def incremental_cube_update(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Apply the change feed to a cube by category, store, month and year, and return the cube.

    An empty target is initialised with the cube of all sales. Cells are stored with their sale count and
    unrounded amount, so that a sale can be retracted exactly.
    """
    tables = open_source(spark, source)
    snapshot = open_snapshot(spark, output_folder(spark, target, "cube"))
    if CUBE_TABLE not in snapshot:
        initial_draft = snapshot.draft()
        merge_totals(initial_draft, CUBE_TABLE, _build_cube_cells(tables))
        snapshot = initial_draft.publish()
    return round_measures(
        update_cube(snapshot, tables, tables["sale_feed"])[CUBE_TABLE]
    ).drop(PERIOD_COLUMN, "sale_count")


def update_cube(snapshot: Snapshot, source: Source, feed: DataFrame) -> Snapshot:
    """Apply feed records to the cube and publish a new snapshot. Only the affected sales are aggregated."""
    draft = snapshot.draft()
    changes = log_changes(draft, feed)
    old_sales = get_affected_sales(source["sale_records"], changes)
    if APPLIED_CHANGES_TABLE in snapshot:
        old_sales = apply_changes(
            old_sales,
            get_latest_changes(
                get_affected_sales(snapshot[APPLIED_CHANGES_TABLE], changes)
            ),
        )
    merge_totals(
        draft,
        CUBE_TABLE,
        _build_cube_cells(
            with_sales(source, materialize(compute_net_delta(old_sales, changes)))
        ),
    )
    return draft.publish()


def diff_warehouse_loads(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the cells of the employee-by-month report that the feed would add, remove or change."""
    tables = open_source(spark, source)
    group_keys = ["employee_id", "year", "month"]
    changes = materialize(
        get_latest_changes(accepted_lines(validate_feed(tables["sale_feed"])))
    )
    net_delta = materialize(
        compute_net_delta(get_affected_sales(tables["sale_records"], changes), changes)
    )
    delta_totals = sales_summary(with_sales(tables, net_delta), group_keys).select(
        *group_keys, struct(*COUNTED_MEASURES).alias("delta")
    )
    # Aggregate only the months affected by the feed.
    affected_month_sales = tables["sale_records"].filter(
        year_month("sold_at").isin(collect_periods(net_delta))
    )
    cells = delta_totals.join(
        sales_summary(with_sales(tables, affected_month_sales), group_keys),
        group_keys,
        "left",
    )

    new_count, new_quantity, new_amount = (
        col("delta")[m] + coalesce(m, lit(0)) for m in COUNTED_MEASURES
    )
    change_type = (
        when(col("sale_count").isNull(), "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    diff = cells.select(
        *group_keys,
        change_type.alias("change_type"),
        col("quantity").alias("old_quantity"),
        when(new_count > 0, new_quantity).alias("new_quantity"),
        to_cents("amount").alias("old_amount"),
        when(new_count > 0, to_cents(new_amount)).alias("new_amount"),
    )
    return diff.filter(
        "NOT (old_quantity <=> new_quantity AND old_amount <=> new_amount)"
    )


def _build_cube_cells(source: Source) -> DataFrame:
    """Build the cube cells, partitioned by year. Cells rolled up across all years go in partition 0."""
    cells = cube(sales_summary(source, _LATTICE.dimensions), _LATTICE, COUNTED_MEASURES)
    return cells.withColumn(PERIOD_COLUMN, coalesce("year", lit(0)))
