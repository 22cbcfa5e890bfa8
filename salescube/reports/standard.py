"""The six standard reports, computed from the source tables or the warehouse.

Rows are grouped by id and displayed by label, so entities with the same name remain separate rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salescube.cubes.on_demand import compute_cuboid
from salescube.functions.measures import MEASURES, round_measures
from salescube.operators.cube import grand_total
from salescube.plans.dimensions import get_dimensions
from salescube.plans.star import REPORT_GROUPINGS, REPORTS
from salescube.runtime.actions import run_concurrently, union_by_name
from salescube.runtime.scratch import output_folder, write_table
from salescube.sources.snapshots import Snapshot
from salescube.sources.source import SourceLike, open_source
from salescube.warehouse.load import WarehouseLoad
from salescube.warehouse.reading import labelled_cuboid


def sales_by_type_category(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum quantity and amount by product type and category, excluding untyped products and unknown categories."""
    return _report_from_source(spark, source, "sales_by_type_category")


def sales_by_employee_month(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum quantity and amount by employee, month and year."""
    return _report_from_source(spark, source, "sales_by_employee_month")


def sales_by_employee(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum quantity and amount by employee, excluding employees with no sales."""
    return _report_from_source(spark, source, "sales_by_employee")


def sales_by_employee_store(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum quantity and amount by employee and store location, excluding stores with no address."""
    return _report_from_source(spark, source, "sales_by_employee_store")


def sales_by_customer_month(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum quantity and amount by customer, month and year, excluding unknown customers."""
    return _report_from_source(spark, source, "sales_by_customer_month")


def sales_by_customer_channel_month(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Sum quantity and amount by customer, sales channel, month and year, excluding unknown customers."""
    return _report_from_source(spark, source, "sales_by_customer_channel_month")


def write_reports(
    warehouse: Snapshot, folder: str, report_names: Iterable[str] = REPORTS
) -> DataFrame:
    """Build reports using only the warehouse, overwrite ``folder/<report>`` and return each report's totals."""

    def write_report(name: str) -> DataFrame:
        written = write_table(
            labelled_cuboid(warehouse, REPORTS[name]), f"{folder}/{name}"
        )
        totals = grand_total(
            written.withColumn("row_count", lit(1)), ["row_count", *MEASURES]
        )
        return totals.select(lit(name).alias("report_name"), "*")

    return round_measures(
        union_by_name(run_concurrently(warehouse.spark, write_report, report_names))
    )


def report_pack(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load the report groupings into the warehouse, then write all six reports from its tables."""
    folder = output_folder(spark, target, "report-pack")
    warehouse = WarehouseLoad(
        spark, source, f"{folder}/warehouse", REPORT_GROUPINGS
    ).run()
    return write_reports(warehouse, f"{folder}/reports")


def _report_from_source(
    spark: SparkSession, source: SourceLike, name: str
) -> DataFrame:
    labels = [
        label
        for dimension in get_dimensions(REPORTS[name])
        for label in dimension.labels
    ]
    return compute_cuboid(open_source(spark, source), REPORTS[name]).select(
        *labels, *MEASURES
    )
