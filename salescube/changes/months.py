"""Sales stored as a plain Parquet table, partitioned by month, that any tool can read directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from salescube.changes.ledger import (
    SALES_TABLE,
    partition_by_month,
    get_affected_sales,
    log_changes,
    compute_net_delta,
)
from salescube.changes.upkeep import (
    PERIOD_COLUMN,
    repartition_for_write,
    collect_periods,
    rebuild_partitions,
)
from salescube.functions.measures import exact_total, sums
from salescube.plans.sales import with_measures
from salescube.runtime.actions import union_by_name, together
from salescube.runtime.files import Folder
from salescube.runtime.scratch import (
    materialize,
    output_folder,
    overwrite_writer,
    write_table,
)
from salescube.sources.snapshots import open_snapshot
from salescube.sources.source import SourceLike, open_source

_TABLE = "monthly_sales"
_STAGED = "restated_months"


class MonthlyPartitions:
    """Manage in-place overwrites of the ``target/monthly_sales/period=<yyyymm>`` partitions.

    Spark overwrites a partition in two steps, and a failure between them would lose its data. New partitions
    are therefore staged in the target first, and retained until all of them have been committed.
    """

    def __init__(self, spark: SparkSession, target: str, schema: StructType):
        self._spark = spark
        self._root = Folder(spark, target)
        self._schema = schema

    def open(self, initial_sales: DataFrame) -> DataFrame:
        """Return the stored sales, first initialising an empty table or completing an interrupted overwrite."""
        if not self._is_complete(_TABLE):
            self._write(_TABLE, repartition_for_write(initial_sales, SALES_TABLE.key))
        self.install_staged()
        return self.read()

    def read(self, name: str = _TABLE) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            f"{self._root.path}/{name}"
        )

    def replace(self, months: list[int], sales: DataFrame) -> None:
        """Overwrite the partitions for ``months`` with ``sales``. A month with no sales keeps an empty partition."""
        self._write(_STAGED, sales)
        empty_partitions = {f"{PERIOD_COLUMN}={month}" for month in months} - set(
            self._root.names(_STAGED)
        )
        self.install_staged()
        for partition in empty_partitions:
            write_table(
                self._nothing().drop(PERIOD_COLUMN),
                f"{self._root.path}/{_TABLE}/{partition}",
            )

    def install_staged(self) -> None:
        if self._is_complete(_STAGED) and any(
            name.startswith(PERIOD_COLUMN) for name in self._root.names(_STAGED)
        ):
            writer = self.read(_STAGED).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(f"{self._root.path}/{_TABLE}", "overwrite", PERIOD_COLUMN)
            self._write(_STAGED, self._nothing())

    def _nothing(self) -> DataFrame:
        return self.read().limit(0)

    def _is_complete(self, name: str) -> bool:
        return self._root.exists(f"{name}/_SUCCESS")

    def _write(self, name: str, sales: DataFrame) -> None:
        path = f"{self._root.path}/{name}"
        overwrite_writer(sales, path, [PERIOD_COLUMN]).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)


def restate_changed_months(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Rewrite the partitions changed by the feed, and return each month's row count and amount before and after.

    An empty target gets an initial full load first. Files in other partitions are left untouched. An
    interrupted run can be retried and produces the same partitions.
    """
    tables = open_source(spark, source)
    output_dir = output_folder(spark, target, "sales")
    initial_sales = partition_by_month(tables["sale_records"])
    partitions = MonthlyPartitions(spark, output_dir, initial_sales.schema)
    log_draft = open_snapshot(spark, output_dir).draft()
    stored_sales, changes = together(
        spark,
        lambda: partitions.open(initial_sales),
        lambda: log_changes(log_draft, tables["sale_feed"]),
    )
    net_delta = materialize(
        compute_net_delta(get_affected_sales(stored_sales, changes), changes)
    )
    totals_before = materialize(_aggregate_monthly_totals(stored_sales))

    changed_months = collect_periods(net_delta)
    is_rewritten = col(PERIOD_COLUMN).isin(changed_months)
    if changed_months:
        partitions.replace(
            changed_months,
            rebuild_partitions(
                stored_sales.filter(is_rewritten), net_delta, SALES_TABLE.key
            ),
        )
    log_draft.publish()

    totals_after = union_by_name(
        [
            totals_before.filter(~is_rewritten),
            materialize(
                _aggregate_monthly_totals(partitions.read().filter(is_rewritten))
            ),
        ]
    )
    stages = {"before": totals_before, "after": totals_after}
    combined_totals = union_by_name(
        totals.withColumn(stage, lit(True)) for stage, totals in stages.items()
    )
    return combined_totals.groupBy("year", "month").agg(
        *(
            F.sum(when(col(s), col("sale_count")).otherwise(0)).alias(f"rows_{s}")
            for s in stages
        ),
        *(
            exact_total(when(col(s), col("amount"))).alias(f"amount_{s}")
            for s in stages
        ),
        F.max(is_rewritten).alias("rewritten"),
    )


def _aggregate_monthly_totals(sales: DataFrame) -> DataFrame:
    return (
        with_measures(sales)
        .groupBy(PERIOD_COLUMN, "year", "month")
        .agg(*sums(["sale_count", "amount"]))
    )
