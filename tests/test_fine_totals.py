"""Test high-cardinality aggregation by customer and employee, which yields nearly one group per sale."""

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from salescube.plans.sales import NATURAL_LATTICE, sales_summary
from salescube.sources.source import open_source
from tests.shuffles import collect_stage_metrics


def test_peak_task_memory_does_not_grow_with_input_size(frugal, corner, tmp_path):
    source = open_source(frugal, corner)

    def measure_peak_memory(copies: int) -> int:
        sales_df = frugal.range(copies, numPartitions=1).crossJoin(
            broadcast(source["sale_records"])
        )
        sales_df.withColumn("customer_id", col("id")).drop("id").write.parquet(
            path := f"{tmp_path}/{copies}"
        )
        totals_df = sales_summary(
            source.replace(sale_records=frugal.read.parquet(path)),
            NATURAL_LATTICE.dimensions,
        )
        sale_counts = []
        stages = collect_stage_metrics(
            frugal,
            lambda: sale_counts.extend(totals_df.agg(F.sum("sale_count")).first()),
        )
        assert sale_counts == [copies * sales_summary(source, []).first().sale_count]
        return max(stages, key=lambda stage: stage.inputRecords()).peakExecutionMemory()

    assert measure_peak_memory(100_000) <= measure_peak_memory(20_000)
