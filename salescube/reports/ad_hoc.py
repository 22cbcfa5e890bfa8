"""Ad hoc SQL queries on the source tables, for analyses the cube does not support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescube.sources.source import SourceLike, open_source, scan_query

# The star schema has a monthly grain, so staffing by weekday (0 is Monday) and hour needs the raw sales.
TRADING_HOURS = """
SELECT weekday(sold_at) AS weekday, hour(sold_at) AS hour, count(*) AS sale_count, sum(quantity) AS quantity,
       CAST(sum(quantity * unit_price) AS decimal(18, 2)) AS amount
FROM {sale_records} GROUP BY ALL
"""


def query_source_files(
    spark: SparkSession, source: SourceLike, statement: str = TRADING_HOURS
) -> DataFrame:
    """Run Spark SQL with ``{table}`` placeholders for source tables. Defaults to sales by weekday and hour."""
    return scan_query(open_source(spark, source), statement)
