"""Report SQL for clients that query the star schema by table name through a shared Spark catalog."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salescube.functions.measures import MEASURES
from salescube.plans.dimensions import DIMENSIONS, YEAR, get_dimensions
from salescube.plans.star import REPORT_GROUPINGS, REPORTS, SALES_CUBE, Grouping
from salescube.runtime.actions import union_by_name
from salescube.runtime.scratch import output_folder, write_table
from salescube.sources.provisioning import sql_name
from salescube.sources.source import SourceLike, open_source
from salescube.warehouse.load import WarehouseLoad


def build_report_sql(database: str, grouping: Grouping) -> str:
    """Build SQL for one grouping's labelled cube cells. The query filters on null keys and does not aggregate."""
    dimensions = get_dimensions(grouping)
    prefix = f"{sql_name(database)}."
    labels = [
        f"CAST({d.key} AS int) AS year" if d is YEAR else ", ".join(d.labels)
        for d in dimensions
    ]
    predicates = [
        f"{d.key} IS {'NOT NULL' if d in dimensions else 'NULL'}"
        for d in DIMENSIONS.values()
    ]
    return "\n".join(
        [
            f"SELECT {', '.join([*labels, *MEASURES])} FROM {prefix}{SALES_CUBE.name}",
            *(f"JOIN {prefix}{d.table.name} USING ({d.key})" for d in dimensions),
            f"WHERE {' AND '.join(predicates)}",
        ]
    )


def query_catalog_reports(spark: SparkSession, database: str) -> DataFrame:
    """Union the six reports and the grand total, tagged by ``report_name``. Unused label columns are null."""
    reports = (
        spark.sql(build_report_sql(database, grouping)).withColumn(
            "report_name", lit(name)
        )
        for name, grouping in (REPORTS | {"grand_total": ()}).items()
    )
    labels = (label for dimension in DIMENSIONS.values() for label in dimension.labels)
    return union_by_name(reports).select("report_name", *labels, *MEASURES)


def publish_sql_tables(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    database: str | None = None,
    groupings: Iterable[Grouping] | None = REPORT_GROUPINGS,
    closing: date = date(2025, 1, 1),
) -> DataFrame:
    """Publish two loads under the same table names and return the reports a new session sees after each.

    Load 1 contains sales before the ``closing`` date; load 2 contains all sales. Both store the report
    groupings plus any extra ``groupings`` (None means all 256). A new database is created if
    ``database`` is omitted.
    """
    tables = open_source(spark, source)
    folder = output_folder(spark, target, "named-tables")
    database = database or f"salescube_{uuid.uuid4().hex}"
    groupings = None if groupings is None else [*REPORT_GROUPINGS, *groupings]
    results = []
    for load_no, load_tables in enumerate(
        [tables.before(closing, "sale_records"), tables], start=1
    ):
        WarehouseLoad(
            spark, load_tables, f"{folder}/warehouse", groupings, database=database
        ).run()
        # Write the results now, before the table names are repointed to the next load.
        path = f"{folder}/answers-{load_no}"
        written = write_table(query_catalog_reports(spark.newSession(), database), path)
        results.append(
            spark.read.schema(written.schema)
            .parquet(path)
            .select(lit(load_no).alias("load_no"), "*")
        )
    return union_by_name(results)
