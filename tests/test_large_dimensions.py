"""Test jobs on a large sales table whose product, employee and customer dimensions are too large to broadcast."""

from collections.abc import Callable

import duckdb
import pytest

from salescube.jobs import JOBS
from salescube.quality import sql as quality_sql
from salescube.reports import sql as reports_sql
from salescube.sources.schemas import DATABASE_TABLES
from tests.comparison import assert_matches_sql
from tests.shuffles import collect_stage_metrics

SALE_COPIES, MEMBER_COPIES = 50_000, 1000

_SHIFTED_ID_COLUMNS = {
    "products": "product_id",
    "employees": "employee_id",
    "customers": "customer_id",
    "sale_records": "sale_id",
}


@pytest.fixture(scope="module")
def chain(corner, tmp_path_factory) -> str:
    """Scale up the minimal dataset by replicating each sale and adding dimension rows that no sale references."""
    folder = tmp_path_factory.mktemp("chain")
    for table in DATABASE_TABLES:
        query = f"FROM '{corner}/{table.name}.parquet'"
        if id_col := _SHIFTED_ID_COLUMNS.get(table.name):
            copies = SALE_COPIES if id_col == "sale_id" else MEMBER_COPIES
            query = f"SELECT t.* REPLACE ({id_col} + 1000003 * range AS {id_col}) {query} t, range({copies})"
        duckdb.sql(query).write_parquet(f"{folder}/{table.name}.parquet")
    return str(folder)


def assert_sales_not_shuffled(spark, folder: str, job: Callable, query: str) -> None:
    """Assert that the job matches the reference query and every stage shuffles fewer than ``SALE_COPIES`` rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    stages = collect_stage_metrics(
        session, lambda: assert_matches_sql(job(session, folder), folder, query)
    )
    assert 0 < max(stage.shuffleWriteRecords() for stage in stages) < SALE_COPIES


def test_reconcile_cube(spark, chain):
    assert_sales_not_shuffled(
        spark, chain, JOBS["reconcile_cube"], quality_sql.RECONCILE_CUBE
    )


def test_publish_sql_tables(spark, chain):
    assert_sales_not_shuffled(
        spark, chain, JOBS["publish_sql_tables"], reports_sql.PUBLISH_SQL_TABLES
    )
