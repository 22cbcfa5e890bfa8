import os
from pathlib import Path

import pytest

from salescube.runtime.session import build_session
from tests.shops import (
    build_edge_case_dataset,
    build_minimal_dataset,
    write_source_tables,
)

pytest.register_assert_rewrite("tests.comparison")

TEST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{TEST_JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir / 'derby.log'}",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large(spark):
    """A session in which no table counts as small, so that jobs take their plans for large inputs.

    Its time zone is far from the machine's and has daylight saving, which no result may show.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def frugal(spark):
    """Return a session whose broadcast threshold fits a small change set but not the target tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    return session


@pytest.fixture(params=["spark", "large"])
def either(request):
    """Parametrize a test over the default session and the one with auto-broadcast disabled."""
    return request.getfixturevalue(request.param)


def get_test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def big_data() -> str:
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def corner(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("corner"), **build_minimal_dataset()
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_dataset()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))
