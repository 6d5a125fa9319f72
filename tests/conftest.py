"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from tests.comparing import assert_matches_sql
from tillhouse.queries.directory import all_queries
from tillhouse.queries.plain_sql import load_query_sql
from tillhouse.session import build_session
from tillhouse.sources.tables import Tables

# Use a time zone with DST so that any accidental time zone dependency changes a result.
TIME_ZONE = "America/New_York"

# Thousands of tiny queries run faster with the optimising JIT compiler disabled.
FAST_STARTUP_JVM_OPTIONS = ("-XX:TieredStopAtLevel=1", "-XX:ReservedCodeCacheSize=512m")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    jvm_options = [
        f"-Duser.timezone={TIME_ZONE}",
        f"-Dderby.system.home={spark_dir}",
        *FAST_STARTUP_JVM_OPTIONS,
    ]
    os.environ["SPARK_SUBMIT_OPTS"] = " ".join(jvm_options)
    spark_conf = {
        "spark.checkpoint.dir": f"{spark_dir}/shared",
        "spark.sql.warehouse.dir": f"{spark_dir}/catalog",
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def tables_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Tables]:
    """Return a factory that builds a Tables from rows keyed by table name. Unspecified tables are empty."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )


@pytest.fixture(scope="session", autouse=True)
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected SQL comparisons concurrently with earlier tests, since small queries leave cores idle."""

    def compare_with_sql(query_name: str, spark: SparkSession, data_dir: str) -> None:
        assert_matches_sql(
            all_queries()[query_name](spark, data_dir),
            data_dir,
            load_query_sql(query_name),
        )

    tests = (
        test
        for test in request.session.items
        if test.originalname == "test_query_matches_its_statement"
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        (query_name, data_fixture): pool.submit(
            compare_with_sql,
            query_name,
            *map(request.getfixturevalue, ("spark", data_fixture)),
        )
        for query_name, data_fixture in cases
    }
    pool.shutdown(cancel_futures=True)
