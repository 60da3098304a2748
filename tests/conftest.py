"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_extracts, make_invalid_extracts
from tests.comparisons import ComparisonCase
from tests.support import LARGE_DATA_CONF, write_extracts
from voltledger.session import build_session, session_settings
from voltledger.storage.findings import Findings

# The tests run thousands of tiny jobs, so reducing compilation overhead speeds them up.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
NO_CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def query_results(request, spark) -> Iterator[dict[ComparisonCase, Future]]:
    """Run the queries for the selected comparison tests in the background to use idle cores."""
    comparison_tests = [
        test for test in request.session.items if "comparison" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(
            case.run, spark, request.getfixturevalue(f"{case.extracts}_dir")
        )
        for case in (test.callspec.params["comparison"] for test in comparison_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(autouse=True)
def interpret_hand_built_rows(request, spark) -> Iterator[None]:
    """Disable Spark codegen unless the test runs on full extracts."""
    extract_fixtures = {"sample_dir", "large_dir", "data_dir"} & set(
        request.fixturenames
    )
    with session_settings(spark, {} if extract_fixtures else NO_CODEGEN_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("awkward"), make_edge_case_extracts())


@pytest.fixture(scope="session")
def refused_dir(spark, tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("refused"), make_invalid_extracts())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case extracts."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def findings(spark, tmp_path) -> Findings:
    return Findings(spark, str(tmp_path / "findings"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force small inputs through the large-data code paths."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Parametrize a test over the default and large-data configurations."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run comparison tests last so their background queries have time to finish."""
    items.sort(key=lambda test: "comparison" in test.fixturenames)
