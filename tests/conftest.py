import multiprocessing
import os
from collections.abc import Iterator
from multiprocessing.pool import AsyncResult

import pytest
from pyspark.sql import SparkSession

from tiffin.session import build_session, configure


def start_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, for which the JVM's optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=600m -XX:+UseParallelGC",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = start_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Return a session with partition coalescing and automatic broadcast joins disabled to simulate large inputs."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds the extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the extracts sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


def _is_comparison_test(item: pytest.Item) -> bool:
    return item.originalname == "test_job_matches_its_definition"


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_is_comparison_test)


@pytest.fixture(scope="session", autouse=True)
def comparisons(request, tmp_path_factory) -> Iterator[AsyncResult | None]:
    """Run the selected SQL comparisons in a subprocess, in parallel with the other tests. Results are reported last."""
    cases = list(filter(_is_comparison_test, request.session.items))
    if not cases:
        yield None
        return
    jobs = [case.callspec.params["job"] for case in cases]
    extract_dir = tmp_path_factory.mktemp("extract")
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(
            cases[0].module.failures_of,
            (jobs, request.getfixturevalue("data_dir"), extract_dir),
        )
