"""Fixtures for Spark sessions and league datasets. Each catalog query runs once per dataset."""

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from pitchlab.plans.scratch import SHARED_FOLDER_SETTING
from pitchlab.queries.catalog import QUERIES
from pitchlab.session import get_session
from tests.builders import stress_session
from tests.compare import run_reference_sql, collect_rows
from tests.odd_league import write_edge_case_league

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -XX:ReservedCodeCacheSize=1g -XX:TieredStopAtLevel=1"
)

# Disable Hypothesis deadlines: Spark shares the machine, so per-example timings are unreliable.
settings.register_profile("beside Spark", deadline=None)
settings.load_profile("beside Spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled and a hot-key threshold of a few dozen rows."""
    return stress_session(spark)


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the test tables")
    return os.environ["TEST_DATA_DIR"]


class League:
    """Runs queries concurrently over a directory of tables and caches their results."""

    def __init__(self, spark: SparkSession, data: str, pool: ThreadPoolExecutor):
        self.spark = spark
        self.data = data
        self._pool = pool
        self._results: dict[str, Future] = {}

    def start(self, name: str) -> Future:
        if name not in self._results:
            query = QUERIES[name]
            self._results[name] = self._pool.submit(
                lambda: collect_rows(query(self.spark, self.data))
            )
        return self._results[name]

    def result(self, name: str) -> list[dict]:
        return self.start(name).result()

    def sql(self, name: str) -> list[dict]:
        return run_reference_sql(self.data, name)


@pytest.fixture(scope="session", params=["recorded", "odd"])
def league(request, tmp_path_factory):
    """Yield the recorded dataset on the default session or synthetic edge cases on the stress session."""
    if request.param == "recorded":
        session = request.getfixturevalue("spark")
        data = f"{request.getfixturevalue('data_root')}/sf0.01"
    else:
        session = request.getfixturevalue("strained")
        data = write_edge_case_league(tmp_path_factory.mktemp("odd"))
    pool = ThreadPoolExecutor(6)
    dataset = League(session, data, pool)
    for test in request.session.items:
        params = test.callspec.params if hasattr(test, "callspec") else {}
        if params.get("league") == request.param and "query" in params:
            dataset.start(params["query"])
    yield dataset
    pool.shutdown(cancel_futures=True)
