"""Shared fixtures for the Spark session, test datasets and query runs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quayline.queries.catalog import all_queries
from quayline.session import build_session
from quayline.sources.store import Store
from tests import awkward_tables
from tests.support import QueryRun

# Queries on small tables mostly wait on short jobs, so run several concurrently.
MAX_CONCURRENT_QUERIES = 7


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        # Retry failed tasks once to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The JVM's optimizing compiler costs more than it saves on inputs this small.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC"
            " -XX:ReservedCodeCacheSize=700m -XX:MetaspaceSize=512m -Xms4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, Path]:
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": data_root / "sf0.001",
        "medium": data_root / "sf0.01",
        "awkward": awkward_tables.write(tmp_path_factory.mktemp("awkward")),
        "empty": awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(scope="session", autouse=True)
def started_runs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dirs: dict[str, Path],
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[str, Future]]:
    """Submit every ``query@data`` that a selected test requests through the ``run`` fixture."""
    specs = (
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    )
    run_ids = dict.fromkeys(
        spec.params["run"] for spec in specs if "run" in spec.params
    )
    queries = all_queries()
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    futures = {}
    for run_id in run_ids:
        name, dataset = run_id.split("@")
        out_dir = tmp_path_factory.mktemp(name)
        futures[run_id] = pool.submit(
            QueryRun.of, spark, queries[name], data_dirs[dataset], out_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request: pytest.FixtureRequest, started_runs: dict[str, Future]) -> QueryRun:
    return started_runs[request.param].result()


@pytest.fixture
def tuned(spark: SparkSession) -> Callable[[dict[str, object]], SparkSession]:
    """Return a factory for sessions that override SQL settings without affecting the shared one."""

    def create_session(settings: dict[str, object]) -> SparkSession:
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_session
