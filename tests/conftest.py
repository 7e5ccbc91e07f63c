from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyloom.session import build_session
from tests.awkward import make_edge_case_tables, make_boundary_value_tables
from tests.support import add_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # The test data spans a daylight saving transition in this time zone, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead for thousands of tiny stages.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}"
        ),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return add_files(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def extreme(tmp_path_factory) -> str:
    return add_files(tmp_path_factory.mktemp("extreme"), **make_boundary_value_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return add_files(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def case_pool() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, case_pool) -> Callable[[Callable[..., None]], None]:
    """Run a check concurrently for all selected cases of a parametrised test, and report the current case's result.

    Small Spark jobs spend most of their time in query planning, so running them sequentially leaves cores idle.
    The check receives each case's parameters and must not depend on function-scoped fixtures.
    """
    pool, futures = case_pool

    def run(check: Callable[..., None]) -> None:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    return run
