"""Shared Spark session and test data fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from payeelink.cluster import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.support import TINY_LIMITS, create_session, write_tables

# The tests run many short queries, which don't benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Small jobs spend most of their time waiting on Spark, so run a few concurrently.
PARALLEL_WORKERS = 3


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.payeelink.spreadTasks": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session where a few hundred rows exceed the broadcast, tile and per-task limits."""
    return create_session(spark, TINY_LIMITS)


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request):
    """Run a test against both the small-data and large-data code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    """Return a job output path that doesn't exist yet."""
    return str(tmp_path / "output")


def is_comparison(item):
    return hasattr(item.cls, "compare")


def pytest_collection_modifyitems(items):
    items.sort(key=is_comparison)


@pytest.fixture(scope="session", autouse=True)
def comparisons(request):
    """Start the selected SQL comparisons, which run concurrently with other tests and report last."""
    pool = ThreadPoolExecutor(PARALLEL_WORKERS)
    futures = {}
    for item in filter(is_comparison, request.session.items):
        test_class = item.cls
        job = item.callspec.params["job"]
        session = create_session(request.getfixturevalue("spark"), test_class.settings)
        data_dir = request.getfixturevalue(test_class.data)
        futures[test_class, job] = pool.submit(
            test_class.compare, session, data_dir, job
        )
    yield futures
    pool.shutdown(cancel_futures=True)
