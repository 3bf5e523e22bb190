import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from seriesmill.session import build_session
from tests import awkward
from tests.support import LARGE_SCALE_CONF, CallLog, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs hundreds of tiny jobs, so compilation dominates the run time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a time zone with DST to expose arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow 2 attempts per task so that failed tasks are retried, as on a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a module's selected test cases concurrently, since a single small job leaves cores idle.

    Yields a function that submits ``func(**params)`` for each case and returns the futures keyed by test ID.
    """
    cases = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(6) as pool:
        yield lambda func: {
            case.nodeid: pool.submit(func, **case.callspec.params) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def log(tmp_path) -> CallLog:
    return CallLog(tmp_path / "calls.log")


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that doesn't exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def hot_keys(setting):
    for name, value in LARGE_SCALE_CONF.items():
        setting(name, value)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Return the sample data directory, then the edge-case one with every frequent key treated as a hot key."""
    if request.param == "awkward":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(f"{request.param}_dir")
