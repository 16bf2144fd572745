"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from creditmart.datamart import Datamart
from creditmart.operators.joins import ROWS_PER_KEY_SETTING
from creditmart.queries.catalog import all_queries
from creditmart.session import build_session
from tests.odd_sources import write_dirty_sources
from tests.tables import override_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    logging_conf = {"spark.ui.showConsoleProgress": "false", "spark.log.level": "ERROR"}
    resource_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    return build_session("local[*]", logging_conf | resource_conf | checkpoint_conf)


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """Write the tiny dataset with extra nulls, duplicates, conflicts and skew on one customer."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_dirty_sources(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run the queries for a module's selected `query` tests concurrently.

    Planning and scheduling dominate query time on small tables, so this saves minutes.
    """

    def run_query(name, data_dir, **options):
        df = all_queries()[name](spark, data_dir, **options)
        df.toArrow()
        return df

    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for test in request.session.items:
            if test.module is request.module and (
                marker := test.get_closest_marker("query")
            ):
                name, dir_fixture = marker.args
                data_dir = request.getfixturevalue(dir_fixture)
                futures[test] = pool.submit(run_query, name, data_dir, **marker.kwargs)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries):
    """Return the result of the query named by the test's `query` marker."""
    return running_queries[request.node].result()


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart(spark, str(tmp_path / "mart"))


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs: force salting, disable auto-broadcast and partition coalescing."""
    overrides = {
        ROWS_PER_KEY_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test once with the default settings and once with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def any_ansi_mode(request, spark):
    with override_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield
