"""Shared fixtures. Use the repeatable `--export NAME` option to select the test datasets."""

import os
from pathlib import Path

import pytest

from furlong.features.duels import MAX_FIELD_SIZE_CONF
from furlong.operators.groups import GROUP_ROWS_SETTING
from furlong.runtime import BROADCAST_BYTES_SETTING, build_session
from furlong.sources.warehouse import Warehouse
from tests.hot_tables import write_skewed_tables

# The "odd" export is a small edge-case dataset with nulls, duplicate rows and duplicate keys.
DEFAULT_EXPORTS = ["sf0.01", "odd"]


def pytest_addoption(parser):
    parser.addoption("--export", action="append", help="a folder in TEST_DATA_DIR")


def pytest_generate_tests(metafunc):
    if "export_name" in metafunc.fixturenames:
        names = metafunc.config.getoption("--export", None) or DEFAULT_EXPORTS
        metafunc.parametrize("export_name", names, scope="session")


def get_exports_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def export(export_name) -> str:
    export_dir = get_exports_dir() / export_name
    if export_name == "odd" and not export_dir.exists():
        pytest.skip("TEST_DATA_DIR has no export of odd rows")
    return str(export_dir)


@pytest.fixture(scope="session")
def smallest_export() -> str:
    return str(get_exports_dir() / "sf0.001")


@pytest.fixture(scope="session")
def hot_export(tmp_path_factory, smallest_export) -> str:
    export_dir = tmp_path_factory.mktemp("hot")
    write_skewed_tables(Path(smallest_export), export_dir)
    return str(export_dir)


@pytest.fixture(scope="session")
def spark():
    # Use a session time zone far from both UTC and Paris to verify that no result depends on it.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.stage.maxConsecutiveAttempts": "10",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["ordinary", "split"])
def group_sizes(request, settings):
    """Run a test twice: with the defaults, and with limits low enough to make groups oversized."""
    if request.param == "split":
        settings({GROUP_ROWS_SETTING: 1, MAX_FIELD_SIZE_CONF: 4})


@pytest.fixture(params=["broadcast", "shuffled"])
def broadcast_limit(request, settings):
    """Run a test twice: with the defaults, and with broadcast joins disabled."""
    if request.param == "shuffled":
        settings(
            {BROADCAST_BYTES_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
        )
