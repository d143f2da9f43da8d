import os
from pathlib import Path

import pytest

from cindergrid.session import build_session
from tests.odd_data import populate_edge_case_tables
from tests.support import LARGE_INPUT_CONF, Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cindergrid-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Tests run many tiny jobs that finish before the optimizing JIT compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample set sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return populate_edge_case_tables(Tables(tmp_path_factory.mktemp("odd"))).dir


@pytest.fixture
def tables(tmp_path) -> Tables:
    """Provide a data folder with initially empty tables."""
    return Tables(tmp_path / "data")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    for key, value in LARGE_INPUT_CONF.items():
        configure(key, value)
