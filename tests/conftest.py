import os
from pathlib import Path

import pytest

from broadsheet.sources.tables import Tables
from tests.support.oracle import DuckDBOracle
from tests.support.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-table code paths on small data: disable broadcasts and set the hot-key threshold to five rows."""
    configure("spark.broadsheet.broadcastBytes", -1)
    configure("spark.broadsheet.sliceRows", 5)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tables(spark, folder) -> Tables:
    return Tables(spark, folder)


@pytest.fixture(scope="session")
def oracle(folder) -> DuckDBOracle:
    return DuckDBOracle(folder)
