import os

import pytest

from deskflow.session import build_session


def data_root(sf: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "deskflow-tests",
        master="local[4]",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")
