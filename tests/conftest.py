import os

import pytest

from quarry.session import STORE_CONF, build_session


def data_root(sf: str = "0.01") -> str:
    """Folder of the shared test tables at one scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        "quarry-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set(STORE_CONF, str(tmp_path_factory.mktemp("store")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("0.001")
