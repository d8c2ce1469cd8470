import os

import pytest

from viewfunnel.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "viewfunnel-tests", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 exports."""
    return os.environ["TEST_DATA_DIR"]
