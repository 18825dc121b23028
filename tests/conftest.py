import os
import tempfile

import pytest

from ledgerkit.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app_name="ledgerkit-tests", shuffle_partitions=4,
        extra={"spark.driver.memory": "6g",
               "spark.checkpoint.dir": tempfile.mkdtemp(prefix="ledgerkit-test-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="ledgerkit-test-")
