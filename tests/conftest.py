import os
import tempfile

import pytest

from adrank.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["ads_views", "product_views", "advertiser_ids", "published_top_ctr",
          "published_top_views"]


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(app_name="adrank-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch + "/checkpoint",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
