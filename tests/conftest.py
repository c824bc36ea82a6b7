import os
import tempfile

import pytest

from oddsframe.session import get_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Split every key above the fair-share limit, however small the test tables, so the
    # range-chunked paths run in every job test.
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g", "spark.oddsframe.hotKeyMinRows": "0"}
    s = get_session("local[*]", "oddsframe-tests", conf)
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getConf().get("spark.checkpoint.dir", None)):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="oddsframe-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"
