import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from crowdpulse.session import build_session
    scratch = tempfile.mkdtemp(prefix="crowdpulse-tests-")
    s = build_session("crowdpulse-tests", master="local[*]",
                      conf={"spark.sql.shuffle.partitions": "8",
                            "spark.checkpoint.dir": scratch})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="crowdpulse-run-")
