import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from furlong.session import build_session
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    s = build_session("local[4]", app="furlong-tests", shuffle_partitions=8, checkpoint_dir=ckpt)
    s.conf.set("furlong.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    yield s
    s.stop()
