import os

import pytest

from podium.session import build_session, checkpoint_root


def data_dir(sf: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, below TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="podium-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    checkpoint_root(s)
    yield s
    s.stop()
