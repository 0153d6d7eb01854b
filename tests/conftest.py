import os

import pytest

from opslens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ck = str(tmp_path_factory.mktemp("checkpoints"))
    s = build_session("local[4]", shuffle_partitions=8, extra={"spark.checkpoint.dir": ck,
                                                                "spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
