import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from inventa.config import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="inventa-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def roots():
    base = data_dir()
    out = {"sf0.001": f"{base}/sf0.001"}
    if os.path.isdir(f"{base}/odd"):
        out["odd"] = f"{base}/odd"
    return out


@pytest.fixture(scope="session")
def data_dir_all():
    return data_dir()
