import os

import pytest

from chalkline.session import build_session
from chalkline.sources.store import Store
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


def get_dir_from_env(env_var):
    if env_var not in os.environ:
        pytest.fail(
            f"Set the environment variable {env_var}; README.md says what its folder must hold",
            pytrace=False,
        )
    return os.environ[env_var]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # The default page size targets large inputs and would exhaust the heap with many small concurrent tasks.
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(get_dir_from_env("TEST_DATA_DIR"), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(get_dir_from_env("TEST_DATA_DIR"), "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(get_dir_from_env("TEST_DATA_DIR"), "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
