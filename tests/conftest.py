import os

import pytest

from firmframe import build_session
from tests.support import settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="folder of TEST_DATA_DIR to run queries on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Tests run many short queries once each, so the C2 JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(tables_root, request):
    return os.path.join(tables_root, request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def large_data_dir(tables_root):
    """Return the path of a dataset large enough for model evaluation."""
    return os.path.join(tables_root, "sf0.1")


@pytest.fixture
def at_scale(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic plans for large inputs."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
