import os
from pathlib import Path

import pytest

from tests.shop import ShopBuilder
from tests.support import write_tables
from tests.tangled import generate_dirty_tables
from tillbook.jobs.warehouse import Warehouse
from tillbook.session import build_session

# On tables this small, the optimising JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="tangled",
        help="comma-separated data sets on which all queries are compared with their SQL twins:"
        " 'tangled', 'empty' or folders in TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillbook-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extract(data_dir):
    """Directory of realistic tables, large enough for model evaluation."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory):
    """Directory of synthetic tables with dirty data and edge cases."""
    return write_tables(tmp_path_factory.mktemp("tangled"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["extract", "tangled"])
def either_folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def shop(spark):
    return ShopBuilder(spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
