import os
import shutil
import tempfile

import pytest
from pyspark.sql import SparkSession

from airtrail import schemas
from tests.arrivals import arrive_file, split_table


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("airtrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="airtrail-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="airtrail-tests-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="airtrail-test-")


@pytest.fixture()
def feed(spark, sf0001, scratch):
    """A tables folder whose feeds arrive in three steps."""
    tables_dir = os.path.join(scratch, "tables")
    os.makedirs(tables_dir)
    for name in ("zone_boxes", "airline_codes"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(tables_dir, f"{name}.parquet"))
    positions = split_table(spark, sf0001, scratch, "position_polls", schemas.POSITION_POLLS, 3)
    weather = split_table(spark, sf0001, scratch, "weather_polls", schemas.WEATHER_POLLS, 3)

    def arrive(step):
        arrive_file(positions[step], os.path.join(tables_dir, "position_polls.parquet"), step)
        arrive_file(weather[step], os.path.join(tables_dir, "weather_polls.parquet"), step)

    return tables_dir, arrive
