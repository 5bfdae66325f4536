import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from basketweave import settings
from tests.support.shop import generate_shop_tables
from tests.support.tables import write_tables

# Low thresholds, so that a few rows count as a wide basket or a skewed group and almost nothing is broadcast.
TINY_LIMITS = {
    settings.WIDE_BASKET_ROWS.key: 6,
    settings.TILE_ITEMS.key: 3,
    settings.BLOCK_ROWS.key: 7,
    settings.BROADCAST_ROWS.key: 3,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("basketweave-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Create a session in which small inputs exercise the code paths for skew, large files and large lookups."""
    session = spark.newSession()
    for key, value in TINY_LIMITS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "cramped"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **generate_shop_tables())


@pytest.fixture(
    params=[("spark", "sample_dir"), ("cramped", "shop_dir")],
    ids=["sample", "odd_rows"],
)
def session_and_tables(request):
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
