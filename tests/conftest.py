"""Shared fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farehouse.operators import frames
from farehouse.operators.zones import ZoneLookup
from farehouse.schema import TRIP_COLUMNS, to_ddl
from farehouse.sources.lake import Lake
from farehouse.sources.landing import Landing
from tests.builders import ZONES, trip_table, zone_table
from tests.odd_dataset import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a DST time zone. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample", "odd"])
def any_folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a raw DataFrame from `trip` rows."""
    return lambda *rows: spark.createDataFrame(trip_table(rows), to_ddl(TRIP_COLUMNS))


@pytest.fixture(scope="session")
def zones(spark):
    return ZoneLookup(spark.createDataFrame(zone_table(ZONES)))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def landing(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return Landing(spark, tmp_path / "landing")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test twice: with the default broadcast limit, and with the limit set to zero."""
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
