import os
import shutil
from pathlib import Path

import pytest

from tallyhouse import Warehouse, build_session
from tallyhouse.plans.backfill import load_dimensions
from tests.builders import cost, write_feeds, make_master_data

# The tests run many tiny jobs, which finish before the optimising JIT compiler pays off.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose results that depend on session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def dimension_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("dimensions")
    source = write_feeds(
        spark, folder / "feeds", costs=[cost("A", 4)], **make_master_data()
    )
    with Warehouse(spark, str(folder / "warehouse")).transaction() as tx:
        load_dimensions(tx, source)
    return folder / "warehouse"


@pytest.fixture
def stocked(warehouse, dimension_folder):
    """Return a warehouse preloaded with the default master data: A costs 4 and B has no cost."""
    shutil.copytree(dimension_folder, warehouse.root.uri)
    return warehouse


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
