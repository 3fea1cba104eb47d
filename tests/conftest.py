import os
from pathlib import Path

import pytest

from roadpulse.session import build_session
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.log.level": "ERROR",
    }
    return build_session("tests", "local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def accidents(spark, sample_dir):
    return read_dataset(spark, sample_dir, "accidents")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, configure):
    """Run a test twice: with automatic broadcast joins enabled, then disabled."""
    if request.param == "shuffle":
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
