import os
from pathlib import Path

import pytest

from hazemill.session import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    WHOLE_FILE_BYTES,
    build_session,
)
from hazemill.storage.warehouse import Warehouse
from tests import networks


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving, to expose time zone bugs."""
    session = build_session(
        "hazemill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample dataset of about 80 stations."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return networks.write(
        tmp_path_factory.mktemp("awkward"), networks.make_edge_case_network()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return networks.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    overridden_keys = []

    def set_conf(key: str, value) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(configure):
    """Lower thresholds so small data exercises the code paths for large tables and skewed keys."""
    configure(BROADCAST_BYTES.key, 0)
    configure(GROUP_ROWS.key, 40)
    configure(WHOLE_FILE_BYTES.key, 400)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
