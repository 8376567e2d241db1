import os
from pathlib import Path

import pytest

from frostline.schemas import TABLE_SCHEMAS
from frostline.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import add_parquet_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "frostline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes any accidental conversion of a local timestamp to an instant.
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark):
    """A session with automatic broadcast joins and partition coalescing disabled, to mimic plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, records in make_edge_case_tables().items():
        add_parquet_file(data_dir, name, records[::2])
        add_parquet_file(data_dir, name, records[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Empty tables, except for one unparseable extract, because the jobs fail if there are no raw files."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        add_parquet_file(
            data_dir,
            name,
            make_edge_case_tables()[name][3:4] if name == "raw_files" else [],
        )
    return str(data_dir)
