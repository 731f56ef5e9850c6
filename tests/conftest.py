import os
from pathlib import Path

import pytest

from pennantry import build_session
from tests.messy_season import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"-XX:+UseParallelGC -Xmn400m -Dderby.stream.error.file={tmp_dir}/derby.log"
    )
    # Allow two attempts per task so tests can inject a failure into the first.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Write a small synthetic season with every kind of edge-case row and return its path."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows by table to a new source folder; other tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
