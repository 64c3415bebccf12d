import os
from pathlib import Path

import pytest

from kithlens.plans.extracts import Network
from kithlens.session import build_session
from tests import odd_rows
from tests.support import read_rows, table, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data sets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small dataset plus handwritten edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_rows.ROWS.items():
        write_rows(
            data_dir / f"{name}.parquet", name, read_rows(small_dir, name) + rows
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def village(spark) -> Network:
    """Return a synthetic six-user network, small enough to verify every report by hand."""
    profiles = [
        (1, "Ann Lee", "American", 7, "Chess"),
        (2, "Bo Diaz", "Welsh", 7, "Tennis"),
        (3, "Ann Lee", "American", 12, "Chess"),
        (4, "Cy Park", "american", 3, "Archery"),
        (5, "Di Shah", "Welsh ", 9, "Bridge"),
        (10, "Ed Moss", "Welsh", 50, "Fishing"),
    ]
    friendships = [
        (1, 1, 2, "991231", "Friend"),
        (2, 3, 1, "050607", "Family"),
        (3, 1, 4, "700101", "Other"),
        (4, 2, 3, "230915", "Partner"),
        (5, 5, 4, "000229", "Relative"),
    ]
    access_log = [
        (1, 1, 2, "just viewed", 10),
        (2, 1, 2, "left a note", 500_000),
        (3, 1, 3, "left a like", 200_000),
        (4, 2, 1, "just viewed", 129_600),
        (5, 3, 0, "reported", 129_601),
        (6, 3, 0, "just viewed", 900_000),
        (7, 4, 2, "added a friendship", 300_000),
        (8, 4, 4, "just viewed", 999_999),
    ]
    table_rows = (profiles, friendships, access_log)
    return Network(
        *[
            table(spark, name, rows)
            for name, rows in zip(Network._fields, table_rows, strict=True)
        ]
    )
