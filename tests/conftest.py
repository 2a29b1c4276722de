import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    read_table_rows,
    temporary_settings,
    write_csv_file,
    write_tables,
)
from tradeloom.marketplace.snapshot import FEED_SOURCES, SOURCES, TABLE_SOURCES
from tradeloom.session import create_session
from tradeloom.shop.calendar import CALENDAR, build_fiscal_calendar
from tradeloom.shop.tables import TABLES
from tradeloom.sources.store import Store

# The tests run thousands of tiny stages, too short to benefit from the JVM's slow optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark):
    """Disable broadcast joins and partition coalescing to exercise the query plans used for large data."""
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def valid_dir(tmp_path_factory):
    """Write skewed tables with edge-case text that pass all marketplace foreign key and range checks."""
    return write_tables(
        tmp_path_factory.mktemp("valid"), generate_edge_case_tables(seed=11, valid=True)
    )


@pytest.fixture(scope="session")
def marketplace_csv(tmp_path_factory, valid_dir):
    """Export the nine sources in `valid_dir` as CSV: seven single files and two directories."""
    csv_dir = tmp_path_factory.mktemp("marketplace_csv")
    for name in TABLE_SOURCES:
        write_csv_file(
            csv_dir / f"{name}.csv",
            SOURCES[name].columns,
            read_table_rows(valid_dir, SOURCES[name].name),
        )
    for file_id, feed, _, _, content in read_table_rows(valid_dir, "landing_files"):
        if feed in FEED_SOURCES:
            (csv_dir / feed).mkdir(exist_ok=True)
            (csv_dir / feed / f"{file_id}.csv").write_bytes(content)
    return csv_dir


@pytest.fixture(scope="session")
def shop_csv(tmp_path_factory, spark, awkward_dir):
    """Export the shop tables in `awkward_dir` and the fiscal calendar as one CSV file each."""
    csv_dir = tmp_path_factory.mktemp("shop_csv")
    for name, spec in TABLES.items():
        write_csv_file(
            csv_dir / f"{name}.csv",
            spec.columns,
            read_table_rows(awkward_dir, spec.name),
        )
    write_csv_file(
        csv_dir / "calendar.csv",
        CALENDAR.columns,
        build_fiscal_calendar(spark).select(*CALENDAR.columns).collect(),
    )
    return csv_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
