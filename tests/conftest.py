"""Shared fixtures for the Spark session and test datasets."""

import os
import shutil

import pytest
from pyspark.sql.functions import col

from eventlens.queries.inputs import read_raw_events
from eventlens.session import build_session
from tests.odd_tables import make_empty_tables, generate_edge_case_tables, write_tables
from tests.support import SKEWED_ROW_COUNT


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has a DST transition in the data's date range; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def datasets(data_root, tmp_path_factory):
    """Return dataset paths by name: two scale factors, synthetic edge cases and empty tables."""
    sample_paths = {name: f"{data_root}/{name}" for name in ("sf0.001", "sf0.01")}
    generated = {"odd": generate_edge_case_tables(seed=1), "empty": make_empty_tables()}
    return sample_paths | {
        name: write_tables(tmp_path_factory.mktemp(name), generated[name])
        for name in generated
    }


@pytest.fixture(scope="session")
def busy_account(spark, datasets, tmp_path_factory):
    """Return the path to a skewed copy of the edge-case dataset.

    One user accounts for nearly all events, some of which precede that user's first view.
    """
    folder = tmp_path_factory.mktemp("busy") / "tables"
    shutil.copytree(
        datasets["odd"], folder, ignore=shutil.ignore_patterns("shop_events.*")
    )
    offset_seconds = "id * 20 + pmod(xxhash64(id), 1000000) / 1000000"
    event_time = (
        f"TIMESTAMP_NTZ '2023-12-20' + make_dt_interval(0, 0, 0, {offset_seconds})"
    )
    event_name = (
        "array('add_to_cart', 'view_product', 'checkout', 'purchase')[int(id % 4)]"
    )
    skewed_events = spark.range(SKEWED_ROW_COUNT).selectExpr(
        "7L", event_name, event_time, "1L", "id % 5000", event_time
    )
    events = read_raw_events(spark, datasets["odd"]).filter(
        ~col("user_id").eqNullSafe(7)
    )
    events.union(skewed_events).write.parquet(f"{folder}/shop_events.parquet")
    return str(folder)
