"""Shared fixtures for the Spark session and sample data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from edgeloom.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.edgeloom.buckets": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # The tests run thousands of tiny tasks, where allocating large memory pages would dominate the cost.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    """Return a directory of the small sample tables with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(Path(small_data, f"{name}.parquet"))
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample.column_names, row, strict=False)) for row in rows],
            sample.schema,
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def everything_is_large(monkeypatch):
    """Lower the thresholds for group splitting and edge partitioning so small inputs exercise those code paths."""
    monkeypatch.setattr("edgeloom.operators.ordered.MIN_BLOCK_ROWS", 1)
    monkeypatch.setattr("edgeloom.analytics.iteration.MAX_BROADCAST_EDGES", 0)
    monkeypatch.setattr("edgeloom.operators.pairing.PAGE_ROWS", 4)


@pytest.fixture(params=["broadcast", "partitioned"])
def either_way_of_holding_edges(request, monkeypatch):
    """Parametrize a test over broadcast and partitioned edges in iterative algorithms."""
    monkeypatch.setattr(
        "edgeloom.analytics.iteration.MAX_BROADCAST_EDGES",
        10**6 * (request.param == "broadcast"),
    )
