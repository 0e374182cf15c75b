"""Tests that approximate query results stay within their error bounds."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from edgeloom.operators.sketches import find_heavy_hitters
from edgeloom.queries import estimates
from edgeloom.queries.shared_sql import STORED_CTE
from tests.brute_force import ReferenceGraph
from tests.helpers import bag, connect_duckdb


def test_approx_active_vertices_is_within_tolerance(spark, medium_data):
    changes = (
        connect_duckdb(medium_data)
        .sql("SELECT CAST(changed_at AS DATE), fromid, toid FROM relation_changes")
        .fetchall()
    )
    estimated = estimates.approx_active_vertices(spark, medium_data).collect()
    assert sorted(row.change_date for row in estimated) == sorted(
        {day for day, *_ in changes}
    )
    for end_date, *counts in estimated:
        for days, estimate in zip((1, 7), counts, strict=True):
            active_ids = {
                key
                for day, *endpoints in changes
                if end_date - timedelta(days) < day <= end_date
                for key in endpoints
            }
            assert estimate == pytest.approx(len(active_ids - {None}), rel=0.03, abs=1)


def test_approx_document_size_percentiles_are_within_tolerance(spark, odd_data):
    documents = (
        connect_duckdb(odd_data)
        .sql(f"WITH {STORED_CTE} SELECT is_edge, strlen(body) FROM stored")
        .fetchall()
    )
    estimated = estimates.approx_document_sizes(spark, odd_data).collect()
    assert bag(row[:2] for row in estimated) == bag(
        (kind, p) for kind in ("vertex", "edge") for p in (50, 90, 99)
    )
    for row in estimated:
        sizes = [size for is_edge, size in documents if is_edge == (row.kind == "edge")]
        assert (row.documents, row.max_bytes) == (len(sizes), max(sizes))
        assert row.size_bytes in sizes
        assert (
            100 * sum(size <= row.size_bytes for size in sizes) / len(sizes)
            >= row.percentile - 0.5
        )
        assert (
            100 * sum(size < row.size_bytes for size in sizes) / len(sizes)
            <= row.percentile + 0.5
        )


def test_approx_hot_endpoints_match_exact_counts(spark, odd_data):
    expected = connect_duckdb(odd_data).sql(
        """SELECT side, id, count(*), sum(count(*)) OVER (PARTITION BY side) AS total
           FROM (UNPIVOT relations ON fromid, toid INTO NAME side VALUE id) GROUP BY side, id
           QUALIFY 200 * count(*) >= total"""
    )
    assert bag(estimates.approx_hot_endpoints(spark, odd_data)) == bag(
        expected.fetchall()
    )


def test_finds_heavy_hitters_at_threshold_regardless_of_position(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id < 1000, "first")
        .when(row_id >= 199_000, "last")
        .when(row_id % 198 == 0, "")
    )
    df = spark.range(200_000, numPartitions=20).select(
        value.otherwise(row_id.cast("string")).alias("value")
    )
    assert bag(find_heavy_hitters(df, ["value"])) == bag(
        ("value", key, 1000, 200_000) for key in ("first", "last", "")
    )


def test_approx_reach_is_within_tolerance(spark, odd_data, either_way_of_holding_edges):
    reference = ReferenceGraph.read(odd_data)
    estimated = {
        row.id: row[1:] for row in estimates.approx_reach(spark, odd_data).collect()
    }
    reachable = {
        key: neighbours | {key} for key, neighbours in reference.around.items()
    }
    assert {key: row[0] for key, row in estimated.items()} == {
        key: len(ids) for key, ids in reachable.items()
    }
    for hop_index in (1, 2):
        reachable = {
            key: reachable[key].union(*(reachable[v] for v in neighbours))
            for key, neighbours in reference.around.items()
        }
        assert all(
            estimated[key][hop_index] == pytest.approx(len(ids), rel=0.1)
            for key, ids in reachable.items()
        )
    assert all(list(row) == sorted(row) for row in estimated.values())
