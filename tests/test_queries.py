"""Check each query that has reference SQL against it, using the sample tables plus edge-case rows."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from edgeloom.queries.catalog import all_queries, expected_sql
from tests.helpers import assert_matches_sql, get_executed_plan, session_settings

QUERIES = {name: query for name, query in all_queries().items() if expected_sql(query)}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_expected_sql(spark, odd_data, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_data), expected_sql(QUERIES[name]), odd_data
    )


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize(
    "name",
    [
        "adjacency_documents",
        "edge_keys_as_of",
        "exposure_periods",
        "partition_key_skew",
        "label_propagation_communities",
        "landmark_shortest_paths",
    ],
)
def test_group_splitting_and_edge_partitioning_preserve_results(spark, odd_data, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_data), expected_sql(QUERIES[name]), odd_data
    )


@pytest.mark.parametrize(
    "name", ["collection_upsert", "collection_compaction", "collection_key_backfill"]
)
def test_maintenance_result_plan_is_a_single_file_scan(spark, small_data, name):
    plan = get_executed_plan(QUERIES[name](spark, small_data))
    assert plan.count("FileScan") == 1 and not re.search("Join|Exchange", plan)


def test_link_check_join_does_not_reparse_json(spark, small_data):
    assert not re.search(
        "(?i)json|body",
        get_executed_plan(QUERIES["collection_link_check"](spark, small_data)),
    )


def test_trade_graph_uses_numeric_join_keys(spark, small_data):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joins = re.findall(
            r"Join .*",
            get_executed_plan(QUERIES["trade_graph_documents"](spark, small_data)),
        )
    assert len(joins) == 3 and not any("concat" in join for join in joins)


@pytest.mark.parametrize(
    "name",
    ["stream_files_to_graph", "storage_to_connector_load", "keyed_collection_refresh"],
)
def test_jobs_return_empty_result_for_empty_input(spark, small_data, tmp_path, name):
    for path in Path(small_data).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), tmp_path / path.name)
    assert QUERIES[name](spark, str(tmp_path)).count() == 0
