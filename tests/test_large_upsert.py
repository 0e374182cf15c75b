"""Tests for a large upsert with duplicate document keys. The data is synthetic."""

from datetime import UTC, datetime

from edgeloom.operators.documents import build_plain_documents
from edgeloom.operators.graph import PropertyGraph
from edgeloom.operators.stored import pack_documents
from edgeloom.plans.maintain import upsert_documents
from edgeloom.sources.tables import Table
from tests.helpers import bag, build_numbered_graph, shuffled_bytes


def test_upsert_shuffles_documents_once_without_bodies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("edgeloom.operators.keyed.HOT_KEY_ROWS", 100, raising=False)
    collection = Table(spark, f"{tmp_path}/collection", partition_key="name")
    versions_df = spark.range(900, numPartitions=1).selectExpr(
        "'old' AS id", "'Old' AS name", "string(id) AS age"
    )
    collection.append(pack_documents(versions_df, datetime(2025, 1, 1, tzinfo=UTC), 1))
    graph = build_numbered_graph(
        spark, 2_000, *(f"id + {offset}" for offset in range(10))
    )
    duplicates_df = versions_df.selectExpr("'new'", "'New'", "age", "NULL")
    batch_df = build_plain_documents(
        PropertyGraph(graph.vertices.union(duplicates_df), graph.edges)
    )
    with shuffled_bytes(spark) as get_shuffle_bytes:
        batch_df.repartition("id").collect()
        baseline_bytes = get_shuffle_bytes()

    with shuffled_bytes(spark) as get_shuffle_bytes:
        merged_df = upsert_documents(
            collection, batch_df, f"{tmp_path}/rejected", precedence=["age"]
        )
        assert get_shuffle_bytes() < 1.3 * baseline_bytes
    assert merged_df.count() == merged_df.select("doc_no").distinct().count() == 22_002
    hot_keys_df = merged_df.where("id IN ('old', 'new')").select("id", "action", "body")
    assert bag(hot_keys_df) == bag(
        [("old", "kept", '{"age":"899"}'), ("new", "inserted", '{"age":"99"}')]
    )
