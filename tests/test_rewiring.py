"""Merging a few aliases in a large graph. The test data is synthetic."""

from edgeloom.analytics.identity import merge_aliases
from edgeloom.operators.graph import PropertyGraph
from tests.helpers import bag, build_numbered_graph, session_settings, shuffled_bytes


def test_merge_aliases_joins_only_alias_edges(spark, monkeypatch):
    monkeypatch.setattr("edgeloom.operators.keyed.HOT_KEY_ROWS", 100, raising=False)
    graph = build_numbered_graph(
        spark, 2_000, "id + 1", "id", *(f"hash(id, {salt})" for salt in range(20))
    )
    duplicate_edges = graph.vertices.selectExpr(
        "'101'", "if(id < 1000, '7', NULL)", "'knows'"
    )
    graph = PropertyGraph(graph.vertices, graph.edges.union(duplicate_edges))
    canonical_ids = {
        str(base_id + offset): str(base_id)
        for base_id in range(0, 2_000, 100)
        for offset in (0, 1)
    }
    aliases = spark.createDataFrame(
        list(canonical_ids.items()), "id string, person_id string"
    )
    with shuffled_bytes(spark) as shuffled:
        edges = graph.edges.distinct().collect()
        baseline_bytes = shuffled()

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled_bytes(spark) as shuffled:
        merged = bag(merge_aliases(graph, aliases).edges)
        assert shuffled() < 1.5 * baseline_bytes
    remapped = (
        (canonical_ids.get(src, src), canonical_ids.get(dst, dst), label, src == dst)
        for src, dst, label in edges
    )
    assert merged == bag(
        {
            (src, dst, label)
            for src, dst, label, was_self_loop in remapped
            if was_self_loop or src != dst
        }
    )
