"""PageRank over multiple vertex blocks. The test data is synthetic."""

import pytest

from edgeloom.analytics.pagerank import pagerank
from edgeloom.scratch import Scratch
from tests.brute_force import ReferenceGraph
from tests.helpers import build_numbered_graph, shuffled_bytes

PEOPLE, KNOWN = 3_000, 12


@pytest.fixture
def graph(spark, monkeypatch, everything_is_large):
    """Build a graph in which every tenth vertex is a dangling node and vertex 1 links to every vertex."""
    monkeypatch.setattr(
        "edgeloom.analytics.pagerank.BLOCK_ENTRIES", 9_000, raising=False
    )
    graph = build_numbered_graph(
        spark,
        PEOPLE,
        *(f"if(id % 10 = 0, id, hash(id, {salt}))" for salt in range(KNOWN)),
    )
    return type(graph)(
        graph.vertices,
        graph.edges.union(graph.vertices.selectExpr("'1'", "id", "'knows'")),
    )


def assert_pagerank_exact_and_lightweight(spark, graph, seed_filter):
    reference = ReferenceGraph(map(str, range(PEOPLE)), graph.edges.collect())
    seed_ids = (
        reference.ids
        if seed_filter is None
        else {row.id for row in graph.vertices.where(seed_filter).collect()}
    )
    with shuffled_bytes(spark) as shuffled:
        ranks = pagerank(graph, iterations=16, start=seed_filter)
        assert shuffled() < 6 * 16 * PEOPLE * KNOWN
    assert dict(ranks.collect()) == pytest.approx(
        reference.pagerank(16, seed_ids), rel=1e-9
    )


def test_iteration_shuffles_less_than_one_double_per_edge(spark, graph):
    assert_pagerank_exact_and_lightweight(spark, graph, None)


def test_personalized_pagerank_propagates_across_blocks_within_shuffle_limit(
    spark, graph
):
    assert_pagerank_exact_and_lightweight(
        spark, graph, graph.vertices["id"].isin("1", "10", "999")
    )


def test_state_stores_one_double_per_vertex_regardless_of_block_count(
    spark, graph, monkeypatch
):
    original_keep, state_sizes = Scratch.keep, []

    def spy_keep(scratch, df):
        materialized_df = original_keep(scratch, df)
        if "values" in materialized_df.columns:
            state_sizes.append(
                materialized_df.selectExpr("sum(length(`values`))").first()[0]
            )
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    ranks = pagerank(graph, iterations=5, start=graph.vertices["id"] == "999")
    assert state_sizes and max(state_sizes) < 1.5 * 8 * PEOPLE
    reference = ReferenceGraph(map(str, range(PEOPLE)), graph.edges.collect())
    assert dict(ranks.collect()) == pytest.approx(
        reference.pagerank(5, {"999"}), rel=1e-9
    )
