"""Compare graph algorithms with brute force on hubs, cycles, chains, disconnected components and edge-case rows."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from edgeloom.analytics import (
    cohesion,
    components,
    patterns,
    sharding,
    similarity,
    suggestions,
)
from edgeloom.analytics.pagerank import pagerank
from edgeloom.queries import analytics as queries
from tests.brute_force import ReferenceGraph
from tests.helpers import bag, build_graph

pytestmark = pytest.mark.usefixtures("everything_is_large")

BASE_IDS = [f"p{i}" for i in range(70)] + ["", "P1", "\uffff", "\U0001f600"]
HUBS, RING, CHAIN = (
    [f"{prefix}{i}" for i in range(size)]
    for prefix, size in (("h", 4), ("r", 6), ("c", 7))
)
IDS = [*BASE_IDS, *HUBS, *RING, *CHAIN, "x", "y", "z", "alone", "p1", None]


def make_relations():
    rng = random.Random(7)
    relations = [
        (
            rng.choice(BASE_IDS),
            rng.choice(BASE_IDS),
            rng.choice(["knows", "follows", None]),
        )
        for _ in range(130)
    ]
    for hub, edge_probability in zip(HUBS, (0.9, 0.5, 0.3, 0.2), strict=True):
        relations += [
            (vertex, hub, "knows")
            for vertex in BASE_IDS + HUBS
            if rng.random() < edge_probability
        ]
        relations += [
            (hub, vertex, "follows")
            for vertex in BASE_IDS
            if rng.random() < edge_probability / 2
        ]
    relations += [
        (a, b, "knows")
        for path in (RING + RING[:1], CHAIN, "xyzx")
        for a, b in pairwise(path)
    ]
    relations += [("r0", "x", "follows"), ("r3", "p3", "knows")]
    edge_case_rows = [
        ("c0", "ghost", "knows"),
        ("ghost", "p0", "knows"),
        (None, "p1", "knows"),
        ("alone", "alone", "knows"),
    ]
    return relations + relations[:10] + edge_case_rows


RELATIONS = make_relations()
PLAIN = ReferenceGraph(IDS, RELATIONS)
PLAIN_CONTACTS = ReferenceGraph(IDS, RELATIONS, "knows")


@pytest.fixture(scope="module")
def graph(spark):
    return build_graph(spark, IDS, RELATIONS)


@pytest.fixture(scope="module")
def contacts(graph):
    return graph.with_label("knows")


def test_connected_components(graph):
    assert bag(components.connected_components(graph)) == bag(
        PLAIN.components(PLAIN.around)
    )


def test_long_chain_forms_single_component(spark):
    ids = [f"{i:04}" for i in range(2000)]
    result_df = components.connected_components(
        build_graph(spark, ids, list(pairwise(ids)))
    )
    assert bag(result_df) == bag((vertex, "0000", 2000) for vertex in ids)


def test_strongly_connected_components(graph, either_way_of_holding_edges):
    assert bag(components.strongly_connected_components(graph)) == bag(
        PLAIN.components(PLAIN.out)
    )


def test_core_numbers(graph, either_way_of_holding_edges, monkeypatch):
    monkeypatch.setattr("edgeloom.analytics.iteration.MAX_CHANGE_TABLES", 3)
    assert bag(cohesion.core_numbers(graph)) == bag(PLAIN.core_numbers())


def test_triangle_counts(graph):
    neighbors = PLAIN.around
    expected = (
        (vertex, sum(b in neighbors[a] for a, b in combinations(neighbors[vertex], 2)))
        for vertex in neighbors
    )
    assert bag(cohesion.triangle_counts(graph).select("id", "triangles")) == bag(
        expected
    )


@pytest.mark.parametrize("hub_degree", [1000, 10, 2, 0])
def test_suggestions_are_independent_of_degree_threshold(contacts, hub_degree):
    result_df = suggestions.contact_suggestions(contacts, 5, hub_degree)
    assert bag(result_df) == bag(PLAIN_CONTACTS.suggestions(5))


@pytest.mark.parametrize("busy_degree", [1000, 4, 0])
def test_two_hop_counts_are_independent_of_degree_threshold(graph, busy_degree):
    knows = PLAIN_CONTACTS.out
    follows = ReferenceGraph(IDS, RELATIONS, "follows").out
    matches = [
        (a, c) for a in knows for b in knows[a] for c in follows[b] - follows[a] - {a}
    ]
    path_counts = Counter(c for _, c in matches)
    source_counts = Counter(c for _, c in set(matches))
    result_df = patterns.open_two_step_paths(graph, "knows", "follows", busy_degree)
    assert bag(result_df) == bag(
        (c, path_counts[c], source_counts[c]) for c in path_counts
    )


@pytest.mark.parametrize(("threshold", "min_contacts"), [(0.5, 3), (1 / 3, 1), (1, 2)])
def test_similar_contacts_match_brute_force(contacts, threshold, min_contacts):
    result_df = similarity.similar_contacts(contacts, threshold, min_contacts)
    assert bag(result_df) == bag(PLAIN_CONTACTS.similar_pairs(threshold, min_contacts))


def test_personalised_pagerank_with_custom_iteration_count(graph):
    result_df = pagerank(
        graph, iterations=7, start=F.col("id").isin("p1", "c3", "alone")
    )
    assert dict(result_df.collect()) == pytest.approx(
        PLAIN.pagerank(7, {"p1", "c3", "alone"}), rel=1e-9
    )


def test_pagerank_without_start_vertices_is_zero(graph):
    assert bag(pagerank(graph, iterations=2, start=F.lit(False))) == bag(
        (vertex, 0.0) for vertex in PLAIN.ids
    )


def assert_shard_balance_and_counts(assignments, reference_graph, num_shards):
    shard_by_id = {row.id: row.shard for row in assignments}
    local_degrees = {
        vertex: sum(
            shard_by_id[neighbor] == shard_by_id[vertex] for neighbor in neighbors
        )
        for vertex, neighbors in reference_graph.around.items()
    }
    assert bag(assignments) == bag(
        (
            vertex,
            shard_by_id[vertex],
            len(reference_graph.around[vertex]),
            local_degrees[vertex],
        )
        for vertex in reference_graph.ids
    )
    assert set(shard_by_id.values()) <= set(range(num_shards))
    assert max(Counter(shard_by_id.values()).values()) <= math.ceil(
        1.25 * len(shard_by_id) / num_shards
    )
    return sum(local_degrees.values()) / sum(map(len, reference_graph.around.values()))


def test_sharding_colocates_most_contacts(spark, small_data):
    assignments = queries.locality_partitioning(spark, small_data).collect()
    assert (
        assert_shard_balance_and_counts(
            assignments, ReferenceGraph.read(small_data, "knows"), 8
        )
        >= 0.5
    )


def test_refinement_improves_locality_within_shard_capacity_and_logs_missed_target(
    contacts, monkeypatch, caplog
):
    monkeypatch.setattr("edgeloom.analytics.sharding._COOLING_STEPS", 4)
    assignment_dfs = (
        sharding.assign_shards(contacts, 4, target=target) for target in (0, 1)
    )
    initial_locality, refined_locality = (
        assert_shard_balance_and_counts(df.collect(), PLAIN_CONTACTS, 4)
        for df in assignment_dfs
    )
    assert refined_locality > initial_locality
    assert caplog.text.count("short of the 100.0% wanted") == 1


@pytest.mark.parametrize("ids", [[], ["only"]])
@pytest.mark.parametrize(
    ("algorithm", "row"),
    [
        (components.strongly_connected_components, ("only", "only", 1)),
        (cohesion.core_numbers, ("only", 0, 0)),
    ],
)
def test_graphs_without_edges(spark, algorithm, row, ids):
    assert bag(algorithm(build_graph(spark, ids, []))) == bag([row] * len(ids))
