"""Tests on synthetic graphs prone to all-pairs blowup, lost accuracy or stalled convergence."""

import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeloom.analytics import identity, patterns, sharding, suggestions
from edgeloom.learning.links import predict_contacts
from edgeloom.operators.pairing import with_members
from edgeloom.queries.analytics import betweenness_centrality
from tests.brute_force import ReferenceGraph
from tests.helpers import bag, build_graph, build_numbered_graph, shuffled_bytes
from tests.test_analytics import assert_shard_balance_and_counts


@pytest.fixture
def paired_rows(monkeypatch):
    """Record the output row count of each ``with_members`` join."""
    counts = []

    def with_members_spy(*args, **kwargs):
        paired_df = with_members(*args, **kwargs)
        counts.append(paired_df.count())
        return paired_df

    for module in ("suggestions", "patterns", "similarity"):
        monkeypatch.setattr(
            f"edgeloom.analytics.{module}.with_members", with_members_spy
        )
    return counts


def get_vertex_ids(relations):
    return sorted({key for relation in relations for key in relation[:2]})


@pytest.mark.parametrize(
    ("hubs", "known"),
    [(12, [12]), (40, [2, 2, 2, 2, 3, 3, 3, 30])],
    ids=["equal", "varied"],
)
def test_suggestions_with_many_hubs_are_exact_without_all_pairs_join(
    spark, paired_rows, hubs, known
):
    rng, num_people = random.Random(0), 1_200
    sizes = [
        rng.choice(known) if person % 10 == 0 else known[0]
        for person in range(num_people)
    ]
    person_hubs = [{0, *rng.sample(range(hubs), size)} for size in sizes]
    relations = [
        (f"p{person}", f"hub{hub}", "knows")
        for person in range(num_people)
        for hub in person_hubs[person]
    ]
    relations += [
        (f"p{rng.randrange(num_people)}", f"p{rng.randrange(num_people)}", "knows")
        for _ in range(num_people)
    ]
    result_df = suggestions.contact_suggestions(
        build_graph(spark, get_vertex_ids(relations), relations), hub_degree=45
    )
    assert bag(result_df) == bag(
        ReferenceGraph(get_vertex_ids(relations), relations).suggestions(5)
    )
    assert sum(paired_rows) < 250 * num_people


def test_two_step_paths_through_many_hubs_avoid_join_explosion(spark, paired_rows):
    relations = [
        (f"a{end}", f"b{hub}", "knows")
        for end in range(200)
        for hub in range(end % 3, 100)
    ]
    relations += [
        (f"b{hub}", f"c{end}", "follows")
        for end in range(200)
        for hub in range(100 - end % 2)
    ]
    relations += [("a0", "c0", "follows")]
    result_df = patterns.open_two_step_paths(
        build_graph(spark, get_vertex_ids(relations), relations), "knows", "follows"
    )
    sources = {c: [a for a in range(200) if a or c] for c in range(200)}
    assert bag(result_df) == bag(
        (f"c{c}", sum(100 - a % 3 - c % 2 for a in sources[c]), len(sources[c]))
        for c in sources
    )
    assert sum(paired_rows) <= 600


def test_alias_matching_on_shared_hubs_avoids_all_pairs_comparison(spark, paired_rows):
    rng = random.Random(0)
    persons = [
        (f"p{i}", "".join(rng.choices(string.ascii_lowercase, k=12)), "30")
        for i in range(1_000)
    ]
    persons += [(f"copy{i:03}", "Same Name", None) for i in range(500)]
    persons += [
        ("slip", f"x{persons[7][1][:5]}{persons[7][1][6:]}", "31"),
        ("elder", persons[8][1], "60"),
    ]
    relations = [(person[0], hub) for person in persons for hub in "gh"]
    aliases_df = identity.find_aliases(
        build_graph(spark, [*persons, "g", "h"], relations)
    )
    assert Counter(row.person_id for row in aliases_df.collect()) == {
        "copy000": 500,
        "p7": 2,
    }
    assert sum(paired_rows) < 100 * len(persons)


@pytest.mark.parametrize("people", [suggestions.HUB_DEGREE, suggestions.HUB_DEGREE + 1])
def test_link_candidates_are_consistent_across_hub_threshold(spark, people):
    ids = [f"p{i:03}" for i in range(people)]
    candidates_df = predict_contacts(
        build_graph(spark, [*ids, "centre"], [("centre", key) for key in ids]),
        limit=1_000,
    )
    expected = (
        (key, candidate_id)
        for key in ids
        for candidate_id in ids
        if candidate_id != key
    )
    assert bag(candidates_df.select("id", "candidate_id")) == bag(expected)


@pytest.mark.parametrize(("contacts", "inside"), [(40_000, 0.45), (20_000, 0.42)])
def test_sharding_meets_locality_target_on_weak_planted_communities(
    spark, contacts, inside
):
    rng, pairs = random.Random(0), set()
    ids = [f"{rng.getrandbits(48):x}" for _ in range(2_000)]
    while len(pairs) < contacts:
        src, dst = sorted(rng.sample(range(2_000), 2))
        if (src % 8 == dst % 8) == (len(pairs) < inside * contacts):
            pairs.add((src, dst))
    relations = [(ids[src], ids[dst], "knows") for src, dst in sorted(pairs)]
    assignments = sharding.assign_shards(
        build_graph(spark, ids, relations), target=0.4
    ).collect()
    assert (
        assert_shard_balance_and_counts(assignments, ReferenceGraph(ids, relations), 8)
        >= 0.4
    )


def exact_betweenness(graph: ReferenceGraph) -> dict[str, float]:
    """Compute exact betweenness with Brandes' algorithm, using level-synchronous BFS from every source."""
    vertex_index = {key: i for i, key in enumerate(sorted(graph.ids))}
    src, dst = np.array(
        [
            (vertex_index[u], vertex_index[v])
            for u in vertex_index
            for v in graph.around[u]
        ]
    ).T
    totals = np.zeros(len(vertex_index))
    for source in np.unique(src):
        path_counts, levels, unexplored = (
            np.bincount([source], minlength=len(vertex_index)).astype(float),
            [],
            (src, dst),
        )
        while len(frontier_edges := np.flatnonzero((path_counts > 0)[unexplored[0]])):
            levels.append([endpoints[frontier_edges] for endpoints in unexplored])
            path_counts += np.bincount(
                levels[-1][1], path_counts[levels[-1][0]], len(vertex_index)
            )
            remaining_edges = np.flatnonzero((path_counts == 0)[unexplored[1]])
            unexplored = [endpoints[remaining_edges] for endpoints in unexplored]
        dependency = np.zeros(len(vertex_index))
        for pred, succ in reversed(levels[1:]):
            dependency += np.bincount(
                pred,
                path_counts[pred] / path_counts[succ] * (1 + dependency[succ]),
                len(vertex_index),
            )
        totals += dependency / 2
    return dict(zip(vertex_index, totals, strict=True))


def test_approx_betweenness_has_high_top_100_recall(spark, medium_data):
    exact = exact_betweenness(ReferenceGraph.read(medium_data))
    top_rows = (
        betweenness_centrality(spark, medium_data)
        .orderBy(F.desc("betweenness"))
        .take(100)
    )
    assert (
        len({row.id for row in top_rows} & set(sorted(exact, key=exact.get)[-100:]))
        >= 80
    )
    assert (
        sum(
            abs(row.betweenness - exact[row.id]) <= 3 * row.standard_error
            for row in top_rows
        )
        >= 80
    )


def test_suggestion_paths_are_shuffled_as_arrays(spark):
    num_people, out_degree = 3_000, 12
    graph = build_numbered_graph(
        spark, num_people, *(f"hash(id, {salt})" for salt in range(out_degree))
    )
    with shuffled_bytes(spark) as get_shuffle_bytes:
        result_df = suggestions.contact_suggestions(graph)
        assert bag(result_df) == bag(
            ReferenceGraph(
                map(str, range(num_people)), graph.edges.collect()
            ).suggestions(5)
        )
        assert get_shuffle_bytes() < 6 * num_people * (2 * out_degree) ** 2
