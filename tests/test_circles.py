"""Tests for alias detection via shared low-degree contacts, hubs or both. All people and names are synthetic."""

import random
from itertools import combinations

import pytest

from edgeloom.analytics.identity import MatchRule, find_aliases
from tests.brute_force import ReferenceGraph
from tests.helpers import (
    build_graph,
    build_numbered_graph,
    session_settings,
    shuffled_bytes,
)
from tests.test_identity import name_similarity


def test_non_matching_pairs_are_pruned_before_shuffle(spark):
    num_people, contacts_per_person = 3_000, 10
    graph = build_numbered_graph(
        spark, num_people, *(f"hash(id, {salt})" for salt in range(contacts_per_person))
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled_bytes(spark) as get_shuffle_bytes:
        assert find_aliases(graph, MatchRule(contact_similarity=0.3)).count() == 0
        assert get_shuffle_bytes() < 300 * num_people * contacts_per_person


def test_aliases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("edgeloom.analytics.similarity.COMMON_MEMBER", 12)
    rng, names, contacts = random.Random(0), {}, {}
    for cluster in range(60):
        name = "".join(rng.choices("abcdefgh", k=6))
        contact_pool = [f"hub{hub}" for hub in rng.sample(range(5), cluster % 5)]
        contact_pool += [
            f"rare{contact}" for contact in rng.sample(range(90), 4 - cluster % 5)
        ]
        for variant in range(4):
            vertex = f"p{cluster}-{variant}"
            names[vertex], contacts[vertex] = name + rng.choice("xy"), set(
                rng.sample(contact_pool, rng.randint(1, 4))
            )
    persons = [
        *((vertex, name, None) for vertex, name in names.items()),
        *set().union(*contacts.values()),
    ]
    alias_rows = find_aliases(
        build_graph(
            spark,
            persons,
            [(vertex, contact) for vertex in contacts for contact in contacts[vertex]],
        )
    ).collect()

    matches, expected_scores = [], {}
    for left, right in combinations(names, 2):
        shared_count, name_score = len(
            contacts[left] & contacts[right]
        ), name_similarity(names[left], names[right])
        jaccard = shared_count / len(contacts[left] | contacts[right])
        if shared_count >= 2 and jaccard >= 0.5 and name_score >= 0.8:
            matches.append((left, right, None))
            expected_scores |= {
                vertex: max(expected_scores.get(vertex, 0), (name_score + jaccard) / 2)
                for vertex in (left, right)
            }
    reference_graph = ReferenceGraph(names, matches)
    expected_person_ids = {
        vertex: min_id
        for vertex, min_id, size in reference_graph.components(reference_graph.around)
        if size > 1
    }
    assert {row.id: row.person_id for row in alias_rows} == expected_person_ids
    assert {row.id: row.match_score for row in alias_rows} == pytest.approx(
        expected_scores
    )
