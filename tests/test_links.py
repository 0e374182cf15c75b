"""Link prediction trains on and ranks every non-adjacent two-hop pair. The test data is synthetic."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from edgeloom.analytics.iteration import VertexIndex
from edgeloom.functions.values import stable_random
from edgeloom.learning.links import predict_contacts
from tests.brute_force import ReferenceGraph
from tests.helpers import (
    bag,
    build_graph,
    build_numbered_graph,
    session_settings,
    shuffled_bytes,
)


@pytest.mark.parametrize(
    ("options", "shared_weight"),
    [({}, 1), ({"hub_degree": 20}, 1), ({"hub_degree": 20}, -9)],
    ids=["listed", "grouped", "grouped and shared contacts count against"],
)
def test_training_examples_and_predictions_match_brute_force(
    spark, monkeypatch, options, shared_weight
):
    rng = random.Random(0)
    person_ids = [f"p{i:03}" for i in range(150)]
    hubs = {"g": 0.8, "h": 0.3, "i": 0.3}
    ages = {key: rng.choice([None, 20, 21, 40]) for key in (*person_ids, *hubs)}
    relations = [
        (key, hub, "knows")
        for key in person_ids
        for hub, prob in hubs.items()
        if rng.random() < prob
    ]
    relations += [
        ("g", "h", "knows"),
        *((*rng.sample(person_ids, 2), "knows") for _ in range(120)),
    ]
    graph = build_graph(
        spark, [(key, None, age and str(age)) for key, age in ages.items()], relations
    )
    vertex_index = VertexIndex.of(graph)
    held_out = vertex_index.decode(
        vertex_index.pairs(graph).where(stable_random("src", "dst") < 0.15),
        "src",
        "dst",
    )
    held_out = set(map(frozenset, held_out.collect()))

    def iter_candidate_features(edges):
        neighbours = ReferenceGraph(ages, edges).around
        for src, dst in permutations(ages, 2):
            if dst not in neighbours[src] and (
                shared := len(neighbours[src] & neighbours[dst])
            ):
                age_gap = (
                    abs(ages[src] - ages[dst]) if ages[src] and ages[dst] else None
                )
                yield (src, dst), (
                    shared,
                    len(neighbours[src]),
                    len(neighbours[dst]),
                    age_gap,
                )

    example_counts = {}

    def fake_learn(df):
        counts_df = df.select(
            "shared_contacts",
            "degree",
            "other_degree",
            "age_gap",
            "found",
            df.columns[-1],
        )
        example_counts.update({row[:-1]: row[-1] for row in counts_df.collect()})
        return (
            shared_weight * F.col("shared_contacts")
            - F.col("other_degree")
            - F.nvl("age_gap", F.lit(2))
        ) / 16

    monkeypatch.setattr(VertexIndex, "of", lambda _: vertex_index)
    monkeypatch.setattr("edgeloom.learning.links._learn", fake_learn)
    predictions = predict_contacts(graph, **options).select(
        "id", "position", "candidate_id"
    )

    candidates = {key: [] for key in ages}
    for (src, dst), (shared, _, degree, age_gap) in iter_candidate_features(relations):
        candidates[src].append(
            (
                degree + (2 if age_gap is None else age_gap) - shared_weight * shared,
                -shared,
                dst,
            )
        )
    expected = (
        (key, rank, row[-1])
        for key in ages
        for rank, row in enumerate(sorted(candidates[key])[:5], 1)
    )
    assert bag(predictions) == bag(expected)
    train_edges = [
        relation for relation in relations if frozenset(relation[:2]) not in held_out
    ]
    assert example_counts == Counter(
        (*features, frozenset(pair) in held_out)
        for pair, features in iter_candidate_features(train_edges)
    )


def test_profile_join_does_not_shuffle_candidates(spark):
    num_people, out_degree = 2_000, 6
    graph = build_numbered_graph(
        spark, num_people, *(f"hash(id, {salt})" for salt in range(out_degree))
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled_bytes(spark) as shuffled:
        predictions = predict_contacts(graph)
        assert len(predictions.collect()) == 5 * num_people
        assert shuffled() < 45 * num_people * (2 * out_degree) ** 2
