"""Evaluate the models against simple baselines on held-out data."""

import hashlib
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from edgeloom.learning.ages import impute_ages
from edgeloom.learning.edge_types import predict_types
from edgeloom.learning.features import held_out
from edgeloom.learning.links import predict_contacts
from edgeloom.operators.graph import PropertyGraph
from edgeloom.queries import models
from edgeloom.queries.inputs import read_contact_graph
from tests.brute_force import ReferenceGraph
from tests.helpers import bag, connect_duckdb, build_graph, build_numbered_graph


def is_held_out(key):
    return hashlib.md5(key.encode()).hexdigest()[0] in "012"


def test_link_prediction_recall_is_comparable_to_common_neighbours_baseline(
    spark, medium_data
):
    reference = ReferenceGraph.read(medium_data, "knows")
    future_edges = connect_duckdb(medium_data).sql(
        "SELECT fromid, toid, relationtype FROM relation_changes WHERE op <> 'delete'"
    )
    future_neighbours = ReferenceGraph(
        reference.ids, future_edges.fetchall(), "knows"
    ).around
    predictions = (
        models.link_prediction(spark, medium_data).orderBy("position").collect()
    )

    scores_by_person = defaultdict(list)
    for row in predictions:
        assert (
            row.candidate_id != row.id
            and row.candidate_id not in reference.around[row.id]
        )
        assert row.came_true == (row.candidate_id in future_neighbours[row.id])
        assert row.position == len(scores_by_person[row.id]) + 1 <= 5
        assert 0 <= row.score <= min(scores_by_person[row.id], default=1)
        scores_by_person[row.id].append(row.score)
    model_hits = {
        frozenset((row.id, row.candidate_id)) for row in predictions if row.came_true
    }
    baseline_hits = {
        frozenset((src, dst))
        for src, _, dst, _ in reference.suggestions(5)
        if dst in future_neighbours[src]
    }
    assert len(model_hits) >= 0.95 * len(baseline_hits) > 100


def test_age_imputation_beats_median_baseline(spark, medium_data):
    valid_age_sql = "CASE WHEN regexp_full_match(age, '[0-9]{1,3}') AND try_cast(age AS INT) <= 120 THEN CAST(age AS INT) END"
    people = connect_duckdb(medium_data).sql(
        f"SELECT id, max({valid_age_sql}) FROM persons WHERE id IS NOT NULL GROUP BY id"
    )
    ages = dict(people.fetchall())
    rows = models.age_imputation(spark, medium_data).collect()

    to_impute = {
        key: age for key, age in ages.items() if age is None or is_held_out(key)
    }
    expected = (
        (key, "unknown" if age is None else "test", age)
        for key, age in to_impute.items()
    )
    assert bag(row[:3] for row in rows) == bag(expected)
    assert all(0 <= row.predicted_age <= 120 for row in rows)
    median = statistics.median(age for key, age in ages.items() if key not in to_impute)
    test_rows = [row for row in rows if row.split == "test"]
    assert sum(abs(row.predicted_age - row.age) for row in test_rows) <= 0.6 * sum(
        abs(median - row.age) for row in test_rows
    )


def test_held_out_ages_do_not_leak_into_predictions(spark, small_data):
    graph = read_contact_graph(spark, small_data)
    is_test = held_out(F.col("id"))
    altered_vertices = graph.vertices.withColumn(
        "age", F.when(is_test, "99").otherwise(F.col("age"))
    )
    before, after = (
        dict(
            impute_ages(PropertyGraph(vertices, graph.edges), is_test)
            .select("id", "predicted_age")
            .collect()
        )
        for vertices in (graph.vertices, altered_vertices)
    )
    assert after == pytest.approx(before)


def test_type_prediction_beats_majority_class_baseline(spark, medium_data):
    reference = ReferenceGraph.read(medium_data)
    types_by_edge = defaultdict(set)
    for src, dst, relation_type in (
        connect_duckdb(medium_data).sql("FROM relations").fetchall()
    ):
        if dst in reference.out.get(src, ()):
            types_by_edge[src, dst].add(relation_type)
    labels = {
        edge: min(classes)
        for edge, types in types_by_edge.items()
        if len(classes := types & {"knows", "follows"}) == 1
    }
    rows = models.relation_type_prediction(spark, medium_data).collect()

    test_rows = [
        (*edge, "test", label) for edge, label in labels.items() if is_held_out(edge[0])
    ]
    unknown_rows = [
        (*edge, "unknown", None)
        for edge, types in types_by_edge.items()
        if types == {None}
    ]
    assert bag(row[:4] for row in rows) == bag(test_rows + unknown_rows)
    assert {row.predicted_label for row in rows} == {"knows", "follows"}
    [(majority_label, _)] = Counter(
        label for edge, label in labels.items() if not is_held_out(edge[0])
    ).most_common(1)
    errors = sum(
        row.predicted_label != row.label for row in rows if row.split == "test"
    )
    assert errors <= 0.4 * sum(row[3] != majority_label for row in test_rows)


def test_embeddings_are_similar_for_one_and_two_hop_neighbours(
    spark, medium_data, either_way_of_holding_edges
):
    reference = ReferenceGraph.read(medium_data, "knows")
    rng = random.Random(0)
    rows = models.vertex_embeddings(spark, medium_data).collect()
    vectors = {row.id: np.array(row.embedding) for row in rows}
    assert bag(row[:2] for row in rows) == bag(
        (key, len(neighbours))
        for key, neighbours in reference.around.items()
        if neighbours
    )
    assert all(
        len(vector) == 32 and abs(np.linalg.norm(vector) - 1) < 1e-4
        for vector in vectors.values()
    )

    def estimate_auc(pairs):
        ids = sorted(vectors)
        similarities = [vectors[a] @ vectors[b] for a, b in pairs]
        return np.mean(
            [
                value > vectors[rng.choice(ids)] @ vectors[rng.choice(ids)]
                for value in similarities
            ]
        )

    assert (
        estimate_auc(
            (a, b) for a, neighbours in reference.around.items() for b in neighbours
        )
        >= 0.9
    )
    two_hop_pairs = (
        pair
        for neighbours in reference.around.values()
        for pair in combinations(neighbours, 2)
    )
    assert (
        estimate_auc({(a, b) for a, b in two_hop_pairs if b not in reference.around[a]})
        >= 0.8
    )


@pytest.mark.parametrize("ages", [[None, None], ["30", "30"], ["30", "50"]])
def test_age_imputation_handles_graph_without_edges(spark, ages):
    graph = build_graph(spark, [("a", None, ages[0]), ("b", None, ages[1]), "c"], [])
    predicted = impute_ages(graph, F.lit(False)).where("id = 'c'").first().predicted_age
    assert predicted == pytest.approx(
        statistics.mean(map(int, ages)) if ages[0] else 60
    )


@pytest.mark.parametrize(
    ("known", "predicted"),
    [(None, "knows"), ("knows", "knows"), ("follows", "follows")],
)
def test_type_prediction_handles_zero_or_one_training_example(spark, known, predicted):
    graph = build_graph(spark, ["a", "b"], [("a", "b", None), ("b", "a", known)])
    predictions = predict_types(graph, ("knows", "follows"), F.lit(False)).where(
        "src = 'a'"
    )
    assert bag(predictions) == bag([("a", "b", "unknown", None, predicted)])


def test_link_prediction_handles_insufficient_training_data(spark):
    predictions = predict_contacts(
        build_graph(spark, list("abc"), [("a", "b"), ("b", "c")])
    )
    assert bag(predictions) == bag([("a", 1, "c", 0.5), ("c", 1, "a", 0.5)])


def test_decision_tree_trains_on_all_examples_with_bounded_partition_size(
    spark, monkeypatch
):
    original_fit = DecisionTreeClassifier.fit
    partition_sizes = []

    def spy_fit(classifier, examples):
        partition_sizes.extend(
            row["count"]
            for row in examples.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(classifier, examples)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", spy_fit)
    for module in ("session", "learning.edge_types"):
        monkeypatch.setattr(f"edgeloom.{module}.ROWS_PER_TASK", 50, raising=False)
    predict_types(
        build_numbered_graph(spark, 1_000, "id + 1"), ("knows", "follows"), F.lit(False)
    )
    assert sum(partition_sizes) == 1_000 and max(partition_sizes) <= 60
