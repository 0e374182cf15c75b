import math
from datetime import datetime
from difflib import SequenceMatcher

from pyspark.sql import functions as F

from edgeloom.operators.graph import PropertyGraph
from edgeloom.plans import curate
from edgeloom.queries.curation import (
    graph_sample,
    imported_account_merge,
    person_identity_resolution,
)
from edgeloom.queries.inputs import read_people_graph
from edgeloom.sources.tables import read_table
from tests.helpers import (
    PERSONS_SCHEMA,
    RELATIONS_SCHEMA,
    bag,
    connect_duckdb,
    build_graph,
)


def paths(folder, *names):
    return [f"{folder}/{name}" for name in names]


def test_merge_relation_changes_is_idempotent(spark, tmp_path):
    relations_df = spark.createDataFrame(
        [("a", "b", None), ("a", "c", "x"), (None, "b", "x")], RELATIONS_SCHEMA
    )
    changes = [
        (1, "delete", "a", "b", None),
        (2, "upsert", "c", "a", "x"),
        (3, "upsert", "c", None, "x"),
    ]
    changes = spark.createDataFrame(
        changes, f"change_id long, op string, {RELATIONS_SCHEMA}"
    )
    changes = changes.withColumn("changed_at", F.lit(datetime(2025, 3, 1)))
    merged_path, quarantine_path = paths(tmp_path, "merged", "quarantine")

    merged_df = curate.merge_relation_changes(
        relations_df, changes, merged_path, quarantine_path
    )
    assert bag(read_table(spark, quarantine_path).select("fromid", "toid")) == bag(
        [(None, "b"), ("c", None)]
    )
    expected = bag([("a", "c", "x"), ("c", "a", "x")])
    assert bag(merged_df.select(relations_df.columns)) == expected
    assert (
        bag(
            curate.merge_relation_changes(
                merged_df, changes, merged_path, quarantine_path
            ).select(relations_df.columns)
        )
        == expected
    )


def test_repair_leaves_no_dangling_edges(spark, tmp_path):
    edges = [("ann", "bo"), ("ann", "bo"), (" ANN ", "bO"), ("x", "x"), ("ann", None)]
    output_paths = paths(tmp_path, "relations", "placeholders", "quarantine")
    curate.repair_dangling_edges(
        build_graph(spark, ["ann", "bo", "Bo"], edges), *output_paths
    )
    relations_df, placeholders_df, quarantine_df = (
        read_table(spark, path) for path in output_paths
    )
    assert bag(relations_df.select("fromid", "toid")) == bag(
        [("ann", "bo"), ("ann", "bo"), ("ann", "bO"), ("x", "x")]
    )
    assert bag(placeholders_df) == bag([("bO", None, None), ("x", None, None)])
    assert bag(quarantine_df) == bag([("ann", None, "knows")])


def test_sample_contains_sampled_vertices_and_their_outgoing_edges(spark, medium_data):
    conn = connect_duckdb(medium_data)
    ids = {
        row[0]
        for row in conn.sql("SELECT id FROM persons WHERE id IS NOT NULL").fetchall()
    }
    sample = graph_sample(spark, medium_data).collect()
    sampled_ids = {row.id for row in sample if row.drawn}
    relations = conn.sql("SELECT DISTINCT * FROM relations").fetchall()
    edges = [
        (src, dst) for src, dst, _ in relations if src in sampled_ids and dst in ids
    ]

    assert abs(len(sampled_ids) - len(ids) / 10) <= 1.5 * math.sqrt(len(ids))
    sources, targets = zip(*edges, strict=True)
    assert bag(sample) == bag(
        (v, v in sampled_ids, sources.count(v), targets.count(v))
        for v in sampled_ids | set(targets)
    )


def test_sample_depends_on_seed_not_row_order(spark, small_data, tmp_path):
    graph = read_people_graph(spark, small_data)
    shuffled_graph = PropertyGraph(
        *(df.union(df).repartition(3) for df in (graph.vertices, graph.edges))
    )
    baseline, same_seed, different_seed = (
        curate.sample_graph(
            source,
            *paths(tmp_path / name, "person", "relation"),
            probability=0.3,
            seed=seed,
        )
        for name, source, seed in (
            ("first", graph, 1),
            ("again", shuffled_graph, 1),
            ("other", graph, 2),
        )
    )
    assert (bag(baseline.vertices), bag(baseline.edges)) == (
        bag(same_seed.vertices),
        bag(same_seed.edges),
    )
    assert bag(baseline.edges) != bag(different_seed.edges)


def test_identity_resolution_merges_duplicate_accounts_without_false_matches(
    spark, tmp_path
):
    candidates = [
        ("ann", "Ann Leeward", "30"),
        ("ann2", "LEEWARD, ann", "031"),
        ("ann3", "Anne Leeward", "32"),
        ("twin", "Beatrix Leeward", "30"),
        ("elder", "Ann Leeward", "61"),
        ("nameless", None, "30"),
    ]
    persons = [
        *candidates,
        ("namesake", "Ann Leeward", "30"),
        *((key, key * 5, None) for key in "pqrxyz"),
    ]
    relations = [
        (person[0], contact, "knows") for person in candidates for contact in "pqr"
    ]
    relations += [("namesake", contact, "knows") for contact in "pxyz"]
    relations += [
        ("x", "ann3", "follows"),
        ("ann2", "ann", "follows"),
        ("ann3", "ann3", "note"),
    ]
    spark.createDataFrame(persons, PERSONS_SCHEMA).write.parquet(
        f"{tmp_path}/persons.parquet"
    )
    spark.createDataFrame(relations, RELATIONS_SCHEMA).write.parquet(
        f"{tmp_path}/relations.parquet"
    )

    resolved = {
        row.id: row
        for row in person_identity_resolution(spark, str(tmp_path)).collect()
    }
    assert set(resolved) == {person[0] for person in persons}
    assert {
        key: row.person_id for key, row in resolved.items() if row.person_id != key
    } == {"ann2": "ann", "ann3": "ann"}
    assert {key for key, row in resolved.items() if row.match_score} == {
        "ann",
        "ann2",
        "ann3",
    }
    # Outgoing: three contacts and the self-loop. Incoming: one follower and the self-loop.
    # The edge between two aliases is dropped.
    assert (resolved["ann"].out_edges, resolved["ann"].in_edges) == (4, 2)


def test_imported_accounts_match_people_with_similar_name_and_age(spark, medium_data):
    people = connect_duckdb(medium_data).sql(
        "SELECT id, max(lower(name)), max(try_cast(age AS INT)) FROM (FROM persons UNION ALL FROM imported_persons)"
        " WHERE id IS NOT NULL GROUP BY id"
    )
    attributes_by_id = {key: (name, age) for key, name, age in people.fetchall()}
    rows = imported_account_merge(spark, medium_data).collect()
    assert sorted(row.id for row in rows) == sorted(attributes_by_id)

    imported = [row for row in rows if row.is_imported]
    assert (
        0.2 < sum(row.match_score is not None for row in imported) / len(imported) < 0.7
    )
    matches = [
        (attributes_by_id[row.id], attributes_by_id[row.person_id])
        for row in rows
        if row.id != row.person_id
    ]
    has_similar_name = [
        SequenceMatcher(None, left[0], right[0]).ratio() > 0.5
        for left, right in matches
    ]
    age_diffs = [
        abs(left[1] - right[1])
        for left, right in matches
        if all(0 < (age or 0) <= 120 for _, age in (left, right))
    ]
    assert sum(has_similar_name) >= 0.95 * len(matches) and sum(
        diff <= 6 for diff in age_diffs
    ) >= 0.98 * len(age_diffs)
