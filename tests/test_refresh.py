"""Refreshing a keyed collection from the person and relation change feeds."""

import pytest

from edgeloom.plans.refresh import KeyedCollection
from tests.helpers import (
    PERSONS_SCHEMA,
    RELATIONS_SCHEMA,
    bag,
    crash_before_commit,
    build_numbered_graph,
    shuffle_files,
    wait_until,
)
from tests.odd_rows import timestamp_at

CHANGE_FEED_SCHEMA = "change_id long, changed_at timestamp, op string"


@pytest.fixture
def collection(spark, tmp_path):
    persons = [
        ("a", "Ann", "1"),
        ("a", "Al", "9"),
        ("b", "Bo", None),
        (None, "Nobody", None),
    ]
    relations = [
        ("a", "b", "knows"),
        ("b", "a", "knows"),
        ("a", "c", "knows"),
        ("a", None, "knows"),
    ]
    keyed_collection = KeyedCollection(spark, str(tmp_path), buckets=2)
    keyed_collection.load(
        spark.createDataFrame(persons, PERSONS_SCHEMA),
        spark.createDataFrame(relations, RELATIONS_SCHEMA),
    )
    return keyed_collection


def refresh(spark, collection, persons=(), relations=()):
    """Apply changes given as (seconds, op, *fields) and return each document's key and sink partition."""
    feeds = (
        spark.createDataFrame(
            [(seconds, timestamp_at(seconds), *rest) for seconds, *rest in rows],
            f"{CHANGE_FEED_SCHEMA}, {schema}",
        )
        for rows, schema in ((persons, PERSONS_SCHEMA), (relations, RELATIONS_SCHEMA))
    )
    collection.refresh(*feeds)
    return set(bag(collection.read().select("name", "id", "_sinkPartition")))


def test_refresh_moves_edges_on_rename_and_resolves_pending_relations(
    spark, collection
):
    assert bag(collection.waiting_relations()) == bag([("a", "c", "knows")])
    changes = [
        (5, "upsert", "a", "Zoe", "2"),
        (6, "upsert", "c", None, "3"),
        (7, "delete", "b", None, None),
    ]
    expected = {("Zoe", "a", None), (None, "c", None), ("Zoe", "a_knows_c", None)}
    assert refresh(spark, collection, changes) == expected
    assert collection.waiting_relations().count() == 2

    late_changes = [(1, "upsert", "b", "Bo", None)]
    assert refresh(spark, collection, changes + late_changes) == expected
    assert collection.quarantine.read().count() == 2


def test_failed_refresh_leaves_collection_unchanged_and_next_run_recovers(
    spark, collection
):
    before = bag(collection.read())
    with crash_before_commit("collection"):
        refresh(spark, collection, [(1, "upsert", "a_knows_b", "Ann", None)])
    assert bag(collection.read()) == before

    vertices = {("Ann", "a", None), ("Bo", "b", None)}
    relation_deletes = [(2, "delete", "b", "a", "knows")]
    assert refresh(spark, collection, relations=relation_deletes) == vertices | {
        ("Ann", "a_knows_b", None)
    }
    restored_edge = ("Ann", "a_knows_b", "Bo")
    assert refresh(
        spark, collection, [(3, "delete", "a_knows_b", None, None)]
    ) == vertices | {restored_edge}


def test_load_cleans_up_shuffle_files(spark, tmp_path):
    keyed_collection = KeyedCollection(spark, str(tmp_path), buckets=2)
    with shuffle_files(spark) as file_sizes:
        keyed_collection.load(*build_numbered_graph(spark, 100, "id + 1").to_tables())
        assert wait_until(lambda: not file_sizes())
    assert keyed_collection.read().count() == 200
