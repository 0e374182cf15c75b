"""Maintenance operations on a stored collection. The truncated JSON body is synthetic."""

import json
from datetime import datetime

import pytest

from edgeloom.operators.documents import build_plain_documents
from edgeloom.operators.stored import STORED_COLUMNS
from edgeloom.plans import load, maintain
from edgeloom.sources.tables import Table
from tests.helpers import (
    PERSONS_SCHEMA,
    SAMPLE_PERSONS,
    SAMPLE_RELATIONS,
    bag,
    crash_before_commit,
    build_graph,
)

COLLECTION_SCHEMA = (
    "doc_no long, written_at timestamp, name string, id string, body string"
)
EDGE = {"label": "knows", "_isEdge": True}
DOCUMENTS = {
    1: ("Ann", "a%20b", {"label": "person", "age": "30"}),
    2: ("Ann", "a%20b", {"label": "person", "age": "31", "tags": ["x", 1]}),
    3: ("Ann", "a b", {"entity": "person"}),
    4: ("Cy", "c", {"entity": "person", "remark": "old"}),
    5: (
        "Ann",
        "out",
        {**EDGE, "_vertexId": "a%20b", "_sink": "c", "_sinkPartition": "Cy"},
    ),
    6: (
        "Cy",
        "in",
        {
            **EDGE,
            "_vertexId": "c",
            "_sink": "a%20b",
            "_sinkPartition": "Ann",
            "weight": 0.25,
        },
    ),
    7: (
        None,
        "unkeyed",
        {**EDGE, "_vertexId": "c", "_sink": "a%20b", "more": {"_sinkPartition": None}},
    ),
    8: (None, "lost", {**EDGE, "_vertexId": "c", "_sink": "nobody"}),
    9: (None, "cut", '{"label":'),
}


@pytest.fixture
def collection(spark, tmp_path):
    rows = [
        (
            doc_no,
            datetime(2025, 1, 1),
            name,
            doc_id,
            body if isinstance(body, str) else json.dumps(body),
        )
        for doc_no, (name, doc_id, body) in DOCUMENTS.items()
    ]
    table = Table(spark, f"{tmp_path}/collection", partition_key="name")
    table.append(spark.createDataFrame(rows, COLLECTION_SCHEMA))
    return table


def read_documents(collection):
    return {
        row.doc_no: (
            row.name,
            row.id,
            json.loads(row.body) if row.body.endswith("}") else row.body,
        )
        for row in collection.read().collect()
    }


def changes(spark, *rows):
    records = [
        (change_id, datetime(2025, 3, 1), *row) for change_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        records,
        "change_id long, changed_at timestamp, op string, id string, name string",
    )


def test_upsert_replaces_whole_documents_and_is_atomic_and_idempotent(
    spark, collection, tmp_path
):
    batch = build_plain_documents(
        build_graph(
            spark, [("c", "Cy", "5"), (None, "No id", None)], [("c", "c"), ("c", None)]
        )
    )
    rejected_path = f"{tmp_path}/rejected"
    with crash_before_commit("collection"):
        maintain.upsert_documents(collection, batch, rejected_path)
    assert read_documents(collection) == DOCUMENTS

    actions = maintain.upsert_documents(collection, batch, rejected_path).select(
        "name", "id", "action"
    )
    assert bag(actions.where("action <> 'kept'")) == bag(
        [("Cy", "c", "replaced"), (None, "c_knows_c", "inserted")]
    )
    assert json.loads(collection.read().where("id = 'c'").first().body) == {
        "age": "5",
        "entity": "person",
    }
    assert read_documents(collection)[2] == DOCUMENTS[2]
    assert Table(spark, rejected_path).read().count() == 2

    after_first_upsert = bag(collection.read())
    maintain.upsert_documents(collection, batch, rejected_path)
    assert bag(collection.read()) == after_first_upsert


def test_upsert_creates_missing_collection(spark, tmp_path):
    collection = Table(spark, f"{tmp_path}/new", partition_key="name")
    batch = build_plain_documents(
        build_graph(spark, [("a", "Ann", "9"), ("a", "Ann", "10")], [])
    )
    actions = maintain.upsert_documents(
        collection, batch, f"{tmp_path}/rejected", precedence=["age"]
    )
    assert bag(actions.select("name", "id", "action")) == bag(
        [("Ann", "a", "inserted")]
    )
    assert read_documents(collection) == {
        1: ("Ann", "a", {"age": "9", "entity": "person"})
    }


def test_loaded_collection_supports_maintenance_operations(spark, tmp_path):
    table_paths = [f"{tmp_path}/persons", f"{tmp_path}/relations"]
    for df, path in zip(
        build_graph(spark, SAMPLE_PERSONS, SAMPLE_RELATIONS).to_tables(),
        table_paths,
        strict=True,
    ):
        df.write.parquet(path)
    collection = load.load_keyed_graph(
        spark, *table_paths, f"{tmp_path}/collection", f"{tmp_path}/reports"
    ).collection

    def assert_unique_doc_numbers(expected_count):
        doc_numbers = [
            row.doc_no for row in spark.read.parquet(collection.path).collect()
        ]
        assert (
            None not in doc_numbers
            and len(set(doc_numbers)) == len(doc_numbers) == expected_count
        )

    assert maintain.check_links(collection).count() == 0
    batch = build_plain_documents(
        build_graph(spark, [("a", "Alice", "35"), ("h", "Hal", "1")], [("h", "nobody")])
    )
    maintain.upsert_documents(collection, batch, f"{tmp_path}/rejected")
    assert_unique_doc_numbers(13)
    assert bag(maintain.check_links(collection).select("id", "sink_state")) == bag(
        [("h_knows_nobody", "missing")]
    )
    erased = maintain.erase_people(collection, changes(spark, ("delete", "e", None)))
    assert bag(erased.select("id")) == bag(
        zip(["e", "e_follow_d", "e_follow_f", "a_friend_e"])
    )
    assert_unique_doc_numbers(9)

    collection.append(spark.createDataFrame([("a", "Alice", "36")], PERSONS_SCHEMA))
    assert bag(
        maintain.compact(collection).where("versions > 1").select("id", "body")
    ) == bag([("a", '{"age":"36"}')])
    assert_unique_doc_numbers(9)
    assert collection.read().columns == list(STORED_COLUMNS)


def test_maintenance_preserves_other_json_fields_and_accepts_duplicate_keys(
    spark, tmp_path
):
    other_fields = (
        ' "n" : 1.0,"big":123456789012345678901234567890123456789012,"far":1e400,"tags":{"a":1,"a":[{},"},\\""]},'
        '"deep":{"_sinkPartition":"x"},\n"_isEdge":true,"_vertexId":"a","_sink":"\\u0062"'
    )
    row = (
        1,
        datetime(2025, 1, 1),
        None,
        "e",
        f' {{"\\u005fsinkPartition":null,{other_fields}}}\n',
    )
    collection = Table(spark, str(tmp_path))
    collection.append(spark.createDataFrame([row], COLLECTION_SCHEMA))

    maintain.backfill_edge_keys(
        collection,
        spark.createDataFrame([("a", "A", None), ("b", 'B "1"', None)], PERSONS_SCHEMA),
    )
    assert (
        collection.read().first().body
        == f' {{{other_fields},"_sinkPartition":"B \\"1\\""}}\n'
    )
    maintain.propagate_renames(collection, changes(spark, ("upsert", "b", None)))
    assert collection.read().first().body == f" {{{other_fields}}}\n"
    maintain.erase_people(collection, changes(spark, ("delete", "a", None)))
    assert collection.read().count() == 0


def test_compaction_is_atomic_and_idempotent(collection):
    with crash_before_commit("collection"):
        maintain.compact(collection)
    assert read_documents(collection) == DOCUMENTS
    versions = maintain.compact(collection).select("name", "id", "versions")
    assert bag(versions.where("versions > 1")) == bag([("Ann", "a%20b", 2)])
    assert maintain.compact(collection).where("versions > 1").count() == 0
    assert read_documents(collection) == {
        doc_no: DOCUMENTS[doc_no] for doc_no in range(2, 10)
    }


def test_backfill_changes_only_the_keys_of_resolved_edges(spark, collection):
    persons = spark.createDataFrame(
        [("a b", 'A "n"', None), ("c", "Cy", None), ("c", None, None)], PERSONS_SCHEMA
    )
    maintain.backfill_edge_keys(collection, persons)
    backfilled_edge = ("Cy", "unkeyed", {**DOCUMENTS[7][2], "_sinkPartition": 'A "n"'})
    assert read_documents(collection) == {**DOCUMENTS, 7: backfilled_edge}
    assert bag(collection.read_keys(["Cy"]).select("doc_no")) == bag([(4,), (6,), (7,)])


@pytest.mark.parametrize("name", ["Bea", None])
def test_rename_updates_partition_keys_and_edge_references_idempotently(
    spark, collection, name
):
    feed = changes(
        spark,
        ("upsert", "a b", "Interim"),
        ("upsert", "a b", name),
        ("delete", "c", None),
    )
    maintain.propagate_renames(collection, feed)

    updated_body = {
        field: value
        for field, value in {**DOCUMENTS[6][2], "_sinkPartition": name}.items()
        if value
    }
    moved_documents = {
        doc_no: (name, *DOCUMENTS[doc_no][1:]) for doc_no in (1, 2, 3, 5)
    }
    assert read_documents(collection) == {
        **DOCUMENTS,
        **moved_documents,
        6: ("Cy", "in", updated_body),
    }
    assert collection.read_keys(["Ann"]).count() == 0
    assert maintain.propagate_renames(collection, feed).count() == 0


def test_erasure_removes_person_and_incident_edges_idempotently(spark, collection):
    feed = changes(
        spark, ("delete", "a b", None), ("delete", "c", None), ("upsert", "c", "Back")
    )
    maintain.erase_people(collection, feed)
    assert read_documents(collection) == {
        doc_no: DOCUMENTS[doc_no] for doc_no in (4, 8, 9)
    }
    assert maintain.erase_people(collection, feed).count() == 0


def test_export_tables_quarantines_malformed_bodies(collection, tmp_path):
    paths = (f"{tmp_path}/{name}" for name in ("person", "relation", "quarantine"))
    persons, relations, quarantined = maintain.export_tables(collection.read(), *paths)
    assert bag(persons.select("id")) == bag(zip(["a b", "a b", "a b", "c"]))
    assert relations.count() == 4
    assert bag(quarantined) == bag(collection.read().where("doc_no = 9"))
