import pytest

from edgeloom.operators.columns import SchemaError
from edgeloom.plans import load
from edgeloom.plans.send import Connector, DocumentFormat, send_files, send_graph
from edgeloom.sources.tables import Table
from tests.helpers import (
    PERSONS_SCHEMA,
    RELATIONS_SCHEMA,
    SAMPLE_PERSONS,
    SAMPLE_RELATIONS,
    bag,
    crash_before_commit,
    build_graph,
    write_files,
)

SAMPLE_FILES = {
    "person.txt": "id,name,age\n"
    + "".join('"{}","{}",{}\n'.format(*row) for row in SAMPLE_PERSONS),
    "relation.txt": "fromid,toid,relationtype\n"
    + "".join('"{}","{}","{}"\n'.format(*row) for row in SAMPLE_RELATIONS),
}
SAMPLE_DOCUMENTS = [
    (*person, "person", None, None, None, None) for person in SAMPLE_PERSONS
] + [
    (f"{src}_{label}_{dst}", None, None, None, label, True, src, dst)
    for src, dst, label in SAMPLE_RELATIONS
]
FIELDS = ["id", "name", "age", "entity", "label", "_isEdge", "_vertexId", "_sink"]


def write_tables(spark, base_dir, persons=SAMPLE_PERSONS, relations=SAMPLE_RELATIONS):
    spark.createDataFrame(persons, PERSONS_SCHEMA).write.parquet(f"{base_dir}/persons")
    spark.createDataFrame(relations, RELATIONS_SCHEMA).write.parquet(
        f"{base_dir}/relations"
    )
    return f"{base_dir}/persons", f"{base_dir}/relations"


def test_sample_files_load_as_fourteen_documents(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", SAMPLE_FILES)
    collection = load.load_files(
        spark, raw_dir, f"{tmp_path}/curated", f"{tmp_path}/collection"
    )
    assert bag(collection.read().select(FIELDS)) == bag(SAMPLE_DOCUMENTS)


def test_nothing_is_loaded_after_a_failed_copy(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", SAMPLE_FILES)
    with crash_before_commit("copy.quarantine"):
        load.load_files(spark, raw_dir, f"{tmp_path}/curated", f"{tmp_path}/collection")
    assert not (tmp_path / "collection").exists()


def test_nothing_is_loaded_when_required_columns_are_missing(spark, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {**SAMPLE_FILES, "relation.txt": "fromid,toid\na,b\n"}
    )
    with pytest.raises(SchemaError, match="relationtype"):
        load.load_files(spark, raw_dir, f"{tmp_path}/curated", f"{tmp_path}/collection")
    assert not (tmp_path / "collection").exists()


@pytest.mark.parametrize(
    ("format", "options", "suffix"),
    [
        ("parquet", {}, "snappy.parquet"),
        ("json", {"compression": "gzip"}, "json.gz"),
        ("orc", {}, "orc"),
    ],
)
def test_appending_twice_duplicates_documents(spark, tmp_path, format, options, suffix):
    table_paths = write_tables(spark, tmp_path)
    for _ in range(2):
        load.load_graph(
            spark,
            *table_paths,
            f"{tmp_path}/collection",
            format=format,
            options=options,
        )
    assert bag(Table(spark, f"{tmp_path}/collection").read()) == bag(
        SAMPLE_DOCUMENTS * 2
    )
    assert list((tmp_path / "collection").rglob(f"*.{suffix}"))


def test_upsert_replaces_documents_by_key(spark, tmp_path):
    first = write_tables(spark, tmp_path / "first")
    second = write_tables(
        spark,
        tmp_path / "second",
        [("a", "Alice", None), ("a", "Ally", "1")],
        SAMPLE_RELATIONS * 2,
    )
    for table_paths in (first, second, second):
        collection = load.load_graph(
            spark, *table_paths, f"{tmp_path}/collection", upsert_key=["name", "id"]
        )
    upserted = [
        (*person, *SAMPLE_DOCUMENTS[0][3:])
        for person in (("a", "Alice", None), ("a", "Ally", "1"))
    ]
    assert bag(collection.read()) == bag(upserted + SAMPLE_DOCUMENTS[1:])


def test_send_graph_writes_through_given_connector(spark, tmp_path):
    send_graph(
        build_graph(spark, SAMPLE_PERSONS, SAMPLE_RELATIONS),
        Connector("json", {"path": str(tmp_path)}),
    )
    assert bag(spark.read.json(str(tmp_path)).select(FIELDS)) == bag(SAMPLE_DOCUMENTS)


@pytest.mark.parametrize(
    "shape",
    [
        DocumentFormat("bag", "name", encoded=["name", "age"]),
        DocumentFormat("keep", "name"),
        DocumentFormat("drop"),
    ],
    ids=str,
)
def test_sent_edges_reference_existing_vertices(spark, tmp_path, shape):
    extra_files = {
        "b/person": "id,name,age\nx/y,Mary Ann,3 4\n,Nobody,1\n",
        "b/relation": "fromid,toid\nx/y,a\na,x/y\n",
    }
    paths = (
        write_files(tmp_path / "raw", SAMPLE_FILES | extra_files),
        f"{tmp_path}/curated",
        f"{tmp_path}/reports",
    )
    stored_df = send_files(
        spark, *paths, Connector("orc", {"path": f"{tmp_path}/store"}), shape
    )
    documents = [row.asDict() for row in stored_df.collect()]

    vertices = {
        (row.get("name"), row["id"]): row for row in documents if not row["_isEdge"]
    }
    edges = [row for row in documents if row["_isEdge"]]
    assert (len(vertices), len(edges)) == (7, 7)
    assert {(row.get("name"), row["_vertexId"]) for row in edges} <= set(vertices)
    assert {(row.get("_sinkPartition"), row["_sink"]) for row in edges} <= set(vertices)
    if shape.vertices == "bag":
        assert [
            entry["_value"] for entry in vertices["Mary%20Ann", "x%2Fy"]["age"]
        ] == ["3%204"]
    assert bag(
        spark.read.parquet(f"{tmp_path}/reports/people_without_id").select("name")
    ) == bag([("Nobody",)])
    assert spark.read.parquet(f"{tmp_path}/reports/dangling_edges").count() == 3


def test_keyed_load_reports_rejected_rows_and_is_idempotent(spark, tmp_path):
    persons = [
        *SAMPLE_PERSONS,
        (None, "Nobody", "1"),
        ("c", "Charlie", "31"),
        ("d_friend_a", "David", None),
    ]
    table_paths = write_tables(
        spark, tmp_path, persons, [*SAMPLE_RELATIONS, ("a", None, "friend")]
    )
    duplicate_keys = [
        ("Charlie", "c", 1),
        ("Fanny", "f_follow_c", 1),
        ("David", "d_friend_a", 1),
    ]
    for _ in range(2):
        result = load.load_keyed_graph(
            spark, *table_paths, f"{tmp_path}/out", f"{tmp_path}/report"
        )
        assert bag(result.people_without_id.select("name")) == bag([("Nobody",)])
        assert bag(result.dangling_edges) == bag(
            (*edge, 1) for edge in [*SAMPLE_RELATIONS[:3], ("a", None, "friend")]
        )
        assert bag(result.shared_keys) == bag(duplicate_keys)
        assert result.collection.read().count() == 11
        assert bag(result.collection.read_keys(["Esther"]).select("id")) == bag(
            zip(["e", "e_follow_d", "e_follow_f"])
        )


def test_interrupted_load_resumes_without_duplicates(spark, tmp_path):
    graph = build_graph(spark, SAMPLE_PERSONS, SAMPLE_RELATIONS)
    path = f"{tmp_path}/collection"

    def interrupt(step):
        raise InterruptedError(step)

    with pytest.raises(InterruptedError, match="vertices"):
        load.append_graph_idempotently(
            graph, Table(spark, path), "monday", after_write=interrupt
        )
    with crash_before_commit("collection"):
        load.append_graph_idempotently(graph, Table(spark, path), "monday")
    assert Table(spark, path).read().count() == 6

    for load_id, expected_count in (("monday", 14), ("monday", 14), ("tuesday", 28)):
        load.append_graph_idempotently(graph, Table(spark, path), load_id)
        assert Table(spark, path).read().count() == expected_count
