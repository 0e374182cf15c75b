import json

import pytest
from pyspark.sql import functions as F

from edgeloom.operators.adjacency import adjacency_pages
from edgeloom.operators.columns import SchemaError, replace_in_column_names
from edgeloom.operators.documents import (
    build_edge_documents,
    build_keyed_edge_documents,
    build_plain_documents,
    build_vertex_documents,
)
from edgeloom.operators.graph import ENDPOINT_NAMES, PropertyGraph
from edgeloom.queries import documents as queries
from edgeloom.queries.loads_sql import CURATED_TO_GRAPH_LOAD
from tests.helpers import (
    SAMPLE_PERSONS,
    SAMPLE_RELATIONS,
    bag,
    connect_duckdb,
    get_executed_plan,
    build_graph,
)


@pytest.fixture
def sample(spark):
    return build_graph(spark, SAMPLE_PERSONS, SAMPLE_RELATIONS)


def make_df_with_columns(spark, *names):
    return spark.range(1).select([F.lit("x").alias(name) for name in names])


def test_edge_documents_keep_dangling_edges(sample):
    documents_df = build_edge_documents(sample.edges)
    assert documents_df.columns == ["label", "id", "_isEdge", "_vertexId", "_sink"]
    assert bag(documents_df) == bag(
        (label, f"{src}_{label}_{dst}", True, src, dst)
        for src, dst, label in SAMPLE_RELATIONS
    )


def test_keyed_edge_documents_drop_dangling_edges(sample):
    assert bag(build_keyed_edge_documents(sample, "name")) == bag(
        [
            ("follow", "Fanny", "Charlie", "f_follow_c", True, "f", "c"),
            ("follow", "Esther", "Fanny", "e_follow_f", True, "e", "f"),
            ("follow", "Esther", "David", "e_follow_d", True, "e", "d"),
            ("friend", "David", "Alice", "d_friend_a", True, "d", "a"),
            ("friend", "Alice", "Esther", "a_friend_e", True, "a", "e"),
        ]
    )


def test_vertex_documents_support_drop_keep_and_bag_property_modes(spark):
    vertices_df = build_graph(
        spark, [("x/1", "Ann Lee", "4 1"), ("y", None, None)], []
    ).vertices
    assert bag(build_vertex_documents(vertices_df)) == bag(
        [("x%2F1", "person"), ("y", "person")]
    )
    assert tuple(
        build_vertex_documents(vertices_df, "entity", "age", properties="keep").first()
    ) == (
        "x%2F1",
        "person",
        "4 1",
        "Ann Lee",
    )
    populated_doc, empty_doc = build_vertex_documents(
        vertices_df, encoded=["id", "age"], properties="bag"
    ).collect()
    assert [
        [entry["_value"] for entry in populated_doc[name]] for name in ("name", "age")
    ] == [["Ann Lee"], ["4%201"]]
    assert populated_doc["name"][0].id != populated_doc["age"][0].id
    assert (empty_doc["name"], empty_doc["age"]) == (None, None)


@pytest.mark.parametrize(("random_ids", "distinct"), [(False, 1), (True, 2)])
def test_property_ids_are_deterministic_unless_randomized(spark, random_ids, distinct):
    vertices_df = build_graph(spark, [("a", "Ann", "1")] * 2, []).vertices
    documents_df = build_vertex_documents(
        vertices_df, properties="bag", random_property_ids=random_ids
    )
    assert len({row.age[0].id for row in documents_df.collect()}) == distinct


def test_edge_documents_support_non_string_types_and_special_column_names(spark):
    edges_df = spark.sql(
        "SELECT 7 AS src, 8L AS dst, 'x' AS `edge.type`, 1.5D AS `a``b`"
    )
    assert build_edge_documents(edges_df, "edge.type").first().asDict() == {
        "label": "x",
        "a`b": 1.5,
        "id": "7_x_8",
        "_isEdge": True,
        "_vertexId": "7",
        "_sink": "8",
    }


def test_column_renaming_replaces_substrings(spark):
    renamed_df = replace_in_column_names(
        make_df_with_columns(spark, "fromid", "toid", "photoid"), ENDPOINT_NAMES
    )
    assert renamed_df.columns == ["src", "dst", "phodst"]


@pytest.mark.parametrize(
    ("persons", "relations"),
    [
        (["ID"], ["fromid", "toid", "relationtype"]),
        (["id", "entity"], ["fromid", "toid", "relationtype"]),
        (["id", "_isEdge"], ["fromid", "toid", "relationtype"]),
        (["id"], ["fromid", "toid"]),
        (["id"], ["fromid", "src", "toid", "relationtype"]),
        (["id"], ["fromid", "toid", "relationtype", "id"]),
        (["id"], ["fromid", "toid", "relationtype", "Label"]),
    ],
)
def test_rejects_missing_or_conflicting_columns(spark, persons, relations):
    with pytest.raises(SchemaError):
        build_plain_documents(
            PropertyGraph.from_tables(
                make_df_with_columns(spark, *persons),
                make_df_with_columns(spark, *relations),
            )
        )


def test_rejects_edge_column_conflicting_with_partition_key(sample):
    with pytest.raises(SchemaError):
        build_keyed_edge_documents(
            PropertyGraph(sample.vertices, sample.edges.withColumn("name", F.lit(""))),
            "name",
        )


def test_subgraph_keeps_isolated_vertices(sample):
    subgraph = sample.subgraph(F.col("age") > "31", sample.label == "friend")
    assert bag(subgraph.vertices.select("id")) == bag(zip("aefg"))
    assert bag(subgraph.edges) == bag([("a", "e", "friend")])


def test_adjacency_lists_are_paginated(spark):
    edges_df = build_graph(spark, [], [(source, "hub") for source in "edcbaa"]).edges
    pages_df = (
        adjacency_pages(edges_df, page_size=2)
        .where("id = 'hub'")
        .select("page_no", "neighbours")
    )
    assert bag(pages_df) == bag([(1, ["a", "b"]), (2, ["c", "d"]), (3, ["e"])])


def test_json_export_contains_exactly_the_non_null_fields(spark, odd_data):
    documents = (
        connect_duckdb(odd_data).sql(CURATED_TO_GRAPH_LOAD).to_arrow_table().to_pylist()
    )
    documents = [
        {name: value for name, value in row.items() if value is not None}
        for row in documents
    ]
    expected = [
        (
            "edge" if "_isEdge" in fields else "vertex",
            fields.get("id"),
            len(fields),
            sorted(fields.items()),
        )
        for fields in documents
    ]
    exported = queries.documents_json_export(spark, odd_data).collect()
    assert bag(
        (*row[:3], sorted(json.loads(row.document).items())) for row in exported
    ) == bag(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.edge_documents_plain,
        queries.edge_documents_custom_encoder,
        queries.vertex_property_bags,
    ],
)
def test_unkeyed_documents_avoid_shuffles_and_python_udfs(spark, small_data, query):
    plan = get_executed_plan(query(spark, small_data))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_key_lookups_prune_columns_to_id_and_partition_key(spark, small_data):
    plan = get_executed_plan(queries.edge_documents_partitioned(spark, small_data))
    assert "struct<id:string,name:string>" in plan
    assert "age:string" not in plan
