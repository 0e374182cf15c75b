"""Queries that export a graph in each supported document format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.encoding import base64url_encode, python_encoder
from edgeloom.operators import documents
from edgeloom.operators.adjacency import adjacency_pages
from edgeloom.operators.columns import preview
from edgeloom.operators.documents import IS_EDGE, SINK, SINK_PARTITION, SOURCE
from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.plans.load import export_json_lines
from edgeloom.queries.inputs import read_people_graph, table
from edgeloom.scratch import new_folder


def vertex_documents_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plain vertex documents: unmodified person rows tagged with their entity type."""
    return read_people_graph(spark, data_dir).vertices


def vertex_documents_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minimal vertex documents with a label and a URL-encoded id and partition key."""
    return documents.build_vertex_documents(
        read_people_graph(spark, data_dir).vertices,
        "entity",
        "name",
        encoded=["id", "name"],
    )


def vertex_property_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vertex documents with property bags that have their own ids, and flatten the age bag into columns."""
    vertices = read_people_graph(spark, data_dir).vertices
    vertex_docs = documents.build_vertex_documents(
        vertices, "entity", "name", encoded=["id", "name", "age"], properties="bag"
    )
    return vertex_docs.select(
        "id",
        "label",
        "name",
        F.array_size("age").alias("bag_size"),
        F.col("age")[0]["id"].alias("property_id"),
        F.col("age")[0]["_value"].alias("property_value"),
    )


def edge_documents_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one plain edge document per relation row, with a percent-encoded id and endpoints."""
    return documents.build_edge_documents(read_people_graph(spark, data_dir).edges)


def edge_documents_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edge documents with the names of both endpoints as partition keys."""
    return documents.build_keyed_edge_documents(
        read_people_graph(spark, data_dir), "name"
    )


def edge_documents_custom_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edge documents with ids in URL-safe Base64 instead of percent-encoding."""
    return documents.build_edge_documents(
        read_people_graph(spark, data_dir).edges, encoder=base64url_encode
    )


def edge_documents_python_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edge documents with a Python function that encodes ids as UTF-8 hex, for case-insensitive stores."""
    encoder = python_encoder(lambda text: text.encode().hex())
    return documents.build_edge_documents(
        read_people_graph(spark, data_dir).edges, encoder=encoder
    )


def edge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 edge documents ordered by id, for inspection before loading."""
    return preview(
        documents.build_edge_documents(read_people_graph(spark, data_dir).edges),
        ["id", "label", SOURCE, SINK],
    )


def documents_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all plain documents as JSON Lines and read the lines back."""
    path = new_folder(spark, "export")
    export_json_lines(read_people_graph(spark, data_dir), path)
    fields = F.col("fields")
    return (
        spark.read.text(path, lineSep="\n")
        .withColumn("fields", F.from_json("value", "map<string,string>"))
        .select(
            F.when(F.map_contains_key(fields, IS_EDGE), "edge")
            .otherwise("vertex")
            .alias("kind"),
            F.try_element_at(fields, F.lit("id")).alias("id"),
            F.size(fields).alias("field_count"),
            F.col("value").alias("document"),
        )
    )


def trade_graph_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer and supplier vertices, and one edge per line item with partition keys, quantity and ship date."""

    def build_vertex_id(label: str, key_col: str) -> Column:
        return F.concat(F.lit(f"{label}/"), F.col(key_col).cast("string"))

    customers = table(spark, data_dir, "customer").select(
        "c_custkey", F.col("c_name").alias("name")
    )
    suppliers = table(spark, data_dir, "supplier").select(
        "s_suppkey", F.col("s_name").alias(SINK_PARTITION)
    )
    # Join each endpoint's table on its numeric key (customers once per order) before building the string ids.
    orders = table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    orders = lookup_join(orders, customers, {"o_custkey": "c_custkey"}, "inner")
    line_items = lookup_join(
        table(spark, data_dir, "lineitem"),
        orders,
        {"l_orderkey": "o_orderkey"},
        "inner",
    )
    purchases = lookup_join(
        line_items, suppliers, {"l_suppkey": "s_suppkey"}, "inner"
    ).select(
        build_vertex_id("customer", "o_custkey").alias("src"),
        build_vertex_id("supplier", "l_suppkey").alias("dst"),
        F.lit("buys from").alias("relationtype"),
        "name",
        SINK_PARTITION,
        F.col("l_quantity").alias("quantity"),
        F.col("l_shipdate").cast("date").alias("ship_date"),
    )
    vertices = union_all(
        df.select(
            build_vertex_id(label, df.columns[0]), F.lit(label), df.columns[1]
        ).toDF("id", "entity", "name")
        for label, df in (("customer", customers), ("supplier", suppliers))
    )
    graph_docs = union_all(
        [
            documents.build_vertex_documents(vertices, partition_key="name"),
            documents.build_edge_documents(purchases),
        ]
    )
    return graph_docs.select(
        "id",
        "label",
        "name",
        IS_EDGE,
        SOURCE,
        SINK,
        SINK_PARTITION,
        "quantity",
        "ship_date",
    )


def adjacency_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build adjacency lists per id, direction and label, in pages of 1,000 so high-degree vertices can be loaded."""
    return adjacency_pages(read_people_graph(spark, data_dir).edges)
