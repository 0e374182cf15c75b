"""Graph load queries. Each writes to a collection and returns the data read back from it."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.documents import (
    IS_EDGE,
    SINK,
    SINK_PARTITION,
    SOURCE,
    build_plain_documents,
)
from edgeloom.operators.stored import KEY, unpack_documents
from edgeloom.plans import load, maintain
from edgeloom.plans.refresh import KeyedCollection
from edgeloom.plans.send import Connector, DocumentFormat, send_files
from edgeloom.queries.inputs import (
    mounted,
    read_people_graph,
    restore_archive,
    create_stored_collection,
    table,
    table_path,
)
from edgeloom.scratch import new_folder
from edgeloom.sources.archive import restore_files
from edgeloom.sources.tables import Table
from edgeloom.streaming.replay import split_by_arrival


def files_to_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end load from delimited files through curated tables to vertex and edge documents."""
    collection = load.load_files(
        spark,
        restore_archive(spark, data_dir),
        new_folder(spark, "curated"),
        new_folder(spark, "collection"),
        person_properties=["name", "age", "town"],
        relation_properties=["since"],
    )
    return collection.read().select(
        "id", "name", "age", "town", "entity", "label", "since", IS_EDGE, SOURCE, SINK
    )


def curated_to_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one plain document per curated person and relation to an empty collection."""
    persons_path = table_path(data_dir, "persons")
    relations_path = table_path(data_dir, "relations")
    return load.load_graph(
        spark, persons_path, relations_path, new_folder(spark, "collection")
    ).read()


def partitioned_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a collection with partition key ``name``, in which both endpoints of every edge can be resolved."""
    persons_path = table_path(data_dir, "persons")
    relations_path = table_path(data_dir, "relations")
    collection_path = new_folder(spark, "collection")
    reports_path = new_folder(spark, "reports")
    result = load.load_keyed_graph(
        spark, persons_path, relations_path, collection_path, reports_path
    )
    return result.collection.read().select(
        *KEY, "label", "age", IS_EDGE, SOURCE, SINK, SINK_PARTITION
    )


def collection_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert plain documents into the stored collection and return each resulting document with its merge action."""
    collection = create_stored_collection(spark, data_dir)
    fields = ("entity", "age", "label", SOURCE, SINK)
    documents = build_plain_documents(read_people_graph(spark, data_dir))
    merged = maintain.upsert_documents(
        collection, documents, new_folder(spark, "rejected"), precedence=fields
    )
    return unpack_documents(merged, *fields).select(*KEY, "action", *fields)


def graph_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: interrupt a load after the vertex write, rerun it twice, and count the documents per key."""
    path = create_stored_collection(spark, data_dir).path
    graph = read_people_graph(spark, data_dir)
    load_id = "drill"

    def interrupt_load(stage: str) -> None:
        raise InterruptedError(f"stopped after the {stage}")

    with suppress(InterruptedError):
        load.append_graph_idempotently(
            graph, Table(spark, path), load_id, after_write=interrupt_load
        )
    for _ in range(2):
        load.append_graph_idempotently(graph, Table(spark, path), load_id)

    is_new = F.col("load_id").eqNullSafe(load_id)
    return (
        unpack_documents(Table(spark, path).read())
        .groupBy(*KEY)
        .agg(
            F.count_if(~is_new).alias("earlier_copies"),
            F.count_if(is_new & ~F.col("is_edge")).alias("vertex_copies"),
            F.count_if(is_new & F.col("is_edge")).alias("edge_copies"),
        )
    )


def keyed_collection_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a collection with partition key ``name``, then apply both change feeds in two incremental refreshes."""
    collection = KeyedCollection(spark, new_folder(spark, "collection"))
    collection.load(
        table(spark, data_dir, "persons"), table(spark, data_dir, "relations")
    )
    for feeds in split_by_arrival(
        [
            table(spark, data_dir, "person_changes"),
            table(spark, data_dir, "relation_changes"),
        ]
    ):
        collection.refresh(*feeds)
    return collection.read().select(
        *KEY, "label", "age", IS_EDGE, SOURCE, SINK, SINK_PARTITION
    )


def storage_to_connector_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files from a session-scoped mount through curated tables to a JSON connector.

    Vertex properties are URL-encoded and stored in property bags, and edges carry partition keys. The result
    contains the value extracted from each bag.
    """
    properties = ["name", "age", "town"]
    connector = Connector("json", {"path": new_folder(spark, "store"), "lineSep": "\n"})
    # Like HDFS, the mounted file system does not allow colons in paths.
    escaped_path = F.replace(
        F.replace("file_path", F.lit("%"), F.lit("%25")), F.lit(":"), F.lit("%3A")
    )
    archive = table(spark, data_dir, "raw_files").withColumn("file_path", escaped_path)
    with mounted(spark, restore_files(archive, new_folder(spark, "raw"))) as raw_uri:
        paths = raw_uri, new_folder(spark, "curated"), new_folder(spark, "reports")
        document_format = DocumentFormat(
            "bag", partition_key="name", encoded=properties
        )
        options = {
            "person_properties": properties,
            "relation_properties": ["since"],
            "strict": False,
        }
        documents = send_files(spark, *paths, connector, document_format, **options)
    property_values = (F.get(name, 0)["_value"].alias(name) for name in ("age", "town"))
    return documents.select(
        "id",
        "label",
        "name",
        *property_values,
        "since",
        IS_EDGE,
        SOURCE,
        SINK,
        SINK_PARTITION,
    )
