"""Integrity, profiling and diff reports for a stored collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions import json_values as js
from edgeloom.functions.encoding import percent_encode
from edgeloom.operators.documents import SINK, SINK_PARTITION, SOURCE, edge_id
from edgeloom.operators.graph import PropertyGraph
from edgeloom.operators.keyed import lookup_join, repartition_by_keys, union_all
from edgeloom.operators.ordered import add_window_columns
from edgeloom.operators.stored import KEY, current_documents, kind, unpack_documents
from edgeloom.scratch import Scratch, materialize


def find_broken_links(collection: DataFrame) -> DataFrame:
    """Return the edges whose source or sink reference doesn't resolve to a vertex.

    ``source_state`` and ``sink_state`` are ``ok`` if the vertex is in the referenced partition, ``wrong_partition`` if
    its id exists only in other partitions, else ``missing``. Bodies are parsed once, into a narrow table of references.
    """
    ref_fields = (SOURCE, SINK, SINK_PARTITION)
    documents = materialize(
        unpack_documents(collection, *ref_fields).select(
            "doc_no", *KEY, "is_edge", *ref_fields
        )
    )
    vertex_keys = documents.where(~F.col("is_edge")).select(*KEY).distinct()
    vertex_ids = vertex_keys.select("id").distinct()
    edges = documents.where("is_edge")
    for state_col, partition_col, id_col in (
        ("source_state", "name", SOURCE),
        ("sink_state", SINK_PARTITION, SINK),
    ):
        key_lookup = vertex_keys.withColumn("there", F.lit("ok"))
        edges = lookup_join(
            edges, key_lookup, {partition_col: "name", id_col: "id"}, match_nulls=True
        )
        edges = lookup_join(
            edges,
            vertex_ids.withColumn("elsewhere", F.lit("wrong_partition")),
            {id_col: "id"},
        )
        edges = edges.withColumn(
            state_col, F.coalesce("there", "elsewhere", F.lit("missing"))
        ).drop("there", "elsewhere")
    is_broken = (F.col("source_state") != "ok") | (F.col("sink_state") != "ok")
    return edges.where(is_broken).select("doc_no", "id", "source_state", "sink_state")


def count_field_types(collection: DataFrame) -> DataFrame:
    """Count ``documents`` by ``kind``, top-level field name and JSON type."""
    is_unreadable = F.col("parsed").isNull()
    fields = unpack_documents(collection).select(
        F.when(is_unreadable, "unreadable").otherwise(kind()).alias("kind"),
        F.explode_outer(js.fields(F.col("parsed"))).alias("field_name", "value"),
    )
    has_field = F.col("field_name").isNotNull()
    return (
        fields.where(has_field | (F.col("kind") == "unreadable"))
        .groupBy(
            "kind",
            "field_name",
            F.when(has_field, js.json_type(F.col("value"))).alias("json_type"),
        )
        .agg(F.count("*").alias("documents"))
    )


def compute_partition_sizes(collection: DataFrame) -> DataFrame:
    """Return each partition key's document counts, size in bytes, share of all documents and rank by size."""
    sizes = (
        unpack_documents(collection)
        .groupBy("name")
        .agg(
            F.count_if(~F.col("is_edge")).alias("vertices"),
            F.count_if("is_edge").alias("edges"),
            F.sum(F.octet_length("body")).alias("body_bytes"),
        )
    )
    doc_count = F.col("vertices") + F.col("edges")
    sizes, totals = Scratch(collection.sparkSession).measure(
        sizes, documents=F.sum(doc_count), names=F.count("*")
    )
    # Keys of equal size share a rank, so only the distinct sizes need sorting.
    histogram = add_window_columns(
        sizes.groupBy("body_bytes").count(),
        [],
        ["body_bytes"],
        sum_before={"below": F.col("count")},
    )
    ranks = histogram.select(
        "body_bytes",
        (totals["names"] - F.col("below") - F.col("count") + 1).alias("size_rank"),
    )
    return lookup_join(
        sizes.withColumn("document_share", doc_count / (totals["documents"] or 1)),
        ranks,
        ["body_bytes"],
    )


def diff_collection(collection: DataFrame, graph: PropertyGraph) -> DataFrame:
    """Return the keys where the collection differs from the graph's keyed documents, with the ``action`` to take.

    A key needs an ``update`` if none of its expected documents matches the current one on ``label``, ``age``
    and ``_sinkPartition``. ``doc_no`` identifies the current document.
    """
    persons = graph.vertices.where(F.col("id").isNotNull())
    vertex_keys = persons.select("id", "name").distinct()
    vertices = persons.select(
        "name",
        percent_encode(F.col("id")).alias("id"),
        F.col("entity").alias("label"),
        "age",
    )
    edges = lookup_join(
        lookup_join(graph.edges, graph.ids(), {"dst": "id"}, "semi"),
        vertex_keys,
        {"src": "id"},
        "inner",
    ).select(
        "name",
        edge_id(F.col("src"), graph.label, F.col("dst")).alias("id"),
        graph.label.alias("label"),
        "dst",
    )
    fields = ("label", "age", SINK_PARTITION)
    current = unpack_documents(current_documents(collection), *fields).select(
        *KEY, F.struct("doc_no", *fields).alias("now")
    )
    documents = union_all([vertices, edges]).select(
        *KEY, F.struct("label", "age", "dst").alias("wanted")
    )
    combined = repartition_by_keys(union_all([documents, current]), KEY)
    is_new = F.col("now").isNull()
    by_key = combined.groupBy(*KEY).agg(
        F.max("now").alias("now"), F.collect_set("wanted").alias("wanted")
    )
    by_key = materialize(by_key.withColumn("wanted", F.when(~is_new, F.col("wanted"))))
    action = F.when(is_new, "add").when(F.size("wanted") == 0, "remove")
    added_or_removed = by_key.select(*KEY, action.alias("action"), "now.doc_no").where(
        F.col("action").isNotNull()
    )

    # An edge is expected once per destination partition key. Look up the stored key to avoid enumerating them all.
    expected = by_key.select(*KEY, "now", F.inline("wanted")).withColumn(
        "sink_name", F.col("now")[SINK_PARTITION]
    )
    sink_keys = vertex_keys.withColumn("sink_fits", F.lit(True))
    expected = lookup_join(
        expected, sink_keys, {"dst": "id", "sink_name": "name"}, match_nulls=True
    )

    def matches(field: str) -> Column:
        return F.col(field).eqNullSafe(F.col("now")[field])

    sink_matches = F.nvl2(
        "dst", F.col("sink_fits").isNotNull(), F.col("sink_name").isNull()
    )
    compared = expected.select(
        *KEY,
        "now.doc_no",
        (matches("label") & matches("age") & sink_matches).alias("fits"),
    )
    outdated = (
        repartition_by_keys(compared, KEY)
        .groupBy(*KEY, "doc_no")
        .agg(F.max("fits").alias("fits"))
        .where("NOT fits")
    )
    return added_or_removed.unionByName(
        outdated.select(*KEY, F.lit("update").alias("action"), "doc_no")
    )
