"""Vertex degrees and one-hop neighbourhood statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.values import plausible_age
from edgeloom.operators.graph import PropertyGraph, symmetrize_edges
from edgeloom.operators.keyed import lookup_join, repartition_by_keys, top_n_per_key


def edge_counts(edges: DataFrame) -> DataFrame:
    """Count ``out_edges`` and ``in_edges`` for each ``id`` that appears as an endpoint."""
    endpoints = edges.select(
        F.posexplode(F.array("src", "dst")).alias("is_target", "id")
    )
    incoming = F.sum("is_target")
    return endpoints.groupBy("id").agg(
        (F.count("*") - incoming).alias("out_edges"), incoming.alias("in_edges")
    )


def degrees(graph: PropertyGraph) -> DataFrame:
    """Return each vertex's ``out_degree`` and ``in_degree`` over all edge rows, and distinct ``neighbours`` count."""
    endpoints = F.array(
        F.struct(
            F.col("src").alias("id"),
            F.col("dst").alias("other"),
            F.lit(True).alias("outgoing"),
        ),
        F.struct(
            F.col("dst").alias("id"),
            F.col("src").alias("other"),
            F.lit(False).alias("outgoing"),
        ),
    )
    ids = graph.ids()
    pair_counts = (
        graph.edges.select(F.inline(endpoints))
        .groupBy("id", "other")
        .agg(
            F.count_if("outgoing").alias("out_rows"),
            F.count_if(~F.col("outgoing")).alias("in_rows"),
        )
    )
    counts = (
        lookup_join(
            pair_counts, ids.withColumn("is_vertex", F.lit(True)), {"other": "id"}
        )
        .groupBy("id")
        .agg(
            F.sum("out_rows").alias("out_degree"),
            F.sum("in_rows").alias("in_degree"),
            F.count_if(F.col("is_vertex") & (F.col("other") != F.col("id"))).alias(
                "neighbours"
            ),
        )
    )
    return ids.join(counts, "id", "left").fillna(
        0, ["out_degree", "in_degree", "neighbours"]
    )


def top_targets(graph: PropertyGraph, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` vertices per edge label by distinct ``sources``, each with its maximum ``name``."""
    edges = graph.attached_edges().where(F.col("src") != F.col("dst"))
    edges = edges.select(graph.label.alias("label"), F.col("dst").alias("id"), "src")
    counts = (
        repartition_by_keys(edges, edges.columns)
        .distinct()
        .groupBy("label", "id")
        .agg(F.count("*").alias("sources"))
    )
    top = top_n_per_key(counts, ["label"], [F.desc("sources"), "id"], limit)
    names = graph.vertices.groupBy("id").agg(F.max("name").alias("name"))
    return top.join(names, "id").select("label", "position", "id", "name", "sources")


def mutual_pairs(graph: PropertyGraph) -> DataFrame:
    """Return pairs ``id_a < id_b`` connected in both directions by edges with the same non-null ``label``."""
    src, dst = F.col("src"), F.col("dst")
    reciprocal = (
        graph.edges.where((src != dst) & graph.label.isNotNull())
        .select(F.least(src, dst), F.greatest(src, dst), graph.label, src < dst)
        .toDF("src", "dst", "label", "rising")
        .groupBy("src", "dst", "label")
        .agg((F.bool_or("rising") & ~F.bool_and("rising")).alias("returned"))
        .where("returned")
    )
    pairs = PropertyGraph(graph.vertices, reciprocal, "label").attached_edges()
    return pairs.select(src.alias("id_a"), dst.alias("id_b"), "label")


def ages(graph: PropertyGraph) -> DataFrame:
    """Return each vertex's maximum plausible ``age`` as a number, or null if it has none."""
    people = graph.vertices.where(F.col("id").isNotNull())
    return people.groupBy("id").agg(F.max(plausible_age(F.col("age"))).alias("age"))


def neighbour_ages(graph: PropertyGraph) -> DataFrame:
    """Return each vertex's ``contacts`` count and the count, range, mean and exact median of their known ages.

    Spark computes the median from counts per distinct age, so a hub needs no more memory than any other vertex.
    """
    vertex_ages = ages(graph)
    summary = (
        lookup_join(symmetrize_edges(graph.pairs()), vertex_ages, {"dst": "id"})
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.count("*").alias("contacts"),
            F.count("age").alias("known_ages"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.avg("age").alias("mean_age"),
            F.median("age").alias("median_age"),
        )
    )
    return graph.ids().join(summary, "id", "left").fillna(0, ["contacts", "known_ages"])
