"""Community detection by label propagation. Edges are treated as undirected."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.iteration import (
    VertexIndex,
    MessageRouter,
    repeat,
    routes,
    with_self_loops,
)
from edgeloom.operators.graph import PropertyGraph, symmetrize_edges
from edgeloom.operators.keyed import lookup_join


def label_propagation(graph: PropertyGraph, iterations: int = 10) -> DataFrame:
    """Return each vertex's ``community`` and ``community_size``.

    In each iteration, all vertices synchronously adopt the most frequent label among their neighbours and themselves.
    """
    vertex_index = VertexIndex.of(graph)
    with routes(
        with_self_loops(
            symmetrize_edges(vertex_index.pairs(graph)), vertex_index.vertices
        )
    ) as router:
        labels = repeat(
            vertex_index.vertices.withColumn("community", F.col("id")),
            partial(vote, router),
            iterations,
        )
    sizes = labels.groupBy("community").agg(F.count("*").alias("community_size"))
    return vertex_index.decode(
        lookup_join(labels, sizes, ["community"]), "id", "community"
    )


def vote(network: MessageRouter, labels: DataFrame) -> DataFrame:
    """Run one iteration: assign each ``id`` its most frequently received ``community``, or the smallest on a tie."""
    label_counts = network.send(labels).groupBy("id", "community").count()
    top_label = F.min(F.struct(-F.col("count"), "community"))["community"]
    return label_counts.groupBy("id").agg(top_label.alias("community"))
