"""Write a graph to an external store through its Spark connector."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.concurrency import run_concurrently
from edgeloom.operators.columns import encode_columns
from edgeloom.operators.documents import (
    build_edge_documents,
    build_keyed_edge_documents,
    build_vertex_documents,
)
from edgeloom.operators.graph import PropertyGraph
from edgeloom.operators.keyed import union_all
from edgeloom.plans.copy import copy_tables
from edgeloom.plans.load import curated_graph
from edgeloom.sources.dialect import DEFAULT_DIALECT, Dialect
from edgeloom.sources.tables import write_table


@dataclasses.dataclass(frozen=True)
class Connector:
    """A Spark data source ``format`` and the ``options`` that specify the target and its connection settings."""

    format: str
    options: Mapping[str, str]


@dataclasses.dataclass(frozen=True)
class DocumentFormat:
    """The document format required by the target store.

    Vertices are either ``plain`` rows or documents with a label and an encoded id, in which case ``drop``, ``keep``
    or ``bag`` controls how their other properties are handled. ``encoded`` lists additional vertex columns to encode.
    With a ``partition_key``, each edge is co-located with its source vertex and references its destination's
    partition. Both partition values use the same encoding as the vertices.
    """

    vertices: Literal["plain", "drop", "keep", "bag"] = "plain"
    partition_key: str | None = None
    encoded: Sequence[str] = ()

    def documents(self, graph: PropertyGraph) -> tuple[DataFrame, DataFrame]:
        """Build the vertex and edge documents. Dangling edges are dropped when a partition key is set."""
        encoded_df = encode_columns(
            graph.vertices, [name for name in self.encoded if name != "id"]
        )
        vertices = encoded_df
        if self.vertices != "plain":
            vertices = build_vertex_documents(
                encoded_df, partition_key=self.partition_key, properties=self.vertices
            )
        if self.partition_key is None:
            return vertices, build_edge_documents(graph.edges, graph.label_column)
        return vertices, build_keyed_edge_documents(
            dataclasses.replace(graph, vertices=encoded_df), self.partition_key
        )


PLAIN_FORMAT = DocumentFormat()


def send_graph(
    graph: PropertyGraph,
    connector: Connector,
    doc_format: DocumentFormat = PLAIN_FORMAT,
) -> DataFrame:
    """Append the graph's documents to the connector's target, and return a DataFrame that lazily reads that target.

    Vertices are written first, so an edge never arrives before its endpoints. Atomicity depends on the connector.
    """
    parts = doc_format.documents(graph)
    for documents in parts:
        documents.write.format(connector.format).options(**connector.options).mode(
            "append"
        ).save()
    reader = graph.edges.sparkSession.read.format(connector.format).options(
        **connector.options
    )
    return reader.schema(union_all(parts).schema).load()


def send_files(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    report_path: str,
    connector: Connector,
    doc_format: DocumentFormat = PLAIN_FORMAT,
    *,
    dialect: Dialect = DEFAULT_DIALECT,
    **graph_options,
) -> DataFrame:
    """Run the end-to-end pipeline: copy raw files to curated tables, then export them with :func:`send_graph`.

    Bad lines are quarantined in the curated zone. People with a null id and dangling edges are written under
    ``report_path`` instead of being sent. ``graph_options`` are passed to :func:`curated_graph`.
    """
    graph = curated_graph(
        copy_tables(spark, raw_path, curated_path, dialect=dialect), **graph_options
    )
    has_id = F.col("id").isNotNull()
    run_concurrently(
        spark,
        lambda: write_table(
            graph.vertices.where(~has_id), f"{report_path}/people_without_id"
        ),
        lambda: write_table(graph.dangling_edges(), f"{report_path}/dangling_edges"),
    )
    edges = graph.edges if doc_format.partition_key else graph.attached_edges()
    return send_graph(
        PropertyGraph(graph.vertices.where(has_id), edges, graph.label_column),
        connector,
        doc_format,
    )
