"""Convert vertices and edges to the documents of a graph collection."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from edgeloom.functions.encoding import Encoder, percent_encode
from edgeloom.functions.values import column
from edgeloom.operators.columns import encode_columns, require_columns, require_distinct
from edgeloom.operators.graph import PropertyGraph
from edgeloom.operators.keyed import (
    max_row_per_key,
    lookup_join,
    preaggregate_hot_keys,
    union_all,
)

# Fields that the graph store uses to identify an edge and locate its endpoints.
IS_EDGE = "_isEdge"
SOURCE = "_vertexId"
SINK = "_sink"
SINK_PARTITION = "_sinkPartition"


def edge_id(
    src: Column, label: Column, dst: Column, encoder: Encoder = percent_encode
) -> Column:
    """Join the non-null parts with underscores and encode the result. Ids of different edges can collide."""
    return encoder(
        F.concat_ws("_", *(part.cast("string") for part in (src, label, dst)))
    )


def property_bag(value: Column, property_id: Column) -> Column:
    """Wrap a property in a single-element array of ``{id, _value}``, or return null if the value is null."""
    return F.when(
        value.isNotNull(),
        F.array(F.struct(property_id.alias("id"), value.alias("_value"))),
    )


def build_vertex_documents(
    vertices: DataFrame,
    label_column: str = "entity",
    partition_key: str | None = None,
    *,
    encoded: Sequence[str] = ("id",),
    properties: Literal["drop", "keep", "bag"] = "drop",
    encoder: Encoder = percent_encode,
    random_property_ids: bool = False,
) -> DataFrame:
    """Build one document per row with ``id``, ``label`` and the partition key. ``properties`` controls other columns.

    A property bag's id is a hash of the vertex id and property name, which makes reloads and task retries
    idempotent. ``random_property_ids`` assigns each value a UUID instead.
    """
    keys = [partition_key] if partition_key not in (None, "id") else []
    require_columns(vertices, ["id", label_column, *keys, *encoded], "the vertex table")
    if properties not in ("drop", "keep", "bag"):
        raise ValueError(f"unknown way to treat properties: {properties!r}")
    property_columns = [
        name
        for name in vertices.columns
        if name not in ("id", label_column, *keys) and properties != "drop"
    ]
    require_distinct(
        [
            "id",
            "label",
            IS_EDGE,
            SOURCE,
            SINK,
            SINK_PARTITION,
            *keys,
            *property_columns,
        ],
        "vertex documents",
    )

    def format_property(name: str) -> Column:
        digest = F.md5(F.concat_ws(":", F.col("id").cast("string"), F.lit(name)))
        bag = property_bag(column(name), F.uuid() if random_property_ids else digest)
        return (bag if properties == "bag" else column(name)).alias(name)

    return encode_columns(vertices, encoded, encoder).select(
        "id",
        column(label_column).alias("label"),
        *map(column, keys),
        *map(format_property, property_columns),
    )


def build_edge_documents(
    edges: DataFrame,
    label_column: str = "relationtype",
    encoder: Encoder = percent_encode,
) -> DataFrame:
    """Build one document per edge, with its properties. Needs no shuffle; keeps dangling and duplicate edges."""
    require_columns(edges, ["src", "dst", label_column], "the edge table")
    property_columns = [
        name for name in edges.columns if name not in ("src", "dst", label_column)
    ]
    require_distinct(
        ["label", *property_columns, "id", IS_EDGE, SOURCE, SINK], "edge documents"
    )
    src = F.col("src")
    label = column(label_column)
    dst = F.col("dst")
    return edges.select(
        label.alias("label"),
        *map(column, property_columns),
        edge_id(src, label, dst, encoder).alias("id"),
        F.lit(True).alias(IS_EDGE),
        encoder(src).alias(SOURCE),
        encoder(dst).alias(SINK),
    )


def build_keyed_edge_documents(
    graph: PropertyGraph, partition_key: str, encoder: Encoder = percent_encode
) -> DataFrame:
    """Build edge documents with the source's partition key, storing the destination's in ``_sinkPartition``.

    An edge appears once per pair of vertex rows that match its endpoints.
    """
    edges = graph.triplets(
        {partition_key: partition_key}, {partition_key: SINK_PARTITION}
    )
    return build_edge_documents(edges, graph.label_column, encoder)


def build_plain_documents(graph: PropertyGraph) -> DataFrame:
    """Union the raw vertex rows with the edge documents, filling missing columns with nulls."""
    require_distinct(
        [*graph.vertices.columns, IS_EDGE, SOURCE, SINK], "vertex documents"
    )
    vertices = graph.vertices.withColumn("id", F.col("id").cast("string"))
    return union_all([vertices, build_edge_documents(graph.edges, graph.label_column)])


def build_keyed_documents(
    graph: PropertyGraph, partition_key: str, vertex_label_column: str = "entity"
) -> DataFrame:
    """Build vertex documents with encoded ids and union them with the keyed edge documents that reference them."""
    vertices = build_vertex_documents(
        graph.vertices, vertex_label_column, partition_key, properties="keep"
    )
    return union_all([vertices, build_keyed_edge_documents(graph, partition_key)])


def build_unique_keyed_documents(graph: PropertyGraph, partition_key: str) -> DataFrame:
    """Like :func:`build_keyed_documents`, but drop null ids and deduplicate by (partition key, id).

    Vertices take precedence over edges, then the greatest document is kept. ``candidates`` counts the documents per
    key. Vertex rows are pre-aggregated per id before the joins, so duplicate ids don't fan out their edges.

    The same joins detect dangling edges. Each distinct one is returned as an extra, non-document row with the edge's
    columns in ``dangling`` (null for all other rows) and its occurrence count in ``candidates``.
    """
    candidates, order_by = build_keyed_candidates(graph, partition_key)
    keys = [partition_key, "id", "dangling"]
    return max_row_per_key(
        candidates, keys, order_by, candidates=F.sum("_copies")
    ).drop("_is_vertex", "_copies")


def build_keyed_candidates(
    graph: PropertyGraph, partition_key: str
) -> tuple[DataFrame, list[str]]:
    """Return the candidates for :func:`build_unique_keyed_documents`, with ``_copies`` counts, and the ranking columns."""
    key = column(partition_key)
    graph = dataclasses.replace(
        graph, vertices=graph.vertices.where(F.col("id").isNotNull())
    )
    vertices = build_vertex_documents(
        graph.vertices, "entity", partition_key, properties="keep"
    )
    require_distinct(
        [*graph.edges.columns, partition_key, SINK_PARTITION, "candidates", "dangling"],
        "edge documents",
    )
    sources = graph.vertices.groupBy(F.col("id").alias("src"), key).agg(
        F.count("*").alias("_sources")
    )
    sinks = sources.groupBy(F.col("src").alias("dst")).agg(
        F.max(key).alias(SINK_PARTITION), F.sum("_sources").alias("_sinks")
    )
    edge_struct = F.struct(*map(column, graph.edges.columns))
    has_sink = F.col("_sinks").isNotNull()
    edges = lookup_join(graph.edges, sinks, ["dst"])
    edges = edges.withColumns(
        {
            "dangling": F.when(~has_sink, edge_struct),
            "src": F.when(has_sink, F.col("src")),
        }
    )
    dangling = F.coalesce("dangling", F.when(F.col("_sources").isNull(), edge_struct))
    edges = lookup_join(edges, sources, ["src"]).withColumn("dangling", dangling)
    documents = union_all(
        [
            vertices.withColumn("_is_vertex", F.lit(True)),
            build_edge_documents(edges, graph.label_column),
        ]
    )
    documents = documents.withColumn(
        "_copies", F.coalesce(F.col("_sources") * F.col("_sinks"), F.lit(1))
    )
    property_columns = [
        name for name in vertices.columns if name not in ("id", "label", partition_key)
    ]
    return documents.drop("_sources", "_sinks"), [
        "_is_vertex",
        *property_columns,
        "label",
        SOURCE,
        SINK,
        SINK_PARTITION,
    ]


def compact_endpoints(candidates: DataFrame) -> DataFrame:
    """Replace edge endpoints with their lengths. This is lossless, as they are the prefix and suffix of the edge id.

    For edges with the same id and label, the lengths sort in the same order as the endpoints.
    """
    return candidates.withColumns(
        {endpoint: F.length(endpoint) for endpoint in (SOURCE, SINK)}
    ).drop(IS_EDGE)


def deduplicate_candidates(
    candidates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    group_fn: Callable[[DataFrame], GroupedData],
) -> DataFrame:
    """Keep the greatest row per key from :func:`compact_endpoints` output, restore its endpoints and sum ``_copies``.

    ``group_fn`` groups rows by the keys. Hot keys are pre-aggregated, so it never receives a heavily skewed key.
    """
    sort_columns = [
        *order_by,
        *(
            name
            for name in candidates.columns
            if name not in (*keys, *order_by, "_copies")
        ),
    ]

    def keep_max(groups: GroupedData) -> DataFrame:
        agg_df = groups.agg(
            F.max(F.struct(*map(column, sort_columns))).alias("_greatest"),
            F.sum("_copies").alias("_copies"),
        )
        return agg_df.select(*map(column, keys), "_greatest.*", "_copies")

    deduped = keep_max(
        group_fn(
            preaggregate_hot_keys(
                candidates, keys, lambda df: keep_max(df.groupBy(*map(column, keys)))
            )
        )
    )
    is_edge = F.col("_is_vertex").isNull()
    edge_fields = {
        IS_EDGE: F.lit(True),
        SOURCE: F.left("id", SOURCE),
        SINK: F.right("id", SINK),
    }
    return deduped.withColumns(
        {name: F.when(is_edge, value) for name, value in edge_fields.items()}
    ).drop("_is_vertex")


def as_json(names: Sequence[str]) -> Column:
    """Serialize the named columns as a JSON object, omitting null fields."""
    return F.to_json(F.struct(*map(column, names)), {"ignoreNullFields": "true"})
