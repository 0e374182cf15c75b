"""Standard and personalised PageRank."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from edgeloom.analytics.iteration import CHECKPOINT_INTERVAL, VertexIndex
from edgeloom.analytics.packed import cell, numbers
from edgeloom.operators.graph import PropertyGraph
from edgeloom.scratch import Scratch, materialize
from edgeloom.session import get_shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of entries (edges plus vertices) per block.
BLOCK_ENTRIES = 2_000_000
# Minimum sampled edge count for a source to be a hub. Corresponds to an out-degree of about BLOCK_ENTRIES / 4.
_HUB_SAMPLE_THRESHOLD = 50

_ROUTING_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "peer": pa.int64(),
        "from_hubs": pa.bool_(),
        "role": pa.string(),
    }
    | dict.fromkeys(("slots", "channels", "links"), pa.binary())
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "peer": pa.int64(),
        "from_hubs": pa.bool_(),
        "values": pa.binary(),
        "restart": pa.float64(),
    }
)


def pagerank(
    graph: PropertyGraph,
    iterations: int = 20,
    damping: float = 0.85,
    start: Column | None = None,
) -> DataFrame:
    """Compute each vertex's PageRank ``score`` using a fixed number of power iterations.

    On a restart or at a dangling vertex, the random walk teleports to any vertex. If ``start`` is given, it teleports
    only to vertices with a row matching that predicate.

    The adjacency matrix is multiplied block by block. Edges between two vertex blocks are grouped into channels, one
    per destination, in an order known to both blocks. Each iteration therefore shuffles one value per channel and no
    vertex ids. Scores are checkpointed periodically, as one value per vertex.
    """
    spark = graph.edges.sparkSession
    vertex_index = VertexIndex.of(graph)
    with Scratch(spark, compression="zstd") as scratch:
        start_vertices, start_count = vertex_index.vertices, vertex_index.count
        if start is not None:
            start_ids = graph.vertices.where(start).select("id").distinct()
            start_vertices, start_count = scratch.count(
                vertex_index.encode(start_ids, "id")
            )
        if not start_count:
            return vertex_index.table.select("id", F.lit(0.0).alias("score"))
        edges, edge_count = scratch.count(vertex_index.links(graph))
        block_size = max(
            1,
            min(
                vertex_index.count,
                BLOCK_ENTRIES * vertex_index.count // (edge_count + vertex_index.count),
            ),
        )
        blocks_df = vertex_index.vertices.select(
            F.expr(f"id DIV {block_size}").alias("block")
        ).distinct()
        blocks = [row.block for row in blocks_df.collect()]
        routing_table = scratch.keep(
            _build_routing_table(edges, start_vertices, block_size)
        )
        routing_table = routing_table.repartition(
            min(get_shuffle_partitions(spark), 4 * len(blocks)), "block"
        ).persist()

        def propagate_scores(
            key: tuple, routes: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            return _build_block_messages(
                key[0].as_py(),
                blocks,
                routes,
                _compute_block_scores(routes, incoming, block_size, start_count),
                damping,
            )

        def pack_scores(key: tuple, routes: pa.Table, incoming: pa.Table) -> pa.Table:
            scores = cell(
                _compute_block_scores(routes, incoming, block_size, start_count), "<f8"
            )
            return pa.Table.from_pylist(
                [{"block": key[0].as_py(), "values": scores}], _MESSAGE_SCHEMA
            )

        def emit_vertex_scores(
            key: tuple, routes: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            scores = _compute_block_scores(routes, incoming, block_size, start_count)
            return pa.table(
                {
                    "id": key[0].as_py() * block_size + np.flatnonzero(scores),
                    "score": scores[scores != 0],
                }
            )

        def apply_per_block(
            messages: DataFrame, func: Callable[..., pa.Table]
        ) -> DataFrame:
            cogrouped = routing_table.groupBy("block").cogroup(
                messages.groupBy("block")
            )
            return cogrouped.applyInArrow(func, from_arrow_schema(_MESSAGE_SCHEMA))

        try:
            initial_messages = [{"block": block, "restart": 1.0} for block in blocks]
            state = spark.createDataFrame(
                pa.Table.from_pylist(initial_messages, _MESSAGE_SCHEMA)
            )
            for completed in range(0, iterations, CHECKPOINT_INTERVAL):
                previous = state
                for _ in range(min(CHECKPOINT_INTERVAL, iterations - completed)):
                    state = apply_per_block(state, propagate_scores)
                state = scratch.keep(apply_per_block(state, pack_scores))
                scratch.release(previous)
            cogrouped = routing_table.groupBy("block").cogroup(state.groupBy("block"))
            vertex_scores = materialize(
                cogrouped.applyInArrow(emit_vertex_scores, "id bigint, score double")
            )
        finally:
            routing_table.unpersist()
    return vertex_index.attach(vertex_scores).fillna(0.0, ["score"])


def _build_routing_table(
    edges: DataFrame, start_vertices: DataFrame, block_size: int
) -> DataFrame:
    """Build each block's routes: the ``slots`` where walks start, and those that send to or receive from a ``peer``.

    Hub edges use one channel per source rather than per destination, so they are stored with their destination blocks.
    This avoids skew from placing all of a hub's edges in one block.
    """

    def build_edge_routes(key: tuple, rows: pa.Table) -> pa.Table:
        block, peer, from_hubs = (part.as_py() for part in key)
        src = rows["src"].to_numpy()
        dst = rows["dst"].to_numpy()
        endpoints, channels, counts = np.unique(
            src if from_hubs else dst, return_inverse=True, return_counts=True
        )
        per_channel = {
            "slots": cell(endpoints),
            "links": cell(counts) if from_hubs else None,
        }
        per_edge = {
            "slots": cell(dst if from_hubs else src),
            "channels": cell(channels),
        }
        outbound = {
            "block": block,
            "peer": peer,
            "role": "send",
            **(per_channel if from_hubs else per_edge),
        }
        inbound = {
            "block": peer,
            "peer": block,
            "role": "hear",
            **(per_edge if from_hubs else per_channel),
        }
        return pa.Table.from_pylist(
            [{"from_hubs": from_hubs, **route} for route in (outbound, inbound)],
            _ROUTING_SCHEMA,
        )

    def build_start_route(key: tuple, rows: pa.Table) -> pa.Table:
        route = {
            "block": key[0].as_py(),
            "role": "start",
            "slots": cell(rows["slot"].to_numpy()),
        }
        return pa.Table.from_pylist([route], _ROUTING_SCHEMA)

    sample = edges.sample(min(1.0, 4 * _HUB_SAMPLE_THRESHOLD / BLOCK_ENTRIES), seed=0)
    hubs = sample.groupBy("src").count().where(F.col("count") >= _HUB_SAMPLE_THRESHOLD)
    block_edges = edges.join(F.broadcast(hubs), "src", "left").selectExpr(
        f"src DIV {block_size} AS block",
        f"dst DIV {block_size} AS peer",
        "count IS NOT NULL AS from_hubs",
        *(
            f"int({endpoint} % {block_size}) AS {endpoint}"
            for endpoint in ("src", "dst")
        ),
    )
    start_slots = start_vertices.selectExpr(
        f"id DIV {block_size} AS block", f"id % {block_size} AS slot"
    )
    schema = from_arrow_schema(_ROUTING_SCHEMA)
    edge_routes = block_edges.groupBy("block", "peer", "from_hubs").applyInArrow(
        build_edge_routes, schema
    )
    return edge_routes.union(
        start_slots.groupBy("block").applyInArrow(build_start_route, schema)
    )


def _filter_by_role(routes: pa.Table, role: str) -> list[pa.StructScalar]:
    return [
        route
        for batch in routes.to_batches()
        for route in batch.to_struct_array()
        if route["role"].as_py() == role
    ]


def _compute_block_scores(
    routes: pa.Table, incoming: pa.Table, block_size: int, start_count: int
) -> np.ndarray:
    """Compute a block's scores by summing incoming contributions and each start vertex's share of the restart mass.

    A message without a ``peer`` holds the block's own checkpointed scores.
    """
    scores = np.zeros(block_size)
    messages = incoming.to_pylist()
    values = {
        (message["peer"], message["from_hubs"]): message["values"]
        for message in messages
    }
    if checkpointed := values.get((None, None)):
        return np.frombuffer(checkpointed, "<f8")
    for route in _filter_by_role(routes, "hear"):
        if payload := values.get((route["peer"].as_py(), route["from_hubs"].as_py())):
            payload = np.frombuffer(payload, "<f8")
            channels = route["channels"]
            np.add.at(
                scores,
                numbers(route["slots"]),
                payload[numbers(channels)] if channels.is_valid else payload,
            )
    for route in _filter_by_role(routes, "start"):
        scores[numbers(route["slots"])] += (
            sum(message["restart"] or 0 for message in messages) / start_count
        )
    return scores


def _build_block_messages(
    block: int,
    blocks: Sequence[int],
    routes: pa.Table,
    scores: np.ndarray,
    damping: float,
) -> pa.Table:
    """Build a block's outgoing messages: per-channel contributions, and its ``restart`` mass for every block."""
    outbound_routes = _filter_by_role(routes, "send")
    out_degrees = np.zeros(len(scores))
    for route in outbound_routes:
        np.add.at(
            out_degrees,
            numbers(route["slots"]),
            numbers(route["links"]) if route["links"].is_valid else 1.0,
        )
    contributions = damping * scores / np.maximum(out_degrees, 1)
    restart_mass = (scores * np.where(out_degrees, 1 - damping, 1)).sum()
    messages = [
        {"block": dst_block, "restart": float(restart_mass)} for dst_block in blocks
    ]
    for route in outbound_routes:
        payload = contributions[numbers(route["slots"])]
        channels = route["channels"]
        payload = (
            np.bincount(numbers(channels), payload) if channels.is_valid else payload
        )
        address = {
            "block": route["peer"].as_py(),
            "peer": block,
            "from_hubs": route["from_hubs"].as_py(),
        }
        messages.append({**address, "values": cell(payload, "<f8")})
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)
