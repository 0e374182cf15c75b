"""Local cohesion metrics: triangle counts and k-core decomposition. Edges are treated as undirected."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.iteration import VertexIndex, routes, iterate_active_frontier
from edgeloom.analytics.packed import cell, numbers
from edgeloom.operators.graph import PropertyGraph, symmetrize_edges
from edgeloom.operators.keyed import lookup_join
from edgeloom.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of vertices packed into each state row during k-core decomposition.
BLOCK_VERTICES = 1024
_BLOCK_ARRAY_COLUMNS = ("slot", "neighbours", "former", "bound")


def compute_degrees(pairs: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``id``, given distinct undirected edges."""
    return (
        pairs.select(F.explode(F.array("src", "dst")).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("degree"))
    )


def with_degrees(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add ``src_degree`` and ``dst_degree`` from the output of :func:`compute_degrees`."""
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges,
            degrees.withColumnRenamed("degree", f"{endpoint}_degree"),
            {endpoint: "id"},
        )
    return edges


def triangles(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Enumerate each triangle once, as an edge ``(src, dst)`` with an array of third vertices in ``corners``.

    Each edge is oriented towards its higher-degree endpoint. A vertex then has at most ``sqrt(2 * edges)`` outgoing
    edges and a hub almost none, which keeps the intersected adjacency lists short (Schank and Wagner, 2005).
    """
    is_ascending = F.col("src_degree") <= F.col("dst_degree")
    low = F.when(is_ascending, F.col("src")).otherwise(F.col("dst"))
    high = F.when(is_ascending, F.col("dst")).otherwise(F.col("src"))
    adjacency = (
        with_degrees(pairs, degrees)
        .groupBy(low.alias("src"))
        .agg(F.collect_list(high).alias("above"))
    )
    edges = adjacency.withColumn("dst", F.explode_outer("above"))
    joined = lookup_join(
        edges, adjacency.withColumnRenamed("above", "beyond"), {"dst": "src"}, "inner"
    )
    return joined.select(
        "src", "dst", F.array_intersect("above", "beyond").alias("corners")
    )


def triangle_counts(graph: PropertyGraph) -> DataFrame:
    """Return each vertex's ``neighbours`` and ``triangles`` counts and its local ``clustering`` coefficient."""
    vertex_index = VertexIndex.of(graph)
    pairs = materialize(vertex_index.pairs(graph))
    degrees = materialize(compute_degrees(pairs))
    triangle_vertices = triangles(pairs, degrees).select(
        F.size("corners").alias("closed"),
        F.posexplode(F.concat(F.array("src", "dst"), "corners")).alias("index", "id"),
    )
    contribution = F.when(F.col("index") < 2, F.col("closed")).otherwise(1)
    counts = triangle_vertices.groupBy("id").agg(F.sum(contribution).alias("triangles"))
    degree = F.col("degree")
    return (
        vertex_index.attach(degrees.join(counts, "id", "left"))
        .fillna(0, ["degree", "triangles"])
        .select(
            "id",
            degree.alias("neighbours"),
            "triangles",
            F.try_divide("triangles", degree * (degree - 1.0) / 2).alias("clustering"),
        )
    )


def core_numbers(graph: PropertyGraph) -> DataFrame:
    """Return each vertex's ``core_number``: the largest k for which it is in a subgraph of minimum degree k.

    Each vertex starts with its degree as an upper ``bound`` and lowers it to the h-index of its neighbours' bounds
    until convergence (Montresor, De Pellegrini and Miorandi, 2013). It keeps a histogram of those bounds in ``tally``,
    so only changes are sent as messages and a hub's state stays small. Each row stores a block of vertices, indexed
    by ``slot``, and each iteration writes only the blocks that received messages.
    """
    vertex_index = VertexIndex.of(graph)
    schema = f"id bigint, {', '.join(f'{name} array<int>' for name in _BLOCK_ARRAY_COLUMNS)}, tally binary, active boolean"

    def pack_blocks(df: DataFrame) -> DataFrame:
        df = df.withColumn("slot", F.col("id") % BLOCK_VERTICES)
        arrays = (
            F.collect_list(F.col(name).cast("int")).alias(name)
            for name in df.drop("id").columns
        )
        return df.groupBy(F.expr(f"id DIV {BLOCK_VERTICES}").alias("id")).agg(*arrays)

    def unpack_blocks(blocks: DataFrame) -> DataFrame:
        df = blocks.select("id", F.inline(F.arrays_zip(*_BLOCK_ARRAY_COLUMNS)))
        return df.withColumn("id", F.col("id") * BLOCK_VERTICES + F.col("slot"))

    with routes(symmetrize_edges(vertex_index.pairs(graph))) as router:

        def build_messages(active: DataFrame) -> DataFrame:
            bound_changes = router.send(
                unpack_blocks(active)
                .where("bound <> former")
                .select("id", "former", "bound")
            )
            messages = pack_blocks(
                bound_changes.groupBy("id", "former", "bound").agg(
                    F.count("*").alias("votes")
                )
            )
            return messages.select(
                "id", F.struct("slot", "former", "bound", "votes").alias("news")
            )

        degrees = router.edges.groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("neighbours")
        )
        initial = pack_blocks(
            degrees.withColumns({"former": F.lit(0), "bound": F.col("neighbours")})
        )
        initial = initial.withColumns(
            {"tally": F.lit(None).cast("binary"), "active": F.lit(True)}
        )
        final = iterate_active_frontier(
            initial,
            build_messages,
            lambda blocks: blocks.mapInArrow(_update_core_bounds, schema),
        )
    cores = unpack_blocks(final).selectExpr(
        "id", "bigint(neighbours) AS neighbours", "bound AS core_number"
    )
    return vertex_index.attach(cores).fillna(0, ["neighbours", "core_number"])


def _update_core_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the messages in each block's ``news`` to its histograms and lower each bound to its h-index.

    ``tally`` concatenates one histogram of neighbour bounds per vertex, with bins from 0 to the vertex's own bound.
    Higher values are counted in the last bin.
    """
    for block in (block for batch in batches for block in batch.to_struct_array()):
        slots, degrees, _, bound = (
            block[name].values.to_numpy() for name in _BLOCK_ARRAY_COLUMNS
        )
        messages = {
            name: values.values.to_numpy() for name, values in block["news"].items()
        }
        positions = np.zeros(slots.max() + 1, int)
        positions[slots] = np.arange(len(slots))
        receiver = positions[messages["slot"]]
        bin_vertex = np.repeat(np.arange(len(slots)), bound + 1)
        last_bin = np.cumsum(bound + 1) - 1
        first_bin = last_bin - bound
        histogram = (
            numbers(block["tally"]).copy()
            if block["tally"].is_valid
            else np.zeros(len(bin_vertex), np.int32)
        )
        for field, deltas in (
            ("former", -messages["votes"]),
            ("bound", messages["votes"]),
        ):
            np.add.at(
                histogram,
                first_bin[receiver] + np.minimum(messages[field], bound[receiver]),
                deltas,
            )
        bin_value = np.arange(len(bin_vertex)) - first_bin[bin_vertex]
        cumulative = histogram.cumsum()
        tail_counts = cumulative[last_bin][bin_vertex] - cumulative + histogram
        new_bound = np.maximum.reduceat(
            np.minimum(bin_value, tail_counts), first_bin
        ).astype(np.int32)
        histogram[first_bin + new_bound] = tail_counts[first_bin + new_bound]
        arrays = zip(
            _BLOCK_ARRAY_COLUMNS, (slots, degrees, bound, new_bound), strict=True
        )
        row = {
            "id": block["id"].as_py(),
            **dict(arrays),
            "tally": cell(histogram[bin_value <= new_bound[bin_vertex]]),
        }
        yield pa.RecordBatch.from_pylist(
            [{**row, "active": bool((new_bound < bound).any())}]
        )
