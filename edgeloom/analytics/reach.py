"""Estimate neighbourhood sizes with HyperLogLog sketches (Boldi, Rosa and Vigna, 2011)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.iteration import (
    VertexIndex,
    MessageRouter,
    is_self_message,
    routes,
    with_self_loops,
)
from edgeloom.operators.bitsets import BitSet
from edgeloom.operators.graph import PropertyGraph, symmetrize_edges
from edgeloom.scratch import Scratch, materialize


class _HubNeighbourhood(NamedTuple):
    """The vertices within a given number of hops of the largest hub, and their HyperLogLog sketch."""

    members: BitSet
    sketch: Column


def reach(graph: PropertyGraph, steps: int = 3, register_bits: int = 10) -> DataFrame:
    """Compute ``reach_k``, the number of vertices within k undirected hops of each vertex, including itself.

    ``reach_1`` is exact. The others have a standard error of ``1.04 / sqrt(2 ** register_bits)``. Each edge carries
    at most one fixed-size sketch per step, regardless of neighbourhood size.

    In k steps, a vertex d hops from the largest hub reaches every vertex within k - d hops of that hub. It merges that
    neighbourhood's sketch directly and receives only the sketches that would change it. The resulting registers are
    the same as if every sketch had been sent.
    """
    vertex_index = VertexIndex.of(graph)
    edges = with_self_loops(
        symmetrize_edges(vertex_index.pairs(graph)), vertex_index.vertices
    )
    with routes(edges) as router, Scratch(edges.sparkSession) as scratch:
        neighbourhoods = (
            []
            if router.is_small
            else _crowds(
                router.edges, vertex_index.vertices, steps, register_bits, scratch
            )
        )
        sketches = router.edges.groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("reach_1"),
            F.hll_sketch_agg("dst", register_bits).alias("ball"),
        )
        for step in range(2, steps + 1):
            previous_reach = [
                F.max(F.when(is_self_message(), F.col(f"reach_{k}"))).alias(
                    f"reach_{k}"
                )
                for k in range(1, step)
            ]
            messages = (
                _send_sketch_updates(router, sketches, neighbourhoods[:step])
                if neighbourhoods
                else router.send(sketches)
            )
            sketches = messages.groupBy("id").agg(
                *previous_reach, F.hll_union_agg("ball").alias("ball")
            )
            sketches = (
                _merge_hub_sketch(sketches, neighbourhoods[:step])
                if neighbourhoods
                else sketches
            )
            estimate = F.least(F.hll_sketch_estimate("ball"), F.lit(vertex_index.count))
            sketches = sketches.withColumn(
                f"reach_{step}", F.greatest(estimate, f"reach_{step - 1}")
            )
        return vertex_index.decode(materialize(sketches.drop("ball")), "id")


def _crowds(
    edges: DataFrame,
    vertices: DataFrame,
    count: int,
    register_bits: int,
    scratch: Scratch,
) -> list[_HubNeighbourhood]:
    """Build the largest hub's neighbourhoods of radius 0 to ``count - 1``. Requires symmetric edges with self-loops."""
    reachable = edges.groupBy("src").count().orderBy(F.desc("count"), "src").limit(1)
    neighbourhoods = []
    for _ in range(count):
        members = BitSet.of(reachable, F.col("src"), scratch)
        sketch = F.hll_sketch_agg("id", register_bits)
        # Union the sketch with itself so that it is byte-identical to any later union with the same registers.
        merged = (
            members.select(vertices, F.col("id"))
            .agg(F.hll_union(sketch, sketch))
            .first()[0]
        )
        neighbourhoods.append(_HubNeighbourhood(members, F.lit(merged)))
        reachable = members.select(edges, F.col("dst"))
    return neighbourhoods


def _with_hub_radius(
    df: DataFrame, neighbourhoods: Sequence[_HubNeighbourhood]
) -> DataFrame:
    """Add the ``radius`` of the largest hub neighbourhood each ``id`` covers in ``len(neighbourhoods)`` hops, or 0."""
    df = df.withColumn("radius", F.lit(0))
    for radius in range(1, len(neighbourhoods)):
        df = neighbourhoods[-radius].members.mark(df, F.col("id"), "is_near")
        df = df.withColumn(
            "radius", F.when(F.col("is_near"), radius).otherwise(F.col("radius"))
        )
    return df.drop("is_near")


def _send_sketch_updates(
    router: MessageRouter,
    sketches: DataFrame,
    neighbourhoods: Sequence[_HubNeighbourhood],
) -> DataFrame:
    """Send sketches like :meth:`MessageRouter.send`, skipping those covered by the receiver's hub neighbourhood."""
    sketch = F.col("ball")
    covered_from = F.lit(len(neighbourhoods))
    for radius in reversed(range(1, len(neighbourhoods))):
        hub_sketch = neighbourhoods[radius].sketch
        covered_from = F.when(
            F.hll_union(F.hll_union(hub_sketch, sketch), hub_sketch) == hub_sketch,
            radius,
        ).otherwise(covered_from)
    sketch_update = F.when(F.col("radius") < F.col("covered_from"), sketch)
    # The hub neighbourhood that a vertex covered in the previous step is now covered by all its neighbours.
    senders = _with_hub_radius(
        sketches.withColumn("covered_from", covered_from), neighbourhoods[:-1]
    )
    messages = _with_hub_radius(
        router.send(senders.withColumn("ball", sketch_update).drop("radius")),
        neighbourhoods,
    )
    return messages.withColumn("ball", sketch_update).where(
        is_self_message() | sketch.isNotNull()
    )


def _merge_hub_sketch(
    sketches: DataFrame, neighbourhoods: Sequence[_HubNeighbourhood]
) -> DataFrame:
    """Merge each vertex's sketch (``ball``) with that of the hub neighbourhood it covers.

    A sketch that received no updates is empty and has a different ``lgConfigK``, so the union must allow that.
    """
    merged = F.col("ball")
    for radius in range(1, len(neighbourhoods)):
        hub_union = F.hll_union(
            "ball", neighbourhoods[radius].sketch, allowDifferentLgConfigK=True
        )
        merged = F.when(F.col("radius") == radius, hub_union).otherwise(merged)
    return (
        _with_hub_radius(sketches, neighbourhoods)
        .withColumn("ball", merged)
        .drop("radius")
    )
