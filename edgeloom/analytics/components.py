"""Weakly and strongly connected components."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.iteration import (
    VertexIndex,
    is_self_message,
    routes,
    iterate_until_converged,
    with_self_loops,
)
from edgeloom.operators.graph import (
    PropertyGraph,
    symmetrize_edges,
    reverse_edges,
    canonicalize_edges,
)
from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.scratch import Scratch, materialize


def connected_components(graph: PropertyGraph) -> DataFrame:
    """Return each vertex's ``component`` (its smallest member id) and ``component_size``, ignoring edge direction."""
    vertex_index = VertexIndex.of(graph)
    return _label_components(vertex_index, component_roots(vertex_index.pairs(graph)))


def strongly_connected_components(graph: PropertyGraph) -> DataFrame:
    """Like :func:`connected_components`, but group vertices that are mutually reachable along directed edges.

    Reciprocal edges are contracted first, which resolves most of a social graph in a few iterations.
    """
    vertex_index = VertexIndex.of(graph)
    with Scratch(graph.edges.sparkSession) as scratch:
        edges = scratch.keep(vertex_index.links(graph))
        mutual = (
            canonicalize_edges(edges)
            .groupBy("src", "dst")
            .count()
            .where(F.col("count") == 2)
        )
        mutual_roots = component_roots(mutual.drop("count"))
        cycle_roots = _find_cycles(_contract_edges(edges, mutual_roots).distinct())
    return _label_components(
        vertex_index, _compose_root_mappings(mutual_roots, cycle_roots)
    )


def component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``id`` in distinct encoded pairs to a ``root``, an arbitrary representative of its component.

    Each vertex is mapped to the highest-ranked vertex within two hops, and its edges are remapped. With new random
    ranks, each iteration shrinks the graph by a constant factor regardless of diameter, and a hub's neighbourhood is
    contracted in one step (local contraction; Łącki, Mirrokni and Włodarczyk, 2018).
    """
    with Scratch(pairs.sparkSession) as scratch:
        mappings = []
        for seed in count():
            pairs, remaining = scratch.count(pairs)
            if not remaining:
                break
            edges = symmetrize_edges(pairs)
            best_neighbour = F.max_by("dst", _random_rank("dst", seed))
            best = F.when(
                F.max(_random_rank("dst", seed)) > _random_rank("src", seed),
                best_neighbour,
            ).otherwise(F.col("src"))
            candidates = lookup_join(
                edges, edges.groupBy("src").agg(best.alias("root")), {"dst": "src"}
            )
            mapping = candidates.groupBy(F.col("src").alias("id")).agg(
                F.max_by("root", _random_rank("root", seed)).alias("root")
            )
            mappings.append(scratch.keep(mapping))
            pairs = canonicalize_edges(_contract_edges(pairs, mappings[-1])).distinct()
        roots = mappings.pop() if mappings else pairs.toDF("id", "root")
        for earlier_mapping in reversed(mappings):
            roots = _replace_with_roots(earlier_mapping, "root", roots)
        return materialize(roots)


def _random_rank(vertex_col: str, seed: int) -> Column:
    """Return a pseudorandom vertex rank. The hash is one-to-one on 64-bit integers, so there are no ties."""
    return F.xxhash64(F.lit(seed), vertex_col)


def _find_cycles(edges: DataFrame) -> DataFrame:
    """Map each ``id`` on a cycle to the ``root`` of its strongly connected component.

    Each vertex gets the maximum rank upstream and downstream of it. If the two are equal, it is in the same component
    as the vertex with that rank. Otherwise its component contains only vertices with the same pair of ranks, so all
    other edges can be pruned before the next iteration.
    """
    spark = edges.sparkSession
    mappings = [spark.range(0).select("id", F.col("id").alias("root"))]
    is_resolved = F.col("upstream") == F.col("downstream")
    with Scratch(spark) as scratch:
        for seed in count():
            edges, remaining = scratch.count(edges)
            if not remaining:
                break
            ranked = _propagate_ranks(edges, seed)
            resolved = ranked.where(is_resolved)
            roots = resolved.groupBy("upstream").agg(F.min("id").alias("root"))
            mappings.append(
                lookup_join(resolved, roots, ["upstream"]).select("id", "root")
            )
            unresolved = ranked.where(~is_resolved).select(
                "id", F.struct("upstream", "downstream").alias("ranks")
            )
            for endpoint in ("src", "dst"):
                edges = lookup_join(
                    edges,
                    unresolved.withColumnRenamed("ranks", f"{endpoint}_ranks"),
                    {endpoint: "id"},
                    "inner",
                )
            edges = edges.where(F.col("src_ranks") == F.col("dst_ranks")).select(
                "src", "dst"
            )
    return union_all(mappings)


def _propagate_ranks(edges: DataFrame, seed: int) -> DataFrame:
    """Return each vertex's maximum ``upstream`` and ``downstream`` rank, iteratively pruning sources and sinks."""
    vertices = edges.select(F.col("src").alias("id")).intersect(edges.select("dst"))
    bidirectional = union_all(
        [
            edges.withColumn("along", F.lit(True)),
            reverse_edges(edges).withColumn("along", F.lit(False)),
        ]
    )
    is_forward = F.col("along")
    upstream = F.max(F.when(is_self_message() | is_forward, F.col("upstream")))
    downstream = F.max(F.when(is_self_message() | ~is_forward, F.col("downstream")))
    prev_upstream, prev_downstream = (
        F.max(F.when(is_self_message(), F.col(name)))
        for name in ("upstream", "downstream")
    )
    has_in_and_out = (F.count_if(is_forward) > 0) & (F.count_if(~is_forward) > 0)
    changed = (
        ~has_in_and_out | (upstream > prev_upstream) | (downstream > prev_downstream)
    )
    aggs = [
        upstream.alias("upstream"),
        downstream.alias("downstream"),
        has_in_and_out.alias("alive"),
        changed.alias("active"),
    ]

    with routes(with_self_loops(bidirectional, vertices)) as router:

        def step(state: DataFrame) -> DataFrame:
            grouped = router.send(state.where("alive")).groupBy("id")
            return (
                grouped.agg(*aggs, F.bool_or(is_self_message()).alias("was_alive"))
                .where("was_alive")
                .drop("was_alive")
            )

        rank = _random_rank("id", seed)
        return iterate_until_converged(
            vertices.withColumns(
                {"upstream": rank, "downstream": rank, "alive": F.lit(True)}
            ),
            step,
        )


def _replace_with_roots(df: DataFrame, vertex_col: str, roots: DataFrame) -> DataFrame:
    """Replace the vertices in ``vertex_col`` with their roots, leaving unmapped vertices unchanged."""
    df = lookup_join(df, roots.withColumnRenamed("root", "_root"), {vertex_col: "id"})
    return df.withColumn(vertex_col, F.coalesce("_root", vertex_col)).drop("_root")


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace both endpoints with their roots and drop self-loops."""
    return _replace_with_roots(
        _replace_with_roots(edges, "src", roots), "dst", roots
    ).where(F.col("src") != F.col("dst"))


def _compose_root_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two root mappings, applying ``first`` and then ``second``."""
    return _replace_with_roots(first, "root", second).union(
        second.join(first, "id", "anti")
    )


def _label_components(vertex_index: VertexIndex, roots: DataFrame) -> DataFrame:
    """Label each component with its smallest id and its size. A vertex without a root is a singleton component."""
    members = _replace_with_roots(vertex_index.table, "number", roots)
    components = members.groupBy("number").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(members, components, ["number"]).drop("number")
