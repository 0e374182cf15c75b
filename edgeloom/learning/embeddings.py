"""Vertex embeddings by iterated random projection (Chen, Sultan, Tian, Chen and Skiena, 2019)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.iteration import VertexIndex, routes, with_self_loops
from edgeloom.functions.values import stable_random
from edgeloom.operators.graph import PropertyGraph, symmetrize_edges
from edgeloom.operators.keyed import union_all
from edgeloom.scratch import Scratch, materialize

# Number of dimensions propagated per pass on a large graph. Limits the shuffle files that exist at once.
DIMENSIONS_PER_PASS = 16


def embed(
    graph: PropertyGraph, dimensions: int = 32, iterations: int = 4, seed: int = 0
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each vertex with ``contacts``, so that nearby vertices have similar vectors.

    Starting from random vectors, each iteration sums the vectors of a vertex and its neighbours. This is a power
    iteration towards the graph's leading eigenvectors. Each vector is weighted by the inverse square root of its
    vertex's degree, so hubs do not dominate their neighbours' embeddings.
    """
    vertex_index = VertexIndex.of(graph)
    # One column per dimension keeps the sums in whole-stage codegen and allows partial aggregation before the shuffle.
    dim_columns = [f"x{index}" for index in range(dimensions)]
    edges_df = with_self_loops(
        symmetrize_edges(vertex_index.pairs(graph)), vertex_index.vertices
    )
    with Scratch(edges_df.sparkSession) as scratch, routes(edges_df) as router:
        chunk_size = dimensions if router.is_small else DIMENSIONS_PER_PASS
        column_chunks = [
            dim_columns[start : start + chunk_size]
            for start in range(0, dimensions, chunk_size)
        ]
        degrees_df = router.edges.groupBy(F.col("src").alias("id")).agg(
            (F.count("*") - 1).alias("contacts")
        )
        degrees_df = scratch.keep(degrees_df.where(F.col("contacts") > 0))
        chunk_dfs = [
            degrees_df.withColumns(_init_random_vector("id", columns, seed))
            for columns in column_chunks
        ]
        for iteration in range(iterations):
            weights_df = scratch.keep(_normalization_weights(chunk_dfs, column_chunks))
            for index, (chunk_df, columns) in enumerate(
                zip(chunk_dfs, column_chunks, strict=True)
            ):
                if iteration:
                    messages_df = router.send(chunk_df.join(weights_df, "id"))
                else:
                    # Initial vectors are derived from the vertex index, so generate them at the destination instead of sending them.
                    messages_df = (
                        router.send(weights_df)
                        .hint("rebalance", "id")
                        .withColumns(_init_random_vector("src", columns, seed))
                    )
                sums = (
                    F.expr(f"sum({column} * weight) AS {column}") for column in columns
                )
                chunk_dfs[index] = scratch.keep(
                    messages_df.groupBy("id").agg(
                        (F.count("*") - 1).alias("contacts"), *sums
                    )
                )
                scratch.release(chunk_df)
            scratch.release(weights_df)
        vectors_df = reduce(
            lambda left, right: left.join(right.drop("contacts"), "id"), chunk_dfs
        )
        vectors_df = vectors_df.withColumn("length", F.sqrt(_squares(dim_columns)))
        unit_vector = F.array(
            *(F.expr(f"float({column} / length)") for column in dim_columns)
        )
        embeddings_df = materialize(
            vectors_df.select("id", "contacts", unit_vector.alias("embedding"))
        )
    return vertex_index.decode(embeddings_df, "id")


def _init_random_vector(
    id_column: str, dim_columns: Sequence[str], seed: int
) -> dict[str, Column]:
    return {
        column: stable_random(id_column, F.lit(column), seed=seed) - 0.5
        for column in dim_columns
    }


def _squares(dim_columns: Sequence[str]) -> Column:
    return F.expr(" + ".join(f"{column} * {column}" for column in dim_columns))


def _normalization_weights(
    chunk_dfs: Sequence[DataFrame], column_chunks: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute the ``weight`` that scales each vector to norm ``1 / sqrt(degree)``, given one DataFrame per column chunk."""
    squares_df = union_all(
        df.select("id", "contacts", _squares(columns).alias("squares"))
        for df, columns in zip(chunk_dfs, column_chunks, strict=True)
    )
    return squares_df.groupBy("id").agg(
        (1 / (F.sqrt(F.sum("squares")) * F.sqrt(F.max("contacts")))).alias("weight")
    )
