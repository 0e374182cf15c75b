"""Approximate nearest-neighbour search using stable random projections (Sun, Wang, Qin, Zhang and Lin, 2014).

Vectors are projected onto a few Gaussian directions and indexed in a kd-tree. A query scans candidates by increasing
projected distance and rescores them on the original vectors. The squared projected distance is the true one times
a chi-square variable, so the search can stop early once any nearer point would very likely have been visited.

Similarity is the inner product. Augmenting the vectors with one coordinate gives them all the same norm, which reduces
maximum inner product search to Euclidean nearest-neighbour search (Bachrach et al., 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.values import column
from edgeloom.llm.kdtree import KdTree, leaf_order
from edgeloom.operators.keyed import top_n_per_key

_MIN_QUERIES_PER_BLOCK = 64
_ROWS_PER_BATCH = 512
# Size of the first candidate batch, as a multiple of the number of neighbours requested.
_FIRST_BATCH_FACTOR = 8
# Allows for rounding error in projected distances, so that the search never stops partway through duplicate vectors.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class _SearchConfig:
    neighbours: int
    # Gaussian projection matrix with one row per dimension, plus one for the augmented coordinate.
    projection: np.ndarray
    # Stop when the squared projected distance exceeds this multiple of the k-th best neighbour's squared distance.
    stop_ratio: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    neighbours: int = 20,
    confidence: float = 0.95,
    projections: int = 12,
    shard_rows: int = 32_768,
    block_queries: int = 4_096,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's approximate top ``neighbours`` vectors by inner product, excluding the query's own id.

    Both inputs need an integer id and a vector. The result has ``query_id``, a 1-based ``rank``, the neighbour's id and
    the exact ``score`` in double precision. Each true neighbour is found with probability at least ``confidence``
    on any data; the lower the intrinsic dimensionality, the fewer candidates need rescoring.

    All vectors are indexed, hash-partitioned by id into shards of about ``shard_rows`` so that clusters of similar
    vectors cause no skew. Each task searches one shard for up to about ``block_queries`` queries. Nothing is broadcast.

    Ties go to the smaller id. If there are fewer candidates than requested, all are returned. Rows with a null id are
    ignored, as are vectors that are null, all zero, or contain a null or non-finite component. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector. The result is empty
    if either input is empty.
    """
    if neighbours < 1 or not 0 < confidence < 1:
        raise ValueError("neighbours must be positive, and confidence between 0 and 1")
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    union_df = vectors.withColumn("is_query", F.lit(False)).union(
        queries.withColumn("is_query", F.lit(True))
    )
    is_query = F.col("is_query")
    num_vectors, num_queries, dim = union_df.agg(
        F.count_if(~is_query), F.count_if(is_query), F.max(F.size("vector"))
    ).first()
    num_shards = max(math.ceil(num_vectors / shard_rows), 1)
    cores_per_shard = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / num_shards
    )
    num_blocks = max(
        math.ceil(num_queries / block_queries),
        min(cores_per_shard, num_queries // _MIN_QUERIES_PER_BLOCK),
        1,
    )
    projection = np.random.default_rng(seed).standard_normal(
        ((dim or 0) + 1, projections)
    )
    config = _SearchConfig(
        neighbours, projection, chi_square_quantile(confidence, projections)
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        return _search_cell(config, cell)

    # Cell s * num_blocks + b pairs vector shard s with query block b.
    shard_offset = F.pmod(F.xxhash64("id"), num_shards) * num_blocks
    block = F.pmod(F.xxhash64("id"), num_blocks)
    cells = F.when(
        is_query,
        F.sequence(block, F.lit(num_shards * num_blocks - 1), F.lit(num_blocks)),
    )
    cells = cells.otherwise(F.sequence(shard_offset, shard_offset + num_blocks - 1))
    cells_df = union_df.withColumn(
        "cell", F.explode(cells.cast("array<int>"))
    ).repartitionById(num_shards * num_blocks, "cell")
    candidates_df = cells_df.groupBy("cell").applyInArrow(
        search_cell, "query_id bigint, id bigint, score double"
    )
    top_k_df = top_n_per_key(
        candidates_df, ["query_id"], [F.desc("score"), "id"], neighbours
    )
    return top_k_df.select(
        "query_id",
        F.col("position").alias("rank"),
        F.col("id").alias(id_column),
        "score",
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        # The power series of the regularised incomplete gamma function.
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return vectors_df.where(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _to_matrix(rows: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated ids and a matrix of their zero-padded vectors."""
    ids = rows["id"].to_numpy()
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    vectors = np.zeros((len(ids), dim))
    vectors[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    if len(np.unique(ids)) < len(ids):
        descending_order = np.lexsort(-vectors.T[::-1])
        ids = ids[descending_order]
        vectors = vectors[descending_order]
    ids, first_indices = np.unique(ids, return_index=True)
    return ids, vectors[first_indices]


def _search_cell(config: _SearchConfig, cell: pa.Table) -> pa.Table:
    """Search one shard for the nearest neighbours of one block of queries."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    vectors = cell.filter(pc.invert(cell["is_query"]))
    queries = cell.filter(cell["is_query"])
    if len(vectors) and len(queries):
        dim = len(config.projection) - 1
        shard = _Shard(config, *_to_matrix(vectors, dim))
        for query_id, query in zip(*_to_matrix(queries, dim), strict=True):
            ids, scores = shard.nearest(query_id, query)
            results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        names=["query_id", "id", "score"],
    )


class _Shard:
    """Vectors indexed by a kd-tree over their projections, stored in leaf order for cache locality."""

    def __init__(self, config: _SearchConfig, ids: np.ndarray, vectors: np.ndarray):
        max_abs = np.abs(vectors).max()
        norms = np.linalg.norm(vectors / max_abs, axis=1)
        self._search = config
        self._longest = norms.max() * max_abs
        augmented = np.column_stack(
            [vectors / self._longest, np.sqrt(1 - (norms / norms.max()) ** 2)]
        )
        points = (augmented @ config.projection).astype(np.float32)
        order = leaf_order(points)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._tree = KdTree(points[order])
        self._rounded = augmented[order, :-1].astype(np.float32)
        # Upper bound on the float32 rounding error in the inner product of two vectors with norm at most 1.
        self._rounding = (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)

    def nearest(
        self, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top-k vectors visited before the early stopping condition is met."""
        k = self._search.neighbours
        query_norm = math.hypot(*query)
        unit_query = (query / query_norm).astype(np.float32)
        projected = (unit_query @ self._search.projection[:-1]).astype(np.float32)
        top_rows = np.zeros(0, int)
        scores = np.zeros(0)
        min_score = -math.inf
        max_distance = math.inf
        for rows, distances in self._tree.outwards(projected, _FIRST_BATCH_FACTOR * k):
            rows = self._contenders(
                rows.compress(distances <= max_distance), unit_query, min_score
            )
            rows = rows[self._ids[rows] != query_id]
            # Unlike a matrix product, einsum rounds identical rows identically, so duplicate vectors tie.
            exact_scores = np.einsum("ij,j->i", self._vectors[rows], query)
            top_rows = np.concatenate([top_rows, rows])
            scores = np.concatenate([scores, exact_scores])
            top_indices = np.lexsort((self._ids[top_rows], -scores))[:k]
            top_rows = top_rows[top_indices]
            scores = scores[top_indices]
            if len(top_rows) == k:
                min_score = float(scores[-1] / query_norm / self._longest)
                max_distance = (
                    self._search.stop_ratio * (2 - 2 * min_score) + _TOLERANCE
                )
            if distances.max() > max_distance:
                break
        return self._ids[top_rows], scores

    def _contenders(
        self, rows: np.ndarray, unit_query: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Return the rows whose scaled inner product may reach ``min_score``, using float32 to halve the cost."""
        approx_scores = np.empty(len(rows), np.float32)
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            np.dot(
                self._rounded.take(rows[batch], axis=0),
                unit_query,
                out=approx_scores[batch],
            )
        return rows[approx_scores >= min_score - self._rounding]
