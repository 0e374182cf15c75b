"""Link 64-bit fingerprints within a Hamming radius using meet-in-the-middle ball hashing.

Two fingerprints within the radius of each other share a *variant* that lies within half the radius of both.
Each fingerprint therefore emits all its variants, and fingerprints that emit the same variant are linked.

At radius 4 a fingerprint has 2,081 variants, too many to shuffle individually. The shuffle is instead keyed on a
variant's low bits, its *bucket*, with one row per fingerprint and bucket that the receiving task expands into
variants. The number of bucket bits grows with the number of fingerprints, and a bucket skewed by near-duplicates
is split on additional bits until it fits in a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.rows import broadcast_if_small
from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.scratch import Scratch
from edgeloom.session import get_shuffle_partitions

BITS = 64
# Target number of variants per bucket. Buckets with more than four times as many are split.
BUCKET_VARIANTS = 1 << 20
_MIN_BUCKET_BITS = 10
_SPLIT_BITS = 10
# At this depth a bucket has at most 16 distinct variants, each shared by at most one Hamming ball of fingerprints.
_MAX_BUCKET_BITS = 60


def spanning_links(
    fingerprints: DataFrame, num_fingerprints: int, radius: int, scratch: Scratch
) -> DataFrame:
    """Return ``src``, ``dst`` edges spanning the connected components at Hamming distance up to ``radius``.

    ``fingerprints`` has ``num_fingerprints`` distinct values in ``fingerprint``. Each bucket emits only a spanning
    forest, so the edge count grows linearly rather than quadratically with the size of a near-duplicate cluster.
    """
    if radius < 0:
        raise ValueError("the radius must not be negative")
    bucketed_df = union_all(
        _assign_buckets(fingerprints, num_fingerprints, _half_radius(radius), scratch)
    )
    masks_by_depth: dict[int, np.ndarray] = {}

    def link_bucket(bucket_rows: pa.Table) -> pa.Table:
        return _link_bucket(radius, masks_by_depth, bucket_rows)

    return (
        bucketed_df.groupBy("bucket")
        .applyInArrow(link_bucket, "src bigint, dst bigint")
        .distinct()
    )


def _half_radius(radius: int) -> int:
    return (radius + 1) // 2


def _hamming_ball_size(num_bits: int, max_flips: int) -> int:
    return sum(math.comb(num_bits, k) for k in range(max_flips + 1))


def _flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip up to ``max_flips`` of the given bits, ordered by popcount."""
    values = [1 << bit for bit in bits]
    return np.array(
        [
            sum(subset)
            for k in range(max_flips + 1)
            for subset in combinations(values, k)
        ],
        np.uint64,
    )


def _bucket(depth: int) -> Column:
    """Build the bucket key: a variant's low ``depth`` bits, with a leading marker bit that encodes the depth."""
    return (
        F.col("fingerprint")
        .bitwiseXOR(F.col("flipped"))
        .bitwiseAND((1 << depth) - 1)
        .bitwiseOR(1 << depth)
    )


def _assign_buckets(
    df: DataFrame, num_fingerprints: int, max_flips: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield DataFrames with one row per ``fingerprint`` and ``bucket`` that contains any of its variants."""
    num_buckets = (
        num_fingerprints * _hamming_ball_size(BITS, max_flips) // BUCKET_VARIANTS
    )
    prev_depth, depth = 0, min(
        max(num_buckets.bit_length(), _MIN_BUCKET_BITS), _MAX_BUCKET_BITS
    )
    pending_df = df.select("fingerprint", F.lit(0).cast("bigint").alias("flipped"))
    while True:
        masks = F.lit(_flip_masks(range(prev_depth, depth), max_flips).astype(np.int64))
        # Repartition before the explode so that the expanded rows are spread across all shuffle partitions.
        pending_df = (
            pending_df.repartition(
                get_shuffle_partitions(pending_df.sparkSession),
                "fingerprint",
                "flipped",
            )
            .select("fingerprint", "flipped", F.explode(masks).alias("mask"))
            .select(
                "fingerprint",
                F.col("flipped").bitwiseOR(F.col("mask")).alias("flipped"),
            )
            .where(F.bit_count("flipped") <= max_flips)
            .withColumn("bucket", _bucket(depth))
        )
        num_variants = F.lit(
            [
                _hamming_ball_size(BITS - depth, max_flips - k)
                for k in range(max_flips + 1)
            ]
        )[F.bit_count("flipped")]
        sizes_df = pending_df.groupBy("bucket").agg(
            F.sum(num_variants).alias("variants")
        )
        skewed_df, num_skewed = scratch.count(
            sizes_df.where(F.col("variants") > 4 * BUCKET_VARIANTS).select("bucket")
        )
        if not num_skewed or depth == _MAX_BUCKET_BITS:
            yield pending_df.drop("flipped")
            return
        skewed_df = broadcast_if_small(skewed_df, num_skewed)
        yield lookup_join(pending_df, skewed_df, ["bucket"], "anti").drop("flipped")
        pending_df = scratch.keep(
            lookup_join(pending_df, skewed_df, ["bucket"], "semi")
        )
        prev_depth, depth = depth, min(depth + _SPLIT_BITS, _MAX_BUCKET_BITS)


def _link_bucket(
    radius: int, masks_by_depth: dict[int, np.ndarray], rows: pa.Table
) -> pa.Table:
    """Expand a bucket's variants and return a spanning forest of the colliding fingerprints within ``radius``."""
    bucket = rows["bucket"][0].as_py()
    max_flips = _half_radius(radius)
    depth = bucket.bit_length() - 1
    if depth not in masks_by_depth:
        masks_by_depth[depth] = _flip_masks(range(depth, BITS), max_flips)
    fingerprints = np.sort(rows["fingerprint"].to_numpy()).view(np.uint64)
    flipped = (fingerprints ^ np.uint64(bucket)) & np.uint64((1 << depth) - 1)
    base_variants = fingerprints ^ flipped
    flip_counts = np.bitwise_count(flipped)
    variants, row_indices = [], []
    for num_flips in range(max_flips + 1):
        indices = np.flatnonzero(flip_counts == num_flips)
        masks = masks_by_depth[depth][
            : _hamming_ball_size(BITS - depth, max_flips - num_flips)
        ]
        variants.append((base_variants[indices, None] ^ masks).ravel())
        row_indices.append(indices.repeat(len(masks)))
    left, right = _colliding_pairs(
        fingerprints, np.concatenate(variants), np.concatenate(row_indices)
    )
    within_radius = np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
    roots = fingerprints[
        _forest_roots(len(fingerprints), left[within_radius], right[within_radius])
    ]
    is_linked = roots != fingerprints
    return pa.table(
        {
            "src": roots[is_linked].view(np.int64),
            "dst": fingerprints[is_linked].view(np.int64),
        }
    )


def _colliding_pairs(
    fingerprints: np.ndarray, variants: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs linking the fingerprints that share a variant to the one nearest that variant.

    At an even radius, all fingerprints sharing a variant match. At an odd radius, two matching fingerprints share a
    variant less than half the radius from one of them, so the fingerprint nearest that variant matches both.
    """
    sorted_variants = np.sort(variants)
    shared = np.unique(sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]])
    if not len(shared):
        return row_indices[:0], row_indices[:0]
    is_shared = shared.take(np.searchsorted(shared, variants), mode="clip") == variants
    variants = variants[is_shared]
    row_indices = row_indices[is_shared]
    order = np.lexsort(
        (np.bitwise_count(variants ^ fingerprints[row_indices]), variants)
    )
    variants = variants[order]
    row_indices = row_indices[order]
    nearest = row_indices[np.searchsorted(variants, variants)]
    return np.divmod(
        np.unique(nearest * len(fingerprints) + row_indices), len(fingerprints)
    )


def _forest_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
