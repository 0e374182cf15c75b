"""Exact set similarity joins using prefix filtering (Xiao, Wang, Lin and Yu, 2008)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.iteration import VertexIndex
from edgeloom.operators.graph import PropertyGraph, symmetrize_edges
from edgeloom.operators.keyed import lookup_join
from edgeloom.operators.ordered import add_window_columns
from edgeloom.operators.pairing import with_members
from edgeloom.scratch import materialize

# Keeps floating-point error from excluding a pair that is exactly at the threshold.
_TOLERANCE = 1e-9
# Up to this many sets that share a member are paired directly, which is cheaper than blocking.
COMMON_MEMBER = 64


def similar_contacts(
    graph: PropertyGraph, threshold: float = 0.5, min_contacts: int = 3
) -> DataFrame:
    """Return the pairs ``id_a < id_b`` whose contact sets have a Jaccard ``similarity`` of at least ``threshold``."""
    vertex_index = VertexIndex.of(graph)
    contacts = symmetrize_edges(materialize(vertex_index.pairs(graph))).toDF(
        "id", "member"
    )
    pairs = similar_sets(contacts, threshold, min_contacts).withColumnRenamed(
        "shared", "shared_contacts"
    )
    return vertex_index.decode(pairs, "id_a", "id_b")


def similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all ``(id_a, id_b, shared, similarity)`` meeting the threshold, given distinct ``(id, member)`` rows."""
    return verify_pairs(
        candidate_pairs(memberships, threshold, min_size), memberships, threshold
    )


def candidate_pairs(
    memberships: DataFrame,
    threshold: float,
    min_size: int = 1,
    min_shared: int = 1,
    divide: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Generate candidate pairs of a smaller set ``id`` and a larger set ``other``, with the sum of their ``sizes``.

    Each set's members are sorted by ascending frequency. Two sets can only be similar if their prefixes overlap, so a
    frequent member, such as a hub, usually falls outside the prefix and generates no candidates. Sets are never
    collected into arrays.

    Pairs whose first match leaves too few members to reach ``min_shared`` are pruned. Callers with an additional join
    condition can pass a blocking function, ``divide``. It takes the rows of frequent members and returns rows for each
    ``id`` with its ``block`` and the block to probe (``sought``). Both sides of a matching pair must probe each other's
    block. Sets containing only frequent members are then paired only through blocking.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold -= _TOLERANCE
    sizes = (
        memberships.groupBy("id")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= min_size)
    )
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("frequency"))
    ranked = add_window_columns(
        lookup_join(
            lookup_join(memberships, sizes, ["id"], "inner"), frequencies, ["member"]
        ),
        ["id"],
        ["frequency", "member"],
        sum_before={"skipped": F.lit(1)},
    )
    remaining = F.col("size") - F.col("skipped")
    prefixes = ranked.where(
        (remaining >= threshold * F.col("size"))
        & (remaining >= min_shared)
        & (F.col("frequency") > 1)
    )
    prefixes = prefixes.withColumns(
        dict.fromkeys(("block", "sought"), F.lit(0).cast("bigint"))
    )
    if divide is not None:
        is_frequent = F.col("frequency") > COMMON_MEMBER
        prefixes = prefixes.where(~is_frequent).unionByName(
            divide(prefixes.where(is_frequent).drop("block", "sought"))
        )
    set_struct = F.struct("size", "id", remaining.alias("left")).alias("set")
    prefixes = materialize(prefixes.select("member", "block", "sought", set_struct))

    def min_overlap(size: Column, other_size: Column) -> Column:
        return (size + other_size) * threshold / (1 + threshold)

    small, large = F.col("small"), F.col("large")
    smaller = prefixes.withColumnRenamed("set", "small").where(
        small["left"] >= min_overlap(small["size"], small["size"])
    )
    larger = prefixes.select(
        "member", F.col("sought").alias("block"), F.col("set").alias("large")
    )
    return (
        with_members(larger, smaller.drop("sought"), ["member", "block"], ["small"])
        .where(
            (small < large)
            & (
                F.least(small["left"], large["left"])
                >= min_overlap(small["size"], large["size"])
            )
        )
        .select(
            small["id"].alias("id"),
            large["id"].alias("other"),
            (small["size"] + large["size"]).alias("sizes"),
        )
        .distinct()
    )


def verify_pairs(
    candidates: DataFrame, memberships: DataFrame, threshold: float
) -> DataFrame:
    """Return the :func:`candidate_pairs` that meet the threshold. Cost per pair is linear in the smaller set's size."""
    members = memberships.select("id", "member")
    shared_members = lookup_join(
        lookup_join(candidates, members, ["id"], "inner"),
        members,
        {"other": "id", "member": "member"},
        "semi",
    )
    overlaps = shared_members.groupBy("id", "other", "sizes").agg(
        F.count("*").alias("shared")
    )
    return overlaps.select(
        F.least("id", "other").alias("id_a"),
        F.greatest("id", "other").alias("id_b"),
        "shared",
        (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("similarity"),
    ).where(F.col("similarity") >= threshold - _TOLERANCE)
