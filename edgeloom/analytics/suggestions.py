"""Rank second-degree contacts exactly, without enumerating all pairs of a hub's contacts.

Paths through non-hub vertices are enumerated and counted. The number of hubs that two vertices share is their
*overlap*, and vertices with identical hub sets form an equivalence *class*. Each class finds its top non-contacts by
overlap using the cheaper of two exact strategies: looking up each *subset* of its hubs, or *comparing* it with every
class that shares a hub. Many vertices with the same hubs are therefore cheap because they form a single class, and many
distinct small hub sets are cheap because each has few subsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.cohesion import compute_degrees
from edgeloom.analytics.iteration import VertexIndex
from edgeloom.concurrency import run_concurrently
from edgeloom.operators.graph import PropertyGraph, symmetrize_edges
from edgeloom.operators.keyed import lookup_join, top_n_per_key, union_all
from edgeloom.operators.pairing import (
    group_identical_sets,
    find_two_hop_paths,
    with_members,
)
from edgeloom.scratch import Scratch, materialize

HUB_DEGREE = 256
_PAIR_KEY = ["id", "candidate_id"]
_CLASS_PAIR_KEY = ["class_id", "other_class"]


def contact_suggestions(
    graph: PropertyGraph, limit: int = 5, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return each vertex's top non-contacts by ``shared_contacts``, with their rank as ``position``.

    Edges are treated as undirected. A vertex with more than ``hub_degree`` contacts is a hub. This threshold selects
    the execution strategy and never changes the result.
    """
    vertex_index = VertexIndex.of(graph)
    return vertex_index.decode(
        rank_non_contacts(materialize(vertex_index.pairs(graph)), limit, hub_degree),
        *_PAIR_KEY,
    )


def rank_non_contacts(
    pairs: DataFrame, limit: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Compute :func:`contact_suggestions` from materialized, distinct, indexed pairs, breaking ties by lowest id."""
    shared_counts = count_shared_contacts(pairs, limit, hub_degree)
    top_candidates = top_n_per_key(
        shared_counts, ["id"], [F.desc("shared_contacts"), "candidate_id"], limit
    )
    return top_candidates.select("id", "position", "candidate_id", "shared_contacts")


def count_shared_contacts(
    pairs: DataFrame, limit: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Count ``shared_contacts`` between each ``id`` and a superset of its top ``limit`` non-contacts.

    Counts for the top ``limit`` are exact. Other candidates that share only hubs may be missing or undercounted.
    """
    contacts = symmetrize_edges(pairs).toDF("id", "member")
    scratch = Scratch(pairs.sparkSession)
    degree = F.col("degree")
    is_hub = F.col("degree") > hub_degree
    aggregations = {
        "hubs": F.count_if(is_hub),
        "paths": F.sum(F.when(is_hub, degree).otherwise(degree * degree)),
    }
    degrees, totals = scratch.measure(compute_degrees(pairs), **aggregations)
    existing_contacts = contacts.toDF(*_PAIR_KEY).withColumn("is_contact", F.lit(True))
    if not totals["hubs"]:
        paths = find_two_hop_paths(
            contacts, existing_contacts, None, totals["paths"] or 0
        )
        return _aggregate_candidate_pairs(paths).withColumnRenamed(
            "paths", "shared_contacts"
        )

    # Materialize the hubs so that Spark knows the table's size and broadcasts it when it is small.
    hubs = scratch.keep(degrees.where(is_hub).select(F.col("id").alias("member")))
    # Over-fetch candidates, since the vertex itself and its existing contacts are filtered out later.
    candidate_limits = degrees.select(
        "id", (F.col("degree") + 1 + limit).alias("wanted")
    )
    vertex_classes, class_hubs = _build_hub_classes(
        lookup_join(contacts, hubs, ["member"], "semi"), candidate_limits, scratch
    )
    overlaps, subset_candidates = run_concurrently(
        pairs.sparkSession,
        lambda: scratch.keep(_compute_class_overlaps(class_hubs)),
        lambda: _candidates_by_subset(vertex_classes),
    )
    non_hub_contacts = lookup_join(
        lookup_join(contacts, hubs, ["member"], "anti"),
        vertex_classes.drop("wanted"),
        ["id"],
    )
    extra_pairs = union_all(
        [
            existing_contacts,
            subset_candidates,
            _candidates_by_comparison(vertex_classes, overlaps),
        ]
    )
    is_compared = F.col("hubs").isNull() | F.col("other_hubs").isNull()
    candidates = find_two_hop_paths(
        non_hub_contacts, extra_pairs, hubs.toDF("id"), totals["paths"]
    ).select(
        *_PAIR_KEY,
        "slice",
        "path",
        "is_contact",
        F.coalesce(
            "overlap", F.array_size(F.array_intersect("hubs", "other_hubs"))
        ).alias("overlap"),
        F.when(is_compared, F.col("class_id")).alias("class_id"),
        F.col("other_class_id").alias("other_class"),
    )
    pair_counts = lookup_join(
        _aggregate_candidate_pairs(candidates),
        overlaps.withColumnRenamed("overlap", "compared"),
        _CLASS_PAIR_KEY,
    )
    shared_count = F.col("paths") + F.coalesce("compared", "overlap", F.lit(0))
    return pair_counts.select(*_PAIR_KEY, shared_count.alias("shared_contacts"))


def _aggregate_candidate_pairs(df: DataFrame) -> DataFrame:
    """Count the ``paths`` for each pair of non-contacts, and take the maximum of every other column."""
    max_exprs = (
        F.max(name).alias(name)
        for name in df.columns
        if name not in (*_PAIR_KEY, "slice", "path")
    )
    pair_counts = df.groupBy(*_PAIR_KEY, "slice").agg(
        F.count("path").alias("paths"), *max_exprs
    )
    return pair_counts.where(F.col("is_contact").isNull()).drop("is_contact", "slice")


def _build_hub_classes(
    hub_contacts: DataFrame, candidate_limits: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each ``id`` with its ``class_id`` and candidate limit (``wanted``), and each class with its hubs.

    The ``hubs`` array is only populated for classes using the subset strategy, whose hub sets are necessarily small.
    """
    vertex_classes = scratch.keep(
        group_identical_sets(hub_contacts).join(candidate_limits, "id")
    )
    subset_cost = F.pow(2, F.max("size")) * (F.count("*") + F.max("wanted"))
    classes = vertex_classes.groupBy("class_id").agg(subset_cost.alias("subset_cost"))
    class_hubs = lookup_join(
        hub_contacts.toDF("class_id", "member"), classes, ["class_id"], "inner"
    )
    comparison_costs = lookup_join(
        class_hubs, class_hubs.groupBy("member").count(), ["member"]
    )
    strategies = comparison_costs.groupBy("class_id").agg(
        (F.sum("count") <= F.max("subset_cost")).alias("is_compared")
    )
    class_hubs = scratch.keep(
        lookup_join(class_hubs.drop("subset_cost"), strategies, ["class_id"])
    )
    hub_arrays = (
        class_hubs.where(~F.col("is_compared"))
        .groupBy("class_id")
        .agg(F.sort_array(F.collect_list("member")))
    )
    return (
        scratch.keep(
            lookup_join(
                vertex_classes.drop("size"),
                hub_arrays.toDF("class_id", "hubs"),
                ["class_id"],
            )
        ),
        class_hubs,
    )


def _compute_class_overlaps(class_hubs: DataFrame) -> DataFrame:
    """Compute the ``overlap`` of class pairs that share a hub, in both directions.

    Only includes pairs in which at least one class uses the comparison strategy.
    """
    compared = class_hubs.where("is_compared").select(
        "member", F.col("class_id").alias("other_class")
    )
    pair_counts = (
        with_members(class_hubs, compared, ["member"], ["other_class"])
        .groupBy(*_CLASS_PAIR_KEY, "is_compared")
        .count()
    )
    forward = F.struct(*_CLASS_PAIR_KEY)
    reverse = F.struct(
        F.col("other_class").alias("class_id"), F.col("class_id").alias("other_class")
    )
    directions = F.when(F.col("is_compared"), F.array(forward)).otherwise(
        F.array(forward, reverse)
    )
    return pair_counts.select(
        F.inline(directions), F.col("count").cast("int").alias("overlap")
    )


def _candidates_by_subset(vertex_classes: DataFrame) -> DataFrame:
    """Generate candidates by joining on hub subsets. Ties go to the lowest ids, so only those are kept per subset."""
    subset_vertices = vertex_classes.where(F.col("hubs").isNotNull())

    def explode_subsets(df: DataFrame) -> DataFrame:
        masks = F.explode(
            F.sequence(F.lit(1), F.pow(2, F.size("hubs")).cast("bigint") - 1)
        )
        subset = F.filter("hubs", lambda _, index: F.getbit("mask", index) == 1)
        return (
            df.withColumn("mask", masks)
            .withColumn("subset", subset)
            .drop("mask", "hubs")
        )

    class_subsets = explode_subsets(
        subset_vertices.groupBy("class_id", "hubs").agg(F.max("wanted").alias("wanted"))
    )
    members = explode_subsets(
        subset_vertices.select(F.col("id").alias("candidate_id"), "hubs")
    )
    candidates = with_members(
        class_subsets, members, ["subset"], ["candidate_id"], first=F.col("wanted")
    )
    overlap = F.max(F.size("subset")).alias("overlap")
    return _select_top_candidates(
        subset_vertices, candidates.groupBy("class_id", "candidate_id").agg(overlap)
    )


def _candidates_by_comparison(
    vertex_classes: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Generate candidates from the lowest ids of each overlapping class."""
    class_pairs = lookup_join(
        overlaps,
        vertex_classes.groupBy("class_id").agg(F.max("wanted").alias("wanted")),
        ["class_id"],
    )
    members = vertex_classes.select(
        F.col("class_id").alias("other_class"), F.col("id").alias("candidate_id")
    )
    return _select_top_candidates(
        vertex_classes,
        with_members(
            class_pairs,
            members,
            ["other_class"],
            ["candidate_id"],
            first=F.col("wanted"),
        ),
    )


def _select_top_candidates(
    vertex_classes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """For each vertex, select the top ``wanted`` candidates of its class by descending ``overlap``."""
    ranked = candidates.select(
        "class_id", "candidate_id", (-F.col("overlap")).alias("rank")
    )
    candidate_limits = vertex_classes.select("id", "class_id", "wanted")
    top_candidates = with_members(
        candidate_limits,
        ranked,
        ["class_id"],
        ["rank", "candidate_id"],
        first=F.col("wanted"),
    )
    return top_candidates.select(*_PAIR_KEY, (-F.col("rank")).alias("overlap"))
