"""Link prediction on the contact graph.

Every unconnected pair two hops apart is a candidate, in both training and scoring. Paths through non-hub vertices are
enumerated explicitly. Neighbours of hubs are grouped by hub set, degree and age. All pairs from two groups that share
only hubs have identical features, so they are counted and scored once per pair of groups.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.analytics.cohesion import compute_degrees
from edgeloom.analytics.degrees import ages
from edgeloom.analytics.iteration import VertexIndex
from edgeloom.analytics.suggestions import HUB_DEGREE
from edgeloom.concurrency import run_concurrently
from edgeloom.functions.values import stable_random
from edgeloom.learning.features import feature_vector, linear_score
from edgeloom.operators.graph import PropertyGraph, symmetrize_edges
from edgeloom.operators.keyed import lookup_join, top_n_per_key, union_all
from edgeloom.operators.pairing import (
    group_identical_sets,
    find_two_hop_paths,
    with_members,
)
from edgeloom.scratch import Scratch, materialize

_PAIR_KEY = ["id", "candidate_id"]
# The model's only inputs for a candidate pair.
_FEATURE_COLUMNS = ["shared_contacts", "degree", "other_degree", "age_gap"]


def predict_contacts(
    graph: PropertyGraph,
    limit: int = 5,
    *,
    hidden_share: float = 0.15,
    seed: int = 0,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Predict up to ``limit`` new contacts per vertex, ranked by ``position``, each with a ``score`` from 0 to 1.

    A logistic regression ranks all non-contacts that share a contact with the vertex. Ties are broken by most shared
    contacts, then lowest id. For training, a ``hidden_share`` fraction of the existing contacts is held out and
    predicted from the rest.

    A vertex with more than ``hub_degree`` contacts is a hub. This affects the execution strategy, never the result.
    """
    spark = graph.edges.sparkSession
    vertex_index = VertexIndex.of(graph)
    pairs, vertex_ages = run_concurrently(
        spark,
        lambda: materialize(vertex_index.pairs(graph)),
        lambda: materialize(vertex_index.encode(ages(graph), "id")),
    )
    is_hidden = stable_random("src", "dst", seed=seed) < hidden_share
    log_odds, candidates = run_concurrently(
        spark,
        lambda: _learn(
            _Candidates.of(pairs, is_hidden, vertex_ages, hub_degree).examples()
        ),
        lambda: _Candidates.of(pairs, F.lit(False), vertex_ages, hub_degree),
    )
    score = 1 / (1 + F.exp(-log_odds))
    scored = candidates.contenders(score, limit).select(
        *_PAIR_KEY, "shared_contacts", score.alias("score")
    )
    top = top_n_per_key(
        scored,
        ["id"],
        [F.desc("score"), F.desc("shared_contacts"), "candidate_id"],
        limit,
    )
    return vertex_index.decode(
        top.select("id", "position", "candidate_id", "score"), *_PAIR_KEY
    )


def flag_connected_pairs(
    candidates: DataFrame, edges: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column for whether ``edges`` connect ``id`` and ``candidate_id`` in either direction."""
    connected = (
        symmetrize_edges(edges.select("src", "dst"))
        .distinct()
        .toDF(*_PAIR_KEY)
        .withColumn(flag_column, F.lit(True))
    )
    return lookup_join(candidates, connected, _PAIR_KEY).fillna(False, [flag_column])


@dataclass(frozen=True)
class _Candidates:
    """All unconnected vertex pairs that share a contact.

    ``listed`` holds the explicit pairs: those linked by a non-hub path, a contact or a held-out contact, with their
    shared hub count in ``overlap``. If there are hubs, ``members`` maps each hub neighbour to its group, ``meetings``
    holds all group pairs that share a hub, and ``overlapping`` materializes the explicit pairs that share one. The
    remaining pairs are never materialized.
    """

    listed: DataFrame
    members: DataFrame | None = None
    meetings: DataFrame | None = None
    overlapping: DataFrame | None = None

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        is_hidden: Column,
        vertex_ages: DataFrame,
        hub_degree: int,
    ) -> _Candidates:
        scratch = Scratch(pairs.sparkSession)
        visible_pairs = pairs.where(~is_hidden)
        contacts = symmetrize_edges(visible_pairs).toDF("id", "member")
        flagged_edges = symmetrize_edges(pairs.withColumn("is_hidden", is_hidden)).toDF(
            *_PAIR_KEY, "is_hidden"
        )
        degree = F.col("degree")
        is_hub = F.col("degree") > hub_degree
        aggregates = {
            "hubs": F.count_if(is_hub),
            "paths": F.sum(F.when(is_hub, degree).otherwise(degree * degree)),
        }
        profiles, metrics = scratch.measure(
            compute_degrees(visible_pairs).join(vertex_ages, "id"), **aggregates
        )
        path_count = metrics["paths"] or 0
        if not metrics["hubs"]:
            explicit_pairs = _build_explicit_pairs(
                lookup_join(contacts, profiles, ["id"]), flagged_edges, None, path_count
            )
            return cls(explicit_pairs.withColumn("overlap", F.lit(0)))

        # Materialize these so that Spark knows their sizes and broadcasts them when they are small.
        hubs = scratch.keep(profiles.where(is_hub).select("id"))
        hub_edges, non_hub_edges = (
            lookup_join(contacts, hubs, {"member": "id"}, how)
            for how in ("semi", "anti")
        )
        hub_neighbours = scratch.keep(
            profiles.join(
                scratch.keep(group_identical_sets(hub_edges).drop("size")), "id"
            )
        )
        class_hubs = lookup_join(
            hub_edges, hub_neighbours.where("id = class_id"), ["id"], "semi"
        ).toDF("class_id", "member")
        shared_hubs = with_members(
            class_hubs,
            class_hubs.toDF("other_class_id", "member"),
            ["member"],
            ["other_class_id"],
        )
        overlaps = scratch.keep(
            shared_hubs.groupBy("class_id", "other_class_id").agg(
                F.count("*").alias("overlap")
            )
        )

        # A pair with no non-hub path is a candidate, and so needs features, only if both vertices are hub neighbours.
        neighbour_edges = lookup_join(
            lookup_join(flagged_edges, hub_neighbours, ["id"], "inner"),
            _with_other_prefix(hub_neighbours),
            {"candidate_id": "other_id"},
            "inner",
        )
        neighbour_edges = scratch.keep(neighbour_edges)
        enriched_edges = lookup_join(
            non_hub_edges, hub_neighbours.select("id", "class_id"), ["id"]
        )
        enriched_edges = lookup_join(enriched_edges, profiles, ["id"])
        class_keys = ["class_id", "other_class_id"]
        explicit_pairs = lookup_join(
            _build_explicit_pairs(
                enriched_edges,
                union_all([flagged_edges, neighbour_edges]),
                hubs,
                path_count,
            ),
            overlaps,
            class_keys,
        )
        overlapping = _build_explicit_pairs(
            lookup_join(non_hub_edges, hub_neighbours, ["id"], "inner"),
            neighbour_edges,
            hubs,
            path_count,
        )
        overlapping = scratch.keep(
            lookup_join(overlapping, overlaps, class_keys, "inner")
        )

        group_keys = ["class_id", "degree", "age"]
        groups = scratch.keep(
            hub_neighbours.groupBy(group_keys).agg(
                F.min("id").alias("group_id"), F.count("*").alias("size")
            )
        )
        members = lookup_join(
            hub_neighbours, groups, group_keys, match_nulls=True
        ).select("id", "group_id")
        group_pairs = with_members(overlaps, groups, ["class_id"], ["group_id"])
        group_pairs = with_members(
            group_pairs,
            _with_other_prefix(groups),
            ["other_class_id"],
            ["other_group_id"],
        )
        group_pairs = _with_age_gap(group_pairs).withColumnRenamed(
            "overlap", "shared_contacts"
        )
        return cls(
            explicit_pairs.fillna(0, ["overlap"]), members, group_pairs, overlapping
        )

    def examples(self) -> DataFrame:
        """Return the ``count`` of candidates per feature combination and ``found`` label (true if held out)."""
        counts = [
            self._listed_strangers().select(
                *_FEATURE_COLUMNS, "found", F.lit(1).alias("count")
            )
        ]
        if self.meetings is not None:
            # Group totals count every pair as a negative, so subtract the explicit pairs to avoid double counting.
            other_count = F.col("other_size") - (
                F.col("group_id") == F.col("other_group_id")
            ).cast("int")
            double_counted = self.overlapping.withColumnRenamed(
                "overlap", "shared_contacts"
            )
            for df, count in (
                (self.meetings, F.col("size") * other_count),
                (double_counted, F.lit(-1)),
            ):
                counts.append(
                    df.select(
                        *_FEATURE_COLUMNS,
                        F.lit(False).alias("found"),
                        count.alias("count"),
                    )
                )
        return (
            union_all(counts)
            .groupBy(*_FEATURE_COLUMNS, "found")
            .agg(F.sum("count").alias("count"))
            .where("count > 0")
        )

    def contenders(self, score: Column, limit: int) -> DataFrame:
        """Return candidates and their features, including each vertex's top ``limit`` by a feature-based ``score``."""
        explicit_candidates = self._listed_strangers().select(
            *_PAIR_KEY, *_FEATURE_COLUMNS
        )
        if self.meetings is None:
            return explicit_candidates
        # Over-fetch to allow for the vertex itself and its explicit pairs, to which the group score doesn't apply.
        excluded_pairs = self.overlapping.select(_PAIR_KEY)
        vertex_limits = lookup_join(
            self.members, excluded_pairs.groupBy("id").count(), ["id"]
        ).fillna(0, ["count"])
        vertex_limits = materialize(
            vertex_limits.select(
                "id", "group_id", (F.col("count") + 1 + limit).alias("wanted")
            )
        )

        group_pairs = lookup_join(
            self.meetings,
            vertex_limits.groupBy("group_id").agg(F.max("wanted").alias("wanted")),
            ["group_id"],
        )
        group_pairs = group_pairs.withColumn(
            "rank",
            F.struct(
                (-score).alias("score"), (-F.col("shared_contacts")).alias("shared")
            ),
        )
        running_window = Window.partitionBy("group_id").orderBy("rank")
        ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
        preceding_count = F.sum("other_size").over(running_window) - F.sum(
            "other_size"
        ).over(ties_window)
        top_group_pairs = group_pairs.withColumn(
            "room", F.col("wanted") - preceding_count
        ).where("room > 0")

        other_members = self.members.toDF("candidate_id", "other_group_id")
        group_candidates = with_members(
            top_group_pairs,
            other_members,
            ["other_group_id"],
            ["candidate_id"],
            first=F.col("room"),
        )
        group_candidates = group_candidates.select(
            "group_id", "rank", "candidate_id", *_FEATURE_COLUMNS
        )
        vertex_candidates = with_members(
            vertex_limits,
            group_candidates,
            ["group_id"],
            ["rank", "candidate_id"],
            first=F.col("wanted"),
        )
        hub_only_candidates = lookup_join(
            vertex_candidates.where("id <> candidate_id"),
            excluded_pairs,
            _PAIR_KEY,
            "anti",
        )
        return explicit_candidates.unionByName(
            hub_only_candidates.select(*_PAIR_KEY, *_FEATURE_COLUMNS)
        )

    def _listed_strangers(self) -> DataFrame:
        pairs = self.listed.withColumn(
            "shared_contacts", F.col("paths") + F.col("overlap")
        )
        return pairs.where(~F.col("is_contact") & (F.col("shared_contacts") > 0))


def _build_explicit_pairs(
    non_hub_edges: DataFrame,
    flagged_edges: DataFrame,
    hubs: DataFrame | None,
    path_count: int,
) -> DataFrame:
    """Return the pairs linked by non-hub ``paths``, a visible contact (``is_contact``) or a held-out one (``found``).

    The paths carry both endpoints' profiles, which avoids joining them to the pairs afterwards.
    """
    paths = find_two_hop_paths(non_hub_edges, flagged_edges, hubs, path_count)
    keys = [*_PAIR_KEY, "slice"]
    flags = (
        F.max("is_hidden").eqNullSafe(name == "found").alias(name)
        for name in ("is_contact", "found")
    )
    features = (
        F.max(name).alias(name)
        for name in paths.drop(*keys, "path", "is_hidden").columns
    )
    return _with_age_gap(
        paths.groupBy(keys)
        .agg(F.count("path").alias("paths"), *flags, *features)
        .drop("slice")
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _with_age_gap(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("age_gap", F.abs(F.col("age") - F.col("other_age"))).drop(
        "age", "other_age"
    )


def _learn(examples: DataFrame) -> Column:
    """Fit a logistic regression and return an expression for the log-odds that a candidate is ``found``.

    Falls back to the smoothed positive rate if there is only one class. Features are a few small numbers, so identical
    examples are weighted by ``count`` and the fit runs on a small table. Fewer examples mean stronger regularization.
    """
    label = F.col("found")
    with Scratch(examples.sparkSession) as scratch:
        example_counts, metrics = scratch.measure(
            examples, hits=F.sum(F.when(label, F.col("count"))), total=F.sum("count")
        )
        positives = metrics["hits"] or 0
        total = metrics["total"] or 0
        if positives in (0, total):
            return F.lit(math.log((positives + 1) / (total - positives + 1)))
        training_data = example_counts.withColumns(
            {
                "features": feature_vector(_build_features()),
                "label": label.cast("double"),
            }
        )
        model = LogisticRegression(
            weightCol="count", maxIter=15, regParam=0.001 + 1 / total
        ).fit(training_data)
        return linear_score(model, _build_features())


def _build_features() -> list[Column]:
    shared, degree, other_degree, age_gap = map(
        F.col, ("shared_contacts", "degree", "other_degree", "age_gap")
    )
    return [
        F.log(shared),
        shared / (degree + other_degree - shared),
        F.log(degree),
        F.log(other_degree),
        F.sqrt(age_gap),
        age_gap.isNull(),
    ]
