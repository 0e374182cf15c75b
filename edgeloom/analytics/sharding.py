"""Partition a graph into balanced shards that co-locate contacts. Edges are treated as undirected."""

from __future__ import annotations

import logging
import math
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.communities import vote
from edgeloom.analytics.iteration import (
    VertexIndex,
    MessageRouter,
    is_self_message,
    repeat,
    routes,
    with_self_loops,
)
from edgeloom.functions.values import stable_random
from edgeloom.operators.graph import PropertyGraph, symmetrize_edges
from edgeloom.operators.keyed import union_all
from edgeloom.operators.ordered import add_window_columns
from edgeloom.scratch import Scratch, materialize

_log = logging.getLogger(__name__)

# Label propagation steps to find fine-grained communities, and additional steps to merge them into coarse ones.
_FINE_STEPS = 2
_COARSE_STEPS = 4
# Refinement has converged once this many passes together raise the fraction of local contacts by less than _MIN_GAIN.
_MAX_STALLED_PASSES = 3
_MIN_GAIN = 0.001
# Per-step cooling factor. The annealing schedule runs from when clusters start to form until nearly all vertices converge.
_COOLING_FACTOR = 1.02
_COOLING_STEPS = 60
_INERTIA = 0.2
_IMBALANCE_PENALTY = 1.5


def assign_shards(
    graph: PropertyGraph, shards: int = 8, slack: float = 0.25, target: float = 0.5
) -> DataFrame:
    """Assign each vertex a ``shard``, and count its ``contacts`` and the ``local_contacts`` in that shard.

    No shard exceeds the average size by more than the fraction ``slack``. Vertices are sorted by community and split
    into equal ranges. If locality (the fraction of contacts that are local) is below ``target``, shards exchange
    vertices until convergence. If it is still too low, the community structure may be too weak for single-vertex moves
    to find, so refinement restarts from an annealed assignment. Returns the best assignment, and logs a warning if it
    misses the target.
    """
    vertex_index = VertexIndex.of(graph)
    edges = with_self_loops(
        symmetrize_edges(vertex_index.pairs(graph)), vertex_index.vertices
    )
    with Scratch(graph.edges.sparkSession) as scratch, routes(edges) as router:
        capacity = math.ceil((1 + slack) * vertex_index.count / shards)
        optimizer = _ShardOptimizer(router, vertex_index, shards, capacity, scratch)
        locality, best = optimizer.refine(optimizer.cut_by_community(), target)
        if locality < target:
            locality, best = max(
                (locality, best),
                optimizer.refine(optimizer.anneal(), target),
                key=lambda result: result[0],
            )
        if locality < target:
            _log.warning(
                "only %.1f%% of the contacts are local, short of the %.1f%% wanted",
                100 * locality,
                100 * target,
            )
        return vertex_index.decode(
            materialize(best.select("id", "shard", "contacts", "local_contacts")), "id"
        )


@dataclass(frozen=True)
class _ShardOptimizer:
    """Builds and refines shard assignments: DataFrames of ``id`` and ``shard`` that respect the shard capacity."""

    network: MessageRouter
    numbering: VertexIndex
    shards: int
    capacity: int
    scratch: Scratch

    def cut_by_community(self) -> DataFrame:
        """Range-partition vertices by community, splitting oversized communities by their fine-grained labels."""
        step = partial(vote, self.network)
        fine_labels = repeat(
            self.numbering.vertices.withColumn("community", F.col("id")),
            step,
            _FINE_STEPS,
        )
        labels = repeat(fine_labels, step, _COARSE_STEPS).join(
            fine_labels.withColumnRenamed("community", "circle"), "id"
        )
        ranked = add_window_columns(
            labels, [], ["community", "circle", "id"], sum_before={"place": F.lit(1)}
        )
        shard = F.floor(F.col("place") * self.shards / max(self.numbering.count, 1))
        return ranked.select("id", shard.cast("int").alias("shard"))

    def anneal(self) -> DataFrame:
        """Assign shards using mean-field annealing (Van den Bout and Miller, 1990).

        Each vertex holds a probability for every shard. As the temperature drops, the probabilities concentrate on the
        shards its contacts favour, with a penalty for overloaded shards. This amplifies weak community structure long
        before any single-vertex move would improve locality.
        """
        prob_cols = [f"p{shard}" for shard in range(self.shards)]
        degree = F.col("degree")
        neighbour_sums = [
            F.sum(F.when(is_self_message(), 0.0).otherwise(F.col(name))).alias(
                f"heard_{name}"
            )
            for name in prob_cols
        ]
        current_probs = [
            F.max(F.when(is_self_message(), F.col(name))).alias(name)
            for name in prob_cols
        ]
        initial_shard = F.pmod(F.xxhash64("id"), self.shards)
        state = self.numbering.vertices.withColumns(
            {
                name: (initial_shard == i).cast("double")
                for i, name in enumerate(prob_cols)
            }
        )
        loads = dict.fromkeys(prob_cols, 1.0)
        for step in range(_COOLING_STEPS):
            inverse_temperature = (
                1.25 * math.sqrt(self.shards) * _COOLING_FACTOR**step / F.sqrt(degree)
            )
            penalties = {
                name: _IMBALANCE_PENALTY * load / sum(loads.values())
                for name, load in loads.items()
            }
            logits = {
                f"pull_{name}": (F.col(f"heard_{name}") - penalties[name] * degree)
                * inverse_temperature
                for name in prob_cols
            }
            updates = self.network.send(state.select("id", *prob_cols)).groupBy("id")
            updates = _softmax(
                updates.agg(
                    F.greatest(F.count("*") - 1, F.lit(1)).alias("degree"),
                    *neighbour_sums,
                    *current_probs,
                ),
                logits,
            )
            smoothed_probs = (
                (_INERTIA * F.col(name) + (1 - _INERTIA) * F.col(f"pull_{name}")).alias(
                    name
                )
                for name in prob_cols
            )
            previous = state
            aggregations = {name: F.sum(degree * F.col(name)) for name in prob_cols}
            state, loads = self.scratch.measure(
                updates.select("id", "degree", *smoothed_probs), **aggregations
            )
            self.scratch.release(previous)
        max_prob = F.greatest(*prob_cols, F.lit(0.0))
        shard = (F.array_position(F.array(*prob_cols), max_prob) - 1).cast("int")
        return self._within_capacity(
            state.select("id", shard.alias("shard"), (1 - max_prob).alias("doubt"))
        )

    def refine(self, assignment: DataFrame, target: float) -> tuple[float, DataFrame]:
        """Exchange vertices until locality meets the target or stalls. Return the best locality and its assignment."""
        history, best = [], None
        for seed in count():
            aggregations = {
                "contacts": F.sum("contacts"),
                "local": F.sum("local_contacts"),
            }
            vertex_stats, totals = self.scratch.measure(
                self._assess(assignment), **aggregations
            )
            locality = (
                totals["local"] / totals["contacts"] if totals["contacts"] else 1.0
            )
            if locality > max(history, default=-1):
                best = vertex_stats
            history.append(locality)
            if (
                locality >= target
                or max(history)
                < max(history[:-_MAX_STALLED_PASSES], default=-1) + _MIN_GAIN
            ):
                break
            assignment = self._exchange(vertex_stats, seed)
        return max(history), best

    def _assess(self, assignment: DataFrame) -> DataFrame:
        """Count each vertex's contacts, and find the other shard that holds most of them (``rival``)."""
        is_current_shard = F.col("is_home")
        contact_count = F.col("there")
        return (
            self.network.send(assignment)
            .groupBy("id", "shard")
            .agg(
                F.bool_or(is_self_message()).alias("is_home"),
                F.count_if(~is_self_message()).alias("there"),
            )
            .groupBy("id")
            .agg(
                F.max(F.when(is_current_shard, F.col("shard"))).alias("shard"),
                F.sum(contact_count).alias("contacts"),
                F.max(F.when(is_current_shard, contact_count)).alias("local_contacts"),
                F.max(
                    F.when(~is_current_shard, F.struct(contact_count, "shard"))
                ).alias("rival"),
            )
        )

    def _exchange(self, vertex_stats: DataFrame, seed: int) -> DataFrame:
        """Move the vertices with the highest gain, using capacity that is free or freed by other moves.

        Only a random half of the vertices are eligible per pass, to avoid contacts swapping shards with each other.
        """
        loss = F.col("local_contacts") - F.col("rival.there")
        is_candidate = (loss <= 0).eqNullSafe(True) & (
            stable_random("id", seed=seed) < 0.5
        )
        proposals = vertex_stats.select(
            "id",
            "shard",
            F.when(is_candidate, F.col("rival.shard")).alias("wanted"),
            loss.alias("loss"),
        )
        quotas = self._quotas(proposals.groupBy("shard", "wanted").count().collect())
        ranked = add_window_columns(
            proposals.dropna(),
            ["shard", "wanted"],
            ["loss", "id"],
            sum_before={"ahead": F.lit(1)},
        )
        within_quota = F.col("ahead") < F.lit(quotas)[F.col("shard")][F.col("wanted")]
        moved = ranked.select(
            "id",
            F.when(within_quota, F.col("wanted"))
            .otherwise(F.col("shard"))
            .alias("shard"),
        )
        return union_all(
            [moved, proposals.where(F.col("wanted").isNull()).select("id", "shard")]
        )

    def _quotas(
        self, proposal_counts: list[tuple[int, int | None, int]]
    ) -> list[list[int]]:
        """Compute move quotas per source and destination shard, scaling down proposals that would exceed capacity."""
        shards = range(self.shards)
        sizes = Counter()
        quotas = [[0] * self.shards for _ in shards]
        for shard, dst_shard, vertex_count in proposal_counts:
            sizes[shard] += vertex_count
            if dst_shard is not None:
                quotas[shard][dst_shard] = vertex_count

        def count_incoming(shard: int) -> int:
            return sum(outgoing[shard] for outgoing in quotas)

        def count_free_slots(shard: int) -> int:
            return self.capacity - sizes[shard] + sum(quotas[shard])

        while (
            overloaded := next(
                (
                    shard
                    for shard in shards
                    if count_incoming(shard) > count_free_slots(shard)
                ),
                None,
            )
        ) is not None:
            free_slots = count_free_slots(overloaded)
            requested = count_incoming(overloaded)
            for outgoing in quotas:
                outgoing[overloaded] = outgoing[overloaded] * free_slots // requested
        return quotas

    def _within_capacity(self, assignment: DataFrame) -> DataFrame:
        """Reassign the least confident vertices (highest ``doubt``) from overloaded shards to those with capacity."""
        sizes = dict(assignment.groupBy("shard").count().collect())
        ranked = add_window_columns(
            assignment, ["shard"], ["doubt", "id"], sum_before={"rank": F.lit(1)}
        )
        within_capacity = F.col("rank") < self.capacity
        overflow = add_window_columns(
            ranked.where(~within_capacity).select("id"),
            [],
            ["id"],
            sum_before={"place": F.lit(1)},
        )
        fallback_shards, free_slots = [], 0
        for shard in sorted(range(self.shards), key=lambda shard: sizes.get(shard, 0)):
            free_slots += max(self.capacity - sizes.get(shard, 0), 0)
            fallback_shards.append(F.when(F.col("place") < free_slots, shard))
        return (
            ranked.where(within_capacity)
            .select("id", "shard")
            .union(overflow.select("id", F.coalesce(*fallback_shards)))
        )


def _softmax(df: DataFrame, logits: dict[str, Column]) -> DataFrame:
    """Add one column per entry in ``logits``, holding its row-wise softmax probability."""
    df = df.withColumns(logits).withColumn("_scale", F.greatest(*logits, F.lit(None)))
    df = df.withColumns({name: F.exp(F.col(name) - F.col("_scale")) for name in logits})
    df = df.withColumn("_scale", sum(map(F.col, logits)))
    return df.withColumns({name: F.col(name) / F.col("_scale") for name in logits})
