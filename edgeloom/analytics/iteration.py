"""Shared utilities for iterative graph algorithms: vertex id encoding, message routing and iteration loops."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.graph import PropertyGraph, canonicalize_edges
from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.scratch import Scratch
from edgeloom.session import get_shuffle_partitions

_log = logging.getLogger(__name__)

# Maximum number of edges to broadcast instead of partitioning. Each edge is only a few numeric columns wide.
MAX_BROADCAST_EDGES = 200_000
# Number of iterations to run as one Spark job before checkpointing the state.
CHECKPOINT_INTERVAL = 4
# Number of vertex change tables that can accumulate before they are compacted into one.
MAX_CHANGE_TABLES = 24


@dataclass(frozen=True)
class VertexIndex:
    """Materialized, order-preserving mapping from vertex ``id`` to a ``number`` that is much cheaper to shuffle."""

    table: DataFrame
    count: int

    @classmethod
    def of(cls, graph: PropertyGraph) -> VertexIndex:
        numbered = (
            graph.ids()
            .orderBy("id")
            .withColumn("number", F.monotonically_increasing_id())
        )
        return cls(*Scratch(numbered.sparkSession).count(numbered))

    @property
    def vertices(self) -> DataFrame:
        """All encoded vertex ids, in an ``id`` column."""
        return self.table.select(F.col("number").alias("id"))

    def links(self, graph: PropertyGraph) -> DataFrame:
        """Return :meth:`PropertyGraph.links` with encoded ids."""
        return self._between_others(graph).distinct()

    def pairs(self, graph: PropertyGraph) -> DataFrame:
        """Return :meth:`PropertyGraph.pairs` with encoded ids."""
        return canonicalize_edges(self._between_others(graph)).distinct()

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Encode the ids in ``columns`` as numbers, dropping rows that reference an unknown vertex."""
        return self._translate(df, columns, "id", "number", "inner")

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Decode the numbers in ``columns`` back to the original ids."""
        return self._translate(df, columns, "number", "id", "left")

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join all vertex ids to ``results``, keyed by encoded ``id``. Unmatched vertices get nulls."""
        return lookup_join(self.table, results, {"number": "id"}).drop("number")

    def _between_others(self, graph: PropertyGraph) -> DataFrame:
        return self.encode(
            graph.edges.select("src", "dst").where(F.col("src") != F.col("dst")),
            "src",
            "dst",
        )

    def _translate(
        self,
        df: DataFrame,
        columns: tuple[str, ...],
        from_col: str,
        to_col: str,
        how: str,
    ) -> DataFrame:
        mapping = self.table.withColumnRenamed(to_col, "_translated")
        for name in columns:
            joined = lookup_join(df, mapping, {name: from_col}, how)
            df = joined.withColumn(name, F.col("_translated")).drop("_translated")
        return df


@dataclass(frozen=True)
class MessageRouter:
    """Routes messages along a fixed set of edges, so that each iteration shuffles only vertex state.

    Small graphs are broadcast. Large graphs are partitioned and sorted by source. Adaptive query execution can't
    split a skewed join against pre-partitioned data, so the edges of ``hubs`` are salted, and each hub's state is
    replicated to all of its salt values.
    """

    edges: DataFrame
    is_small: bool
    hubs: DataFrame | None = None

    def send(self, state: DataFrame) -> DataFrame:
        """Emit each state row once per outgoing edge of its ``id``. In the result, ``id`` is the receiving vertex."""
        state = state.withColumnRenamed("id", "src")
        if self.is_small:
            messages = F.broadcast(self.edges).join(state, "src")
        elif self.hubs is None:
            messages = self.edges.join(state.hint("merge"), "src")
        else:
            salted = _with_salt(
                state,
                self.hubs,
                lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1)),
            )
            messages = self.edges.join(salted.hint("merge"), ["src", "slice"]).drop(
                "slice"
            )
        return messages.withColumnRenamed("dst", "id")


@contextmanager
def routes(edges: DataFrame) -> Iterator[MessageRouter]:
    """Yield a :class:`MessageRouter` for a ``with`` block. A lost cache is rebuilt from the materialized edges."""
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    with Scratch(edges.sparkSession) as scratch:
        edges, edge_count = scratch.count(edges)
        if edge_count <= MAX_BROADCAST_EDGES:
            yield MessageRouter(edges, is_small=True)
            return
        # A hub has over half an average partition's edges, so there are fewer than 2 * num_partitions to broadcast.
        num_salts = (
            F.ceil(F.count("*") / math.ceil(edge_count / (2 * num_partitions)))
            .cast("int")
            .alias("slices")
        )
        hubs, hub_count = scratch.count(
            edges.groupBy("src").agg(num_salts).where(F.col("slices") > 1)
        )
        keys = ["src", "slice"] if hub_count else ["src"]
        if hub_count:
            edges = _with_salt(
                edges, hubs, lambda num_salts: F.pmod(F.hash("dst"), num_salts)
            )
        partitioned = (
            edges.repartition(num_partitions, *keys)
            .sortWithinPartitions(*keys)
            .persist()
        )
        try:
            yield MessageRouter(
                partitioned, is_small=False, hubs=hubs if hub_count else None
            )
        finally:
            partitioned.unpersist()


def _with_salt(
    df: DataFrame, hubs: DataFrame, salt_fn: Callable[[Column], Column]
) -> DataFrame:
    """Add the salt column ``slice``, computed by ``salt_fn`` from the number of salt values for the row's source."""
    joined = df.join(F.broadcast(hubs), "src", "left")
    return joined.withColumn("slice", salt_fn(F.coalesce("slices", F.lit(1)))).drop(
        "slices"
    )


def with_self_loops(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a self-loop to each vertex so that it receives its own state without a second join."""
    return union_all(
        [edges, vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"))]
    )


def is_self_message() -> Column:
    """Check whether a message from :meth:`MessageRouter.send` was sent along a self-loop."""
    return F.col("src") == F.col("id")


def repeat(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times and return the materialized result."""
    scratch = Scratch(state.sparkSession)
    for completed in range(0, iterations, CHECKPOINT_INTERVAL):
        previous = state
        for _ in range(min(CHECKPOINT_INTERVAL, iterations - completed)):
            state = step(state)
        state = scratch.keep(state)
        scratch.release(previous)
    return state


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until no row is ``active`` and return the materialized result. There is no iteration limit."""
    scratch = Scratch(state.sparkSession)
    while True:
        previous = state
        for _ in range(CHECKPOINT_INTERVAL):
            state = step(state)
        state, metrics = scratch.measure(state, active=F.count_if("active"))
        scratch.release(previous)
        _log.info("%d vertices are still active", metrics["active"])
        if not metrics["active"]:
            return state


def iterate_active_frontier(
    state: DataFrame,
    build_messages: Callable[[DataFrame], DataFrame],
    update: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like :func:`iterate_until_converged`, for algorithms in which most vertices quickly become inactive.

    ``build_messages`` maps the ``active`` rows to one row per receiving ``id``. ``update`` gets the receivers' state
    joined with their messages. Each iteration appends only these rows, as new versions that supersede the old ones.
    Versions are compacted often enough that no iteration reads more than twice the state's row count.
    """
    scratch = Scratch(state.sparkSession)
    columns = state.columns

    def get_latest_state(versions: DataFrame) -> DataFrame:
        row_struct = F.struct(*(name for name in versions.columns if name != "id"))
        return (
            versions.groupBy("id")
            .agg(F.max_by(row_struct, "_version").alias("row"))
            .select("id", "row.*")
        )

    def compact(start: int) -> None:
        old_tables = tables[start:]
        table, row_count = scratch.count(get_latest_state(scratch.combined(old_tables)))
        tables[start:], row_counts[start:] = [table], [row_count]
        for table in old_tables:
            scratch.release(table)

    changed = state
    tables = []
    row_counts = []
    messages = None
    for version in count():
        changed = changed.select(*columns, F.lit(version).alias("_version"))
        changed, metrics = scratch.measure(
            changed, active=F.count_if("active"), size=F.count("*")
        )
        tables.append(changed)
        row_counts.append(metrics["size"])
        scratch.release(messages)
        _log.info("%d rows are still active", metrics["active"])
        if not metrics["active"]:
            break
        # Materialize the messages so that Spark knows their size and broadcasts them when small.
        messages = scratch.keep(build_messages(changed.where("active")))
        if row_counts[-1] == row_counts[0]:
            for table in tables[:-1]:
                scratch.release(table)
            del tables[:-1], row_counts[:-1]
        elif sum(row_counts[1:]) > row_counts[0]:
            compact(0)
        elif len(tables) > MAX_CHANGE_TABLES:
            # Skip the base table, which contains every vertex.
            compact(1)
        changed = update(
            get_latest_state(scratch.combined(tables).join(messages, "id"))
        )
    return get_latest_state(scratch.combined(tables)).select(columns)
