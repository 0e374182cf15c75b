"""Buffering of edges until their source person record arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from edgeloom.concurrency import run_concurrently
from edgeloom.functions.values import seconds_between
from edgeloom.operators.changes import is_delete
from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.scratch import Scratch
from edgeloom.sources.tables import TransactionId
from edgeloom.streaming.job import SEED_TRANSACTION, StreamJob
from edgeloom.streaming.upserts import LIVE_COLUMN, UpsertTable

# Transitions are monotonic: new input can only move an edge to a later status or an earlier release time.
_STATUSES = ("held", "expired", "waited", "ready")
_PROGRESS_COLUMN = "_progress"


class PendingEdgeBuffer(StreamJob):
    """Buffers each new edge whose source isn't in ``persons`` until that person arrives or the edge times out.

    An edge is ``ready`` if the person arrived first, ``waited`` if they arrived within ``timeout_seconds``, and
    ``expired`` otherwise. Only the feeds' arrival timestamps are used. If an earlier arrival of the person is read
    after a status was assigned, the ``released`` and ``expired`` outputs are corrected.

    Pending edges are stored as table rows instead of per-key state, so there is no limit on edges per source.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        persons: DataFrame,
        timeout_seconds: int = 3600,
    ):
        super().__init__(spark, path)
        self._patience = timeout_seconds
        self._known = self._table("known", "id")
        self._known.append(persons.select("id"), SEED_TRANSACTION)
        self._arrivals = UpsertTable(
            self._table("arrivals", "id"), ["id"], ["earliness"]
        )
        self._unready, self.released, self.expired = (
            UpsertTable(
                self._table(*table_args), ["fromid", "change_id"], [_PROGRESS_COLUMN]
            )
            for table_args in (["unready", "fromid"], ["released"], ["expired"])
        )
        # Source ids that have a pending edge, overwritten after each batch.
        self._awaited = self._table("awaited")

    def close(self) -> None:
        """Expire all pending edges. Call once the feeds have ended."""
        pending = self._unready.read().where(F.col("status") == "held")
        self.expired.apply(
            _with_progress(pending.withColumn("status", F.lit("expired")))
        )

    def decisions(self) -> DataFrame:
        """Return the released and expired edges with their ``status`` and ``released_at``."""
        return union_all([self.released.read(), self.expired.read()]).drop(
            _PROGRESS_COLUMN
        )

    def _writers(
        self, relation_changes: DataFrame, person_changes: DataFrame
    ) -> list[DataStreamWriter]:
        edges = relation_changes.where(
            ~is_delete() & F.col("fromid").isNotNull()
        ).select(F.struct("*").alias("edge"))
        persons = person_changes.where(~is_delete() & F.col("id").isNotNull()).select(
            "id", "arrived_at"
        )
        return [self._each_batch(union_all([edges, persons]), self._apply)]

    def _apply(self, batch: DataFrame, txn: TransactionId, scratch: Scratch) -> None:
        persons = (
            batch.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min("arrived_at").alias("known_at"))
        )
        self._arrivals.apply(
            persons.withColumn("earliness", -F.unix_micros("known_at")), txn
        )

        edges = batch.where(F.col("edge").isNotNull()).select("edge.*")
        edges = lookup_join(
            edges, self._known.read_for(_sources(edges)), {"fromid": "id"}, "anti"
        )
        candidate_edges = edges.withColumn("former", F.lit(None).cast("string"))
        if self._unready.table.exists():
            source_ids = self._awaited.read().union(persons.select("id"))
            stored_edges = lookup_join(
                self._unready.versions_for(source_ids).where(LIVE_COLUMN),
                persons,
                {"fromid": "id"},
            )
            stored_edges = stored_edges.where(
                (F.col("status") == "held") | F.col("known_at").isNotNull()
            )
            candidate_edges = candidate_edges.union(
                stored_edges.select(*edges.columns, "status")
            )

        classified = scratch.keep(self._decide(candidate_edges, batch))
        status = F.col("status")

        def upsert_edges(table: UpsertTable, *statuses: str) -> None:
            matches_status = status.isin(*statuses)
            may_have_advanced = F.col("former").isNotNull() & status.isin(
                *_STATUSES[_STATUSES.index(statuses[-1]) :]
            )
            table.apply(
                classified.where(matches_status | may_have_advanced)
                .withColumn(LIVE_COLUMN, matches_status)
                .drop("former"),
                txn,
            )

        run_concurrently(
            self.spark,
            lambda: upsert_edges(self.released, "waited", "ready"),
            lambda: upsert_edges(self.expired, "expired"),
        )
        # Update the buffer state last so a replay of this batch sees the same candidate edges.
        pending_sources = classified.where(status == "held").select("fromid").distinct()
        self._awaited.declare(pending_sources.schema)
        upsert_edges(self._unready, "held", "expired", "waited")
        self._awaited.replace(pending_sources, txn)

    def _decide(self, edges: DataFrame, batch: DataFrame) -> DataFrame:
        arrived_at = F.col("arrived_at")
        known_at = F.col("known_at")
        arrivals = self._arrivals.versions_for(_sources(edges)).select("id", "known_at")
        person_feed_time = batch.agg(F.max("arrived_at")).scalar()
        within_timeout = seconds_between(arrived_at, known_at) <= self._patience
        timed_out = (
            seconds_between(arrived_at, F.coalesce(known_at, person_feed_time))
            > self._patience
        )
        status = (
            F.when(known_at <= arrived_at, "ready")
            .when(within_timeout, "waited")
            .when(timed_out | (F.col("former") == "expired"), "expired")
            .otherwise("held")
        )
        status_columns = {
            "status": status,
            "released_at": F.when(within_timeout, F.greatest(arrived_at, known_at)),
        }
        return _with_progress(
            lookup_join(edges, arrivals, {"fromid": "id"})
            .withColumns(status_columns)
            .drop("known_at")
        )


def _sources(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("fromid").alias("id"))


def _with_progress(edges: DataFrame) -> DataFrame:
    status_rank = F.array_position(F.lit(list(_STATUSES)), F.col("status"))
    negated_release_time = -F.unix_micros("released_at")
    return edges.withColumn(
        _PROGRESS_COLUMN,
        F.struct(status_rank.alias("stage"), negated_release_time.alias("earliness")),
    )
