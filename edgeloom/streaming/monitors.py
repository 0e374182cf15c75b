"""Streaming metrics over relation changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from edgeloom.functions.values import floor_time, seconds_between
from edgeloom.operators.changes import (
    CHANGE_ORDER,
    LATE_THRESHOLD_SECONDS,
    initial_change_order,
    is_delete,
)
from edgeloom.operators.keyed import union_all
from edgeloom.scratch import Scratch
from edgeloom.sources.tables import TransactionId
from edgeloom.streaming.job import SEED_TRANSACTION, StreamJob, deduplicate_changes
from edgeloom.streaming.upserts import LIVE_COLUMN, UpsertTable

BATCH_NO_COLUMN = "batch_no"


class RelationActivity(StreamJob):
    """Counts upserts and deletes per UTC hour and relation type, using a windowed streaming aggregation.

    Changes arriving more than ``late_seconds`` after event time are counted separately and written to ``late_path``.
    Lateness uses the row's own timestamps, as an event-time watermark would drop rows depending on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        late_seconds: int = LATE_THRESHOLD_SECONDS,
        horizon: str | None = None,
    ):
        super().__init__(spark, path)
        self._is_late = (
            seconds_between(F.col("changed_at"), F.col("arrived_at")) > late_seconds
        )
        self._horizon = horizon
        self.counts = UpsertTable(
            self._table("counts"), ["window_start", "relationtype"], [BATCH_NO_COLUMN]
        )
        self.late_path = f"{path}/late"

    def _writers(self, relation_changes: DataFrame) -> list[DataStreamWriter]:
        changes = relation_changes.select(
            *CHANGE_ORDER, "arrived_at", "op", "relationtype"
        )
        hourly_counts = (
            deduplicate_changes(changes, self._horizon)
            .groupBy(F.window("changed_at", "1 hour"), "relationtype")
            .agg(
                F.count_if(~self._is_late & ~is_delete()).alias("upserts"),
                F.count_if(~self._is_late & is_delete()).alias("deletes"),
                F.count_if(self._is_late).alias("late_changes"),
            )
        )
        late_writer = deduplicate_changes(
            relation_changes.where(self._is_late), self._horizon
        ).writeStream.format("parquet")
        return [
            self._each_batch(hourly_counts, self._publish, output_mode="update"),
            late_writer.options(
                path=self.late_path, checkpointLocation=f"{self.path}/late-checkpoint"
            ),
        ]

    def _publish(
        self, updates: DataFrame, txn: TransactionId, scratch: Scratch
    ) -> None:
        rows = updates.select(
            F.col("window.start").alias("window_start"),
            "*",
            F.lit(txn.number).alias(BATCH_NO_COLUMN),
        )
        self.counts.apply(rows.drop("window"), txn)


class FollowerCounts(StreamJob):
    """Maintains follower counts per account, seeded from ``relations``, and publishes those affected by each batch.

    Counts are updated incrementally: a batch is compared with the stored state of only its own follow edges, and the
    deltas are applied. A high-degree account's followers are never recounted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        relations: DataFrame,
        label: str = "follows",
    ):
        super().__init__(spark, path)
        self._counted = (F.col("relationtype") == label) & (
            F.col("fromid") != F.col("toid")
        )
        self._follows = UpsertTable(
            self._table("follows", "fromid"), ["fromid", "toid"], CHANGE_ORDER
        )
        self.counts = UpsertTable(
            self._table("counts", "id"), ["id"], [BATCH_NO_COLUMN]
        )

        seed_follows = (
            relations.where(self._counted).select("fromid", "toid").distinct()
        )
        self._follows.apply(
            seed_follows.withColumns(initial_change_order()), SEED_TRANSACTION
        )
        counts = self._follows.table.read().groupBy(F.col("toid").alias("id"))
        counts = counts.agg(
            F.count("*").alias("followers_before"), F.count("*").alias("followers_now")
        )
        self.counts.apply(
            counts.withColumn(BATCH_NO_COLUMN, F.lit(-1)), SEED_TRANSACTION
        )

    def _writers(self, relation_changes: DataFrame) -> list[DataStreamWriter]:
        follows = relation_changes.where(self._counted)
        versions = follows.select(
            "fromid", "toid", *CHANGE_ORDER, (~is_delete()).alias(LIVE_COLUMN)
        )
        return [self._each_batch(versions, self._apply)]

    def _apply(self, changes: DataFrame, txn: TransactionId, scratch: Scratch) -> None:
        edge_key = ["fromid", "toid"]
        version = F.struct(*CHANGE_ORDER, LIVE_COLUMN)
        stored = self._follows.table.read_for(changes.select(edge_key))
        was_live = F.max(F.when(F.col("is_stored"), version))[LIVE_COLUMN].eqNullSafe(
            True
        )
        deltas = (
            union_all([stored.withColumn("is_stored", F.lit(True)), changes])
            .groupBy(edge_key)
            .agg(
                (
                    F.max(version)[LIVE_COLUMN].cast("bigint") - was_live.cast("bigint")
                ).alias("followers_now")
            )
            .select(F.col("toid").alias("id"), "followers_now")
        )
        counts = (
            union_all(
                [
                    self.counts.versions_for(changes.select(F.col("toid").alias("id"))),
                    deltas,
                ]
            )
            .groupBy("id")
            .agg(
                *(
                    F.coalesce(F.sum(name), F.lit(0)).alias(name)
                    for name in ("followers_before", "followers_now")
                )
            )
        )
        # Write counts first: until the follows are written, a replay of this batch computes the same deltas.
        self.counts.apply(counts.withColumn(BATCH_NO_COLUMN, F.lit(txn.number)), txn)
        self._follows.apply(changes, txn)


class WriteBursts(StreamJob):
    """Sessionizes changes per source: consecutive changes less than ``gap_seconds`` apart share a session.

    A late change can extend or merge sessions at any time, so no session is final. Changes are pre-aggregated into
    tumbling windows of ``gap_seconds``, within which they always share a session. This leaves at most one row per
    source and window, regardless of change volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = 300,
        horizon: str | None = None,
    ):
        super().__init__(spark, path)
        self._gap, self._horizon = gap_seconds, horizon
        self.sessions = UpsertTable(
            self._table("sessions", "fromid"), ["fromid", "first_at"], [BATCH_NO_COLUMN]
        )

    def bursts(self, min_changes: int = 10) -> DataFrame:
        """Return the sessions with at least ``min_changes`` changes, including open sessions."""
        return (
            self.sessions.read()
            .where(F.col("changes") >= min_changes)
            .drop(BATCH_NO_COLUMN)
        )

    def _writers(self, relation_changes: DataFrame) -> list[DataStreamWriter]:
        changes = relation_changes.select(
            *CHANGE_ORDER, "arrived_at", "op", "fromid"
        ).dropna(subset=["fromid"])
        return [
            self._each_batch(deduplicate_changes(changes, self._horizon), self._apply)
        ]

    def _apply(self, changes: DataFrame, txn: TransactionId, scratch: Scratch) -> None:
        intervals = changes.groupBy(
            "fromid", floor_time(F.col("changed_at"), self._gap).alias("slot")
        ).agg(
            F.min("changed_at").alias("first_at"),
            F.max("changed_at").alias("last_at"),
            F.count("*").alias("changes"),
            F.count_if(is_delete()).alias("deletes"),
        )
        if self.sessions.table.exists():
            intervals = union_all(
                [
                    intervals,
                    self.sessions.versions_for(changes.select("fromid")).where(
                        LIVE_COLUMN
                    ),
                ]
            )

        source_window = Window.partitionBy("fromid").orderBy("first_at", "slot")
        previous_end = F.max("last_at").over(
            source_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_stored = F.col("slot").isNull()
        merged = (
            intervals.withColumn(
                "after_gap",
                seconds_between(previous_end, F.col("first_at")) >= self._gap,
            )
            .withColumn("session", F.count_if("after_gap").over(source_window))
            .groupBy("fromid", "session")
            .agg(
                F.min("first_at").alias("start"),
                F.max("last_at").alias("last_at"),
                F.sum("changes").alias("changes"),
                F.sum("deletes").alias("deletes"),
                F.collect_list(F.when(is_stored, F.col("first_at"))).alias("absorbed"),
                F.bool_and(is_stored).alias("untouched"),
            )
            .where(~F.col("untouched"))
        )
        upserts = merged.withColumn(
            "first_at", F.explode(F.array_union(F.array("start"), "absorbed"))
        ).select(
            "fromid",
            "first_at",
            "last_at",
            "changes",
            "deletes",
            F.lit(txn.number).alias(BATCH_NO_COLUMN),
            (F.col("first_at") == F.col("start")).alias(LIVE_COLUMN),
        )
        self.sessions.apply(upserts, txn)
