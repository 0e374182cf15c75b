"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from edgeloom.scratch import Scratch
from edgeloom.sources.tables import TransactionId, Table

SEED_TRANSACTION = TransactionId("seed")

BatchHandler = Callable[[DataFrame, TransactionId, Scratch], None]


class StreamJob(ABC):
    """A job that stores its checkpoints, state and outputs in one directory, and resumes from there on restart.

    Spark replays an unfinished batch with the same rows and batch id, and every table skips batch ids that it has
    already committed. Together these give exactly-once processing, wherever the job was interrupted.

    Keyed state is stored in hash buckets, and each batch scans only the buckets for its keys. The bucket count is
    read from ``spark.edgeloom.buckets`` on the first run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(
        self, *streams: DataFrame, interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Start the queries, triggering a micro-batch every ``interval``."""
        return [
            writer.trigger(processingTime=interval).start()
            for writer in self._writers(*streams)
        ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""
        queries = []
        try:
            queries.extend(
                writer.trigger(availableNow=True).start()
                for writer in self._writers(*streams)
            )
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    @abstractmethod
    def _writers(self, *streams: DataFrame) -> list[DataStreamWriter]:
        """Return the job's stream writers, configured but not started."""

    def _table(self, name: str, partition_key: str | None = None) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{name}",
            partition_key=partition_key,
            snapshots=True,
        )

    def _each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> DataStreamWriter:
        """Build a writer that calls ``handler`` with each batch, its transaction id and a per-batch scratch directory.

        The batch is materialized first. This runs stateful operators once however often the handler reads it, and
        moves the work to the job's own session, where adaptive query execution is enabled and splits skewed joins.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with Scratch(self.spark) as scratch:
                handler(scratch.keep(batch), TransactionId("stream", batch_id), scratch)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return writer.option("checkpointLocation", f"{self.path}/checkpoint")


def deduplicate_changes(changes: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop duplicate deliveries from a change stream.

    By default every ``change_id`` stays in state, which is correct for any read order. If the source is read in
    ``arrived_at`` order to within ``horizon``, such as ``"3 days"``, pass it to bound the state with a watermark.
    """
    if horizon is None:
        return changes.dropDuplicates(["change_id"])
    return changes.withWatermark("arrived_at", horizon).dropDuplicates(
        ["change_id", "arrived_at"]
    )
