"""Streaming upserts into a graph collection keyed on ``(name, id)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from edgeloom.concurrency import run_concurrently
from edgeloom.functions.encoding import percent_encode
from edgeloom.operators.changes import (
    CHANGE_ORDER,
    RELATION_KEY,
    initial_change_order,
    has_both_endpoints,
    is_delete,
)
from edgeloom.operators.documents import (
    SINK_PARTITION,
    as_json,
    build_edge_documents,
    build_plain_documents,
)
from edgeloom.operators.graph import ENDPOINT_NAMES, PropertyGraph
from edgeloom.operators.keyed import max_row_per_key, lookup_join, union_all
from edgeloom.operators.stored import KEY
from edgeloom.scratch import Scratch
from edgeloom.sources.delimited import DelimitedFiles
from edgeloom.sources.dialect import DEFAULT_DIALECT, Dialect
from edgeloom.sources.raw_folder import RawFolder, table_name
from edgeloom.sources.tables import TransactionId
from edgeloom.streaming.job import SEED_TRANSACTION, StreamJob
from edgeloom.streaming.upserts import LIVE_COLUMN, UpsertTable

_PERSON_COLUMNS = ("id", "name", "age")


class FilesToGraph(StreamJob):
    """Upserts plain documents from incoming person and relation files, keeping the newest file's last line per key.

    The input stream lists new files under ``raw_path``, from a ``FolderWatcher`` or from storage notifications with
    the same schema. Malformed lines and records missing an id or an endpoint go to ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        raw_path: str,
        dialect: Dialect = DEFAULT_DIALECT,
    ):
        super().__init__(spark, path)
        self._raw_path, self._dialect = raw_path, dialect
        self._origin = ("modified_at", "file_path", "line_no")
        self.collection = UpsertTable(
            self._table("collection", "name"), KEY, self._origin
        )
        self.quarantine = self._table("quarantine")

    def _writers(self, file_events: DataFrame) -> list[DataStreamWriter]:
        return [self._each_batch(file_events, self._apply)]

    def _apply(
        self, file_events: DataFrame, txn: TransactionId, scratch: Scratch
    ) -> None:
        folder = RawFolder(self._raw_path, file_events).of_tables("person", "relation")
        files = DelimitedFiles(folder, self._dialect, scratch)
        records = files.rows(
            [*_PERSON_COLUMNS, *RELATION_KEY], {name: name for name in self._origin}
        )
        # Materialize so values are unquoted once instead of in every filter and output below.
        records = scratch.keep(records)

        is_person = table_name(F.col("file_path")) == "person"
        has_key = F.when(is_person, F.col("id").isNotNull()).otherwise(
            has_both_endpoints()
        )
        graph = PropertyGraph.from_tables(
            records.where(has_key & is_person).select(*_PERSON_COLUMNS, *self._origin),
            records.where(has_key & ~is_person).select(*RELATION_KEY, *self._origin),
        )
        null_key_records = records.where(~has_key).select(
            "file_path",
            F.lit("null_key").alias("reason"),
            as_json([*_PERSON_COLUMNS, *RELATION_KEY]).alias("record"),
        )
        run_concurrently(
            self.spark,
            lambda: self.collection.apply(build_plain_documents(graph), txn),
            lambda: self.quarantine.append(
                union_all([files.bad_lines(), null_key_records]), txn
            ),
        )


class VertexUpsert(StreamJob):
    """Maintains one vertex document per person, seeded from ``persons`` and updated from a person change stream.

    A rename deletes the document under the old name in the same commit. That name is looked up in a copy of the
    documents that is bucketed by id. Changes without an id go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str, persons: DataFrame):
        super().__init__(spark, path)
        self.collection = UpsertTable(
            self._table("collection", "name"), KEY, CHANGE_ORDER
        )
        self.quarantine = UpsertTable(self._table("quarantine"), ["change_id"], [])
        seed_persons = max_row_per_key(
            persons.select(*_PERSON_COLUMNS).where(F.col("id").isNotNull()), ["id"]
        )
        self._by_id = UpsertTable(self._table("by-id", "id"), ["id"], CHANGE_ORDER)
        self._by_id.apply(
            self._documents(
                seed_persons.withColumns(initial_change_order()), F.lit(True)
            ),
            SEED_TRANSACTION,
        )
        self.collection.apply(self._by_id.table.read(), SEED_TRANSACTION)

    def _writers(self, person_changes: DataFrame) -> list[DataStreamWriter]:
        return [self._each_batch(person_changes, self._apply)]

    @staticmethod
    def _documents(persons: DataFrame, is_live: Column) -> DataFrame:
        key = percent_encode(F.col("id")).alias("id")
        return persons.select(
            key,
            *CHANGE_ORDER,
            is_live.alias(LIVE_COLUMN),
            F.lit("person").alias("label"),
            "name",
            "age",
        )

    def _apply(self, changes: DataFrame, txn: TransactionId, scratch: Scratch) -> None:
        incoming = self._documents(changes.where(F.col("id").isNotNull()), ~is_delete())
        stored = self._by_id.table.read_for(incoming.select("id"))
        version = F.struct(*incoming.columns[1:])
        old = F.col("old")
        new = F.col("new")
        updates = (
            union_all(
                [
                    stored.select("id", version.alias("old")),
                    incoming.select("id", version.alias("new")),
                ]
            )
            .groupBy("id")
            .agg(F.max(old).alias("old"), F.max(new).alias("new"))
            .where(old.isNull() | (new > old))
        )
        tombstone = new.withField("name", old["name"]).withField(
            LIVE_COLUMN, F.lit(False)
        )
        is_renamed = old[LIVE_COLUMN] & ~old["name"].eqNullSafe(new["name"])
        upserts = updates.select(
            "id",
            F.inline(
                F.when(is_renamed, F.array(new, tombstone)).otherwise(F.array(new))
            ),
        )
        run_concurrently(
            self.spark,
            lambda: self.collection.apply(upserts, txn),
            lambda: self.quarantine.apply(changes.where(F.col("id").isNull()), txn),
        )
        # Update the id index last so a replay of this batch sees the same old names.
        self._by_id.apply(incoming, txn)


class EdgeUpsert(StreamJob):
    """Upserts keyed edge documents from a relation change stream, looking up both endpoints in ``persons``.

    Changes with a null or unknown endpoint go to ``quarantine``. Person names are stored once, on the first run.
    """

    def __init__(self, spark: SparkSession, path: str, persons: DataFrame):
        super().__init__(spark, path)
        self.collection = UpsertTable(
            self._table("collection", "name"), KEY, CHANGE_ORDER
        )
        self.quarantine = UpsertTable(self._table("quarantine"), ["change_id"], [])
        self._people = self._table("people", "id")
        self._people.append(
            persons.groupBy("id").agg(
                F.struct(F.max("name").alias("name")).alias("person")
            ),
            SEED_TRANSACTION,
        )

    def _writers(self, relation_changes: DataFrame) -> list[DataStreamWriter]:
        return [self._each_batch(relation_changes, self._apply)]

    def _apply(self, changes: DataFrame, txn: TransactionId, scratch: Scratch) -> None:
        persons = self._people.read_for(
            changes.select(F.explode(F.array("fromid", "toid")).alias("id"))
        )
        joined = lookup_join(
            changes, persons.withColumnRenamed("person", "source"), {"fromid": "id"}
        )
        joined = scratch.keep(
            lookup_join(
                joined, persons.withColumnRenamed("person", "sink"), {"toid": "id"}
            )
        )
        is_matched = F.col("source").isNotNull() & F.col("sink").isNotNull()
        edges = joined.where(is_matched).select(
            *RELATION_KEY,
            *CHANGE_ORDER,
            "source.name",
            F.col("sink.name").alias(SINK_PARTITION),
            (~is_delete()).alias(LIVE_COLUMN),
        )
        run_concurrently(
            self.spark,
            lambda: self.collection.apply(
                build_edge_documents(edges.withColumnsRenamed(ENDPOINT_NAMES)), txn
            ),
            lambda: self.quarantine.apply(
                joined.where(~is_matched).select(changes.columns), txn
            ),
        )
