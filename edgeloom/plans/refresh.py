"""Incrementally refresh a collection partitioned by name from the person and relation change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.concurrency import run_concurrently
from edgeloom.functions.encoding import percent_encode
from edgeloom.operators.changes import (
    CHANGE_ORDER,
    RELATION_KEY,
    initial_change_order,
    has_both_endpoints,
    is_delete,
)
from edgeloom.operators.documents import IS_EDGE, edge_id, build_unique_keyed_documents
from edgeloom.operators.graph import PropertyGraph
from edgeloom.operators.keyed import lookup_join, filter_by_keys, union_all
from edgeloom.operators.stored import KEY
from edgeloom.scratch import Scratch
from edgeloom.sources.tables import TransactionId, Table
from edgeloom.streaming.upserts import LIVE_COLUMN, UpsertTable

_RUN_NO_COLUMN = "run_no"
_PERSON_COLUMNS = ("id", "name", "age")


class KeyedCollection:
    """An incrementally maintained collection that matches a full keyed load of the current data after every run.

    The latest change for each person and relation is stored alongside the documents. Each run rebuilds only the
    documents its changes can affect, and appends the diff in a single commit. A failed run therefore leaves the
    collection unchanged and is recovered by the next run. Changes may arrive out of order, and replays are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        def make_table(name: str, partition_key: str | None = None) -> Table:
            return Table(
                spark,
                f"{path}/{name}",
                partition_key=partition_key,
                buckets=buckets,
                snapshots=True,
            )

        self._spark = spark
        self._people = UpsertTable(make_table("people"), ["id"], CHANGE_ORDER)
        self._relations = UpsertTable(
            make_table("relations"), RELATION_KEY, CHANGE_ORDER
        )
        self._documents = UpsertTable(
            make_table("collection", "name"), KEY, [_RUN_NO_COLUMN]
        )
        self.quarantine = UpsertTable(
            make_table("quarantine"), ["change_id", *_PERSON_COLUMNS, *RELATION_KEY], []
        )

    def load(self, persons: DataFrame, relations: DataFrame) -> None:
        """Run the initial load from two curated tables. For duplicate ids, keep the greatest (name, age)."""
        change_metadata = {**initial_change_order(), "op": F.lit("upsert")}
        self.refresh(
            persons.withColumns(change_metadata), relations.withColumns(change_metadata)
        )

    def refresh(self, person_changes: DataFrame, relation_changes: DataFrame) -> None:
        """Apply one batch from each change feed."""
        txn_id = TransactionId(
            _RUN_NO_COLUMN,
            self._documents.table.latest().progress.get(_RUN_NO_COLUMN, -1) + 1,
        )
        version_cols = [
            *CHANGE_ORDER,
            (~is_delete()).alias(LIVE_COLUMN),
            F.lit(txn_id.number).alias(_RUN_NO_COLUMN),
        ]
        people = person_changes.select(*_PERSON_COLUMNS, *version_cols)
        relations = relation_changes.select(*RELATION_KEY, *version_cols)
        has_id = F.col("id").isNotNull()
        document_id = edge_id(F.col("fromid"), F.col("relationtype"), F.col("toid"))
        rejected = union_all(
            [people.where(~has_id), relations.where(~has_both_endpoints())]
        )
        run_concurrently(
            self._spark,
            lambda: self._people.apply(people.where(has_id)),
            lambda: self._relations.apply(
                relations.where(has_both_endpoints()).withColumn(
                    "document_id", document_id
                )
            ),
            lambda: self.quarantine.apply(
                rejected.withColumnRenamed(LIVE_COLUMN, "is_upsert").drop(
                    _RUN_NO_COLUMN
                )
            ),
        )
        with Scratch(self._spark) as scratch:
            # Materialize each stage before starting the next, so only one stage's shuffle files are on disk at a time.
            updates = (
                self._differences(txn_id.number, scratch)
                if txn_id.number
                else self._all_documents(scratch)
            )
            self._documents.apply(
                scratch.keep(updates).withColumn(_RUN_NO_COLUMN, F.lit(txn_id.number)),
                txn_id,
            )

    def read(self) -> DataFrame:
        """Return the current documents."""
        return self._documents.read().drop(_RUN_NO_COLUMN)

    def waiting_relations(self) -> DataFrame:
        """Return relations that reference a missing person. Each becomes an edge as soon as both endpoints exist."""
        return self._graph().dangling_edges()

    def _graph(self) -> PropertyGraph:
        return _build_graph(self._people.read(), self._relations.read())

    def _all_documents(self, scratch: Scratch) -> DataFrame:
        people = self._people.read().select(*_PERSON_COLUMNS)
        relations = self._relations.read().select(*RELATION_KEY)
        materialized = run_concurrently(
            self._spark, lambda: scratch.keep(people), lambda: scratch.keep(relations)
        )
        return _documents(_build_graph(*materialized))

    def _differences(self, run_no: int, scratch: Scratch) -> DataFrame:
        """Compute the document upserts and deletes for this run's changes, including those from failed attempts."""
        in_run = F.col(_RUN_NO_COLUMN) == run_no
        relation_versions = self._relations.table.read()
        changed_ids = scratch.keep(
            self._people.table.read().where(in_run).select("id").distinct()
        )
        affected_relations = [
            lookup_join(relation_versions, changed_ids, {endpoint: "id"}, "semi")
            for endpoint in ("fromid", "toid")
        ]
        affected_relations.append(relation_versions.where(in_run))
        # Document ids can collide across people and relations, so deduplicate all records with an affected id again.
        vertex_doc_id = percent_encode(F.col("id")).alias("document_id")
        affected_ids = union_all(
            [
                changed_ids.select(vertex_doc_id),
                *(df.select("document_id") for df in affected_relations),
            ]
        )
        affected_ids = scratch.keep(affected_ids.distinct())

        relations = scratch.keep(
            self._relations.versions_for(affected_ids)
            .where(LIVE_COLUMN)
            .select(*RELATION_KEY)
        )
        endpoint_ids = relations.select(
            F.explode(F.array("fromid", "toid")).alias("id")
        )
        vertex_ids = filter_by_keys(
            self._people.table.read().select("id", vertex_doc_id), affected_ids
        ).select("id")
        people = scratch.keep(
            self._people.versions_for(endpoint_ids.union(vertex_ids)).where(LIVE_COLUMN)
        )
        # All rebuilt edges are affected, but some vertices are included only as their endpoints.
        rebuilt = scratch.keep(_documents(_build_graph(people, relations)))
        is_vertex = F.col(IS_EDGE).isNull()
        new_docs = rebuilt.where(~is_vertex).unionByName(
            filter_by_keys(rebuilt.where(is_vertex), affected_ids.toDF("id"))
        )
        old_docs = self._documents.versions_for(affected_ids.toDF("id")).where(
            LIVE_COLUMN
        )

        payload = F.struct(*new_docs.drop(*KEY).columns)
        combined = union_all(
            [
                new_docs.select(*KEY, payload.alias("new")),
                old_docs.select(*KEY, payload.alias("old")),
            ]
        )
        compared = combined.groupBy(*KEY).agg(
            F.max("new").alias("new"), F.max("old").alias("old")
        )
        return compared.where("new IS DISTINCT FROM old").select(
            *KEY, "new.*", F.col("new").isNotNull().alias(LIVE_COLUMN)
        )


def _build_graph(people: DataFrame, relations: DataFrame) -> PropertyGraph:
    return PropertyGraph.from_tables(
        people.select(*_PERSON_COLUMNS), relations.select(*RELATION_KEY)
    )


def _documents(graph: PropertyGraph) -> DataFrame:
    return (
        build_unique_keyed_documents(graph, "name")
        .where("dangling IS NULL")
        .drop("candidates", "dangling")
    )
