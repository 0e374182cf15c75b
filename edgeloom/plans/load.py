"""Load person and relation tables into a graph collection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.concurrency import run_concurrently
from edgeloom.functions.values import column
from edgeloom.operators.columns import SchemaError, conform_columns, require_columns
from edgeloom.operators.documents import (
    deduplicate_candidates,
    build_edge_documents,
    build_keyed_candidates,
    build_plain_documents,
    compact_endpoints,
)
from edgeloom.operators.graph import ENDPOINT_NAMES, PropertyGraph
from edgeloom.operators.keyed import upsert_rows
from edgeloom.operators.stored import has_stored_columns, next_number, pack_documents
from edgeloom.plans.copy import CuratedZone, copy_tables
from edgeloom.scratch import Scratch
from edgeloom.session import num_partitions_for_rows
from edgeloom.sources.dialect import DEFAULT_DIALECT, Dialect
from edgeloom.sources.tables import TransactionId, Table, read_table, write_table


def read_graph(
    spark: SparkSession,
    person_path: str,
    relation_path: str,
    label_column: str = "relationtype",
) -> PropertyGraph:
    """Read a graph from person and relation tables, each with its own schema."""
    persons = read_table(spark, person_path)
    relations = read_table(spark, relation_path)
    return PropertyGraph.from_tables(persons, relations, label_column=label_column)


def load_graph(
    spark: SparkSession,
    person_path: str,
    relation_path: str,
    collection_path: str,
    *,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    label_column: str = "relationtype",
    upsert_key: Sequence[str] | None = None,
) -> Table:
    """Append one document per person and per relation to a collection, in a single write with no shuffle.

    If ``upsert_key`` is set, e.g. ``("name", "id")``, documents are upserted on that key instead.
    """
    collection = Table(spark, collection_path, format=format, options=options)
    _write_documents(
        build_plain_documents(
            read_graph(spark, person_path, relation_path, label_column)
        ),
        collection,
        upsert_key,
    )
    return collection


def _write_documents(
    documents: DataFrame, collection: Table, upsert_key: Sequence[str] | None
) -> None:
    if upsert_key is None:
        collection.append(documents)
    else:
        existing = collection.read() if collection.exists() else documents.limit(0)
        collection.replace(upsert_rows(existing, documents, upsert_key))


def load_files(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    collection_path: str,
    *,
    dialect: Dialect = DEFAULT_DIALECT,
    person_table: str = "person",
    relation_table: str = "relation",
    label_column: str = "relationtype",
    person_properties: Sequence[str] | None = None,
    relation_properties: Sequence[str] | None = None,
    upsert_key: Sequence[str] | None = None,
) -> Table:
    """Run the end-to-end load: copy raw files to curated tables and, on success, append the graph documents.

    By default, documents include every column of their source table. Listing the properties pins the document schema,
    even if upstream columns are added or dropped. See :func:`load_graph` for ``upsert_key``.
    """
    zone = copy_tables(spark, raw_path, curated_path, dialect=dialect)
    graph = curated_graph(
        zone,
        person_table,
        relation_table,
        label_column,
        person_properties,
        relation_properties,
    )
    collection = Table(spark, collection_path)
    _write_documents(build_plain_documents(graph), collection, upsert_key)
    return collection


def curated_graph(
    zone: CuratedZone,
    person_table: str = "person",
    relation_table: str = "relation",
    label_column: str = "relationtype",
    person_properties: Sequence[str] | None = None,
    relation_properties: Sequence[str] | None = None,
    strict: bool = True,
) -> PropertyGraph:
    """Build a graph from two curated tables, using all their columns or exactly the listed properties.

    If ``strict``, a missing table or a missing id, endpoint or label column raises an error. Otherwise, missing tables
    are treated as empty and missing columns as null.
    """

    def read_conformed(
        name: str, required: Sequence[str], properties: Sequence[str] | None
    ) -> DataFrame:
        table = zone.table(name)
        if not (exists := table.exists()) and strict:
            raise SchemaError(f"no raw file with a good header belongs to {name!r}")
        df = table.read() if exists else zone.spark.range(0).drop("id")
        if strict:
            require_columns(df, required, f"table {name!r}")
        return conform_columns(
            df,
            list(
                dict.fromkeys(
                    [*required, *(df.columns if properties is None else properties)]
                )
            ),
        )

    persons = read_conformed(person_table, ["id"], person_properties)
    relations = read_conformed(
        relation_table, [*ENDPOINT_NAMES, label_column], relation_properties
    )
    return PropertyGraph.from_tables(persons, relations, label_column=label_column)


@dataclass(frozen=True)
class KeyedLoadResult:
    """A keyed collection and the persisted reports of its rejected records."""

    collection: Table
    people_without_id: DataFrame
    dangling_edges: DataFrame
    shared_keys: DataFrame


def load_keyed_graph(
    spark: SparkSession,
    person_path: str,
    relation_path: str,
    collection_path: str,
    report_path: str,
    *,
    label_column: str = "relationtype",
    partition_key: str = "name",
    buckets: int | None = None,
) -> KeyedLoadResult:
    """Load the graph as one document per (partition key, id), co-locating each edge with its source vertex.

    The whole collection is overwritten, so the load is idempotent. A single shuffle both deduplicates and partitions
    the documents. The number of duplicates dropped per key is written to the data files in a column that is not part
    of the table schema.
    """
    graph = read_graph(spark, person_path, relation_path, label_column)
    collection = Table(
        spark, collection_path, partition_key=partition_key, buckets=buckets
    )
    candidates, order = build_keyed_candidates(graph, partition_key)
    keys = [partition_key, "id"]
    is_document = F.col("dangling").isNull()
    dup_col = "_lost_documents"
    fields = candidates.drop("_is_vertex", "_copies", "dangling").columns
    with Scratch(spark, compression="zstd") as scratch:
        staged, row_count = scratch.count(compact_endpoints(candidates))

        def write_documents() -> DataFrame:
            group_fn = partial(
                collection.grouped,
                keys=keys,
                tasks=num_partitions_for_rows(spark, row_count),
            )
            deduped = deduplicate_candidates(
                staged.where(is_document).drop("dangling"), keys, order, group_fn
            )
            documents = deduped.select(
                *map(column, fields),
                F.nullif(F.col("_copies") - 1, F.lit(0)).alias(dup_col),
            )
            collisions = collection.replace_annotated(
                documents, [dup_col], is_placed=True
            ).where(F.col(dup_col).isNotNull())
            report = collisions.select(
                *map(column, keys), F.col(dup_col).alias("lost_documents")
            )
            return write_table(report, f"{report_path}/shared_keys")

        dangling = (
            staged.where(~is_document)
            .groupBy("dangling")
            .agg(F.sum("_copies").alias("copies"))
        )
        reports = run_concurrently(
            spark,
            lambda: write_table(
                graph.vertices.where(F.col("id").isNull()),
                f"{report_path}/people_without_id",
            ),
            lambda: write_table(
                dangling.select("dangling.*", "copies"), f"{report_path}/dangling_edges"
            ),
            write_documents,
        )
    return KeyedLoadResult(collection, *reports)


def append_graph_idempotently(
    graph: PropertyGraph,
    collection: Table,
    load_id: str,
    after_write: Callable[[str], None] | None = None,
) -> None:
    """Append the vertices and then the edges to a stored collection, each exactly once per ``load_id``.

    Each write is committed atomically with its transaction id, so an interrupted load can be resumed by rerunning
    it. ``after_write`` is called with ``"vertices"`` or ``"edges"`` once that part is committed.
    """
    written_at = datetime.now(UTC)
    parts = {
        "vertices": graph.vertices,
        "edges": build_edge_documents(graph.edges, graph.label_column),
    }
    for index, (part, documents) in enumerate(parts.items()):
        txn_id = TransactionId(f"load {load_id}", index)
        if not collection.latest().includes(txn_id):
            has_stored_schema = has_stored_columns(collection.latest().schema.names)
            next_doc_no = (
                collection.read().agg(next_number()).first()[0]
                if has_stored_schema
                else 1
            )
            collection.append(
                pack_documents(
                    documents, written_at, next_doc_no, load_id=F.lit(load_id)
                ),
                txn_id,
            )
        if after_write:
            after_write(part)


def export_json_lines(graph: PropertyGraph, path: str) -> None:
    """Write the plain documents to a new directory as UTF-8 JSON Lines, omitting null fields."""
    build_plain_documents(graph).write.json(
        path, ignoreNullFields=True, encoding="UTF-8", lineSep="\n"
    )
