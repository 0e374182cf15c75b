"""Maintenance of a stored collection. Each function returns the full collection, with columns describing the changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from edgeloom.functions import json_values as js
from edgeloom.functions.encoding import percent_decode, percent_encode
from edgeloom.functions.values import column
from edgeloom.operators.documents import SINK, SINK_PARTITION, SOURCE, as_json
from edgeloom.operators.keyed import lookup_join, preaggregate_hot_keys, union_all
from edgeloom.operators.stored import (
    KEY,
    WRITE_ORDER,
    current_documents,
    key_columns,
    generate_doc_no,
    owner,
    unpack_documents,
)


def upsert(
    stored: DataFrame,
    documents: DataFrame,
    precedence: Sequence[str],
    written_at: datetime,
    start_doc_no: int,
    group_by_key: Callable[[DataFrame], GroupedData],
) -> DataFrame:
    """Upsert flat ``documents``, returning one stored row per key: the full new document, or else the latest write.

    Documents that share a key are deduplicated to the maximum by ``precedence``, then by body. ``action`` is
    ``inserted``, ``replaced`` or ``kept``. A replacement with an identical body leaves the row unchanged, and the
    other new rows are numbered from ``start_doc_no``.

    ``group_by_key`` receives rows whose hot keys are already pre-aggregated. Bodies are serialized after its shuffle.
    """
    body_fields = [name for name in documents.columns if name not in KEY]
    rank_cols = (column(name).alias(f"rank_{i}") for i, name in enumerate(precedence))
    candidate = F.struct(*rank_cols, as_json(body_fields).alias("body"))

    def deduplicate(hot_rows: DataFrame) -> DataFrame:
        best_row = F.max_by(F.struct(*map(column, hot_rows.columns)), candidate)
        return hot_rows.groupBy(*KEY).agg(best_row.alias("_best")).select("_best.*")

    stored_row = F.struct(
        *WRITE_ORDER,
        *(column(name) for name in stored.columns if name not in (*KEY, *WRITE_ORDER)),
    )
    versions = preaggregate_hot_keys(stored, KEY, current_documents).select(
        *KEY, stored_row.alias("_stored")
    )
    batch = preaggregate_hot_keys(
        documents.withColumns(key_columns(documents.columns)), KEY, deduplicate
    )
    merged = group_by_key(union_all([versions, batch])).agg(
        F.max("_stored").alias("old"),
        F.max(F.when(F.col("_stored").isNull(), candidate))["body"].alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    is_unchanged = new.isNull() | new.eqNullSafe(old["body"])
    updates = {"written_at": F.lit(written_at), "body": new}
    output_cols = (
        (
            F.col(name)
            if name in KEY
            else F.when(is_unchanged, old[name])
            .otherwise(updates.get(name))
            .alias(name)
        )
        for name in stored.columns
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNotNull(), "replaced")
        .otherwise("kept")
        .alias("action")
    )
    return merged.select(*output_cols, action).withColumn(
        "doc_no", F.coalesce("doc_no", generate_doc_no(start_doc_no))
    )


def backfill_keys(stored: DataFrame, persons: DataFrame) -> DataFrame:
    """Backfill the partition keys of edges that have none from their endpoints, if both are in ``persons``.

    ``resolved`` indicates whether the backfill succeeded, and is null for documents that didn't need one. If a person
    has several names, the maximum is used.
    """
    names = persons.groupBy("id").agg(F.max("name").alias("name"))
    documents = _join_endpoint_persons(stored, names)
    resolved = F.when(
        _is_unkeyed_edge(), F.col("owner").isNotNull() & F.col("sink").isNotNull()
    )
    documents = documents.withColumn("resolved", resolved)
    return _rekey(documents, F.col("resolved"), F.col("resolved")).select(
        *stored.columns, SINK_PARTITION, "resolved"
    )


def apply_renames(stored: DataFrame, new_names: DataFrame) -> DataFrame:
    """Rekey each person's vertices and outgoing edges to the new ``name``, and update their incoming edges.

    ``new_names`` has one row per unencoded ``id``. Edges without partition keys are left unchanged. Adds ``old_name``
    and ``changed``.
    """
    is_keyed = ~_is_unkeyed_edge()
    documents = _join_endpoint_persons(stored, new_names).withColumns(
        {"old_name": F.col("name"), "old_sink": F.col(SINK_PARTITION)}
    )
    rekeyed = _rekey(
        documents,
        is_keyed & F.col("owner").isNotNull(),
        is_keyed & F.col("sink").isNotNull(),
    )
    is_unchanged = F.col("name").eqNullSafe(F.col("old_name")) & F.col(
        SINK_PARTITION
    ).eqNullSafe(F.col("old_sink"))
    return rekeyed.select(
        *stored.columns, SINK_PARTITION, "old_name", (~is_unchanged).alias("changed")
    )


def mark_for_erasure(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """Add a ``reason`` to the documents that must be erased with the people in ``ids``. It is null for all others.

    The reason is ``vertex`` for their vertices, and ``source``, ``sink`` or ``both`` for their incident edges.
    """
    documents = _join_endpoint_persons(stored, ids.select("id").distinct())
    owner_matched = F.col("owner").isNotNull()
    sink_matched = F.col("sink").isNotNull()
    reason = (
        F.when(owner_matched & ~F.col("is_edge"), "vertex")
        .when(owner_matched & sink_matched, "both")
        .when(owner_matched, "source")
        .when(sink_matched, "sink")
    )
    return documents.select(*stored.columns, reason.alias("reason"))


def to_table_rows(stored: DataFrame) -> DataFrame:
    """Convert each document to a ``person`` or ``relation`` row with unencoded ids, regardless of its stored format.

    If the body can't be parsed, ``table_name`` is null and the original row is returned in ``document``.
    """
    is_edge = F.col("is_edge")
    nested_age = percent_decode(js.string_field(F.col("parsed"), "age[0]._value"))
    person_cols = {
        "id": F.when(F.col("entity").isNotNull(), F.col("id")).otherwise(
            percent_decode(F.col("id"))
        ),
        "name": F.col("name"),
        "age": F.coalesce("age", nested_age),
    }
    relation_cols = {
        "fromid": percent_decode(F.col(SOURCE)),
        "toid": percent_decode(F.col(SINK)),
        "relationtype": F.col("label"),
    }
    return unpack_documents(stored, "entity", "label", "age", SOURCE, SINK).select(
        "doc_no",
        F.when(is_edge, "relation")
        .when(F.col("parsed").isNotNull(), "person")
        .alias("table_name"),
        *(F.when(~is_edge, value).alias(name) for name, value in person_cols.items()),
        *(F.when(is_edge, value).alias(name) for name, value in relation_cols.items()),
        F.when(F.col("parsed").isNull(), F.struct(*stored.columns)).alias("document"),
    )


def _is_unkeyed_edge() -> Column:
    return F.col("is_edge") & F.col("name").isNull() & F.col(SINK_PARTITION).isNull()


def _join_endpoint_persons(stored: DataFrame, persons: DataFrame) -> DataFrame:
    """Unpack documents and left join ``persons`` as ``owner`` (vertex or edge source) and ``sink`` (edge target)."""
    documents = unpack_documents(
        stored, "entity", SOURCE, SINK, SINK_PARTITION
    ).withColumns(
        {
            "owner_id": owner(),
            **{
                field: F.when(F.col("is_edge"), F.col(field))
                for field in (SINK, SINK_PARTITION)
            },
        }
    )
    persons = persons.select(
        percent_encode(F.col("id")).alias("encoded_id"), F.struct("*").alias("person")
    )
    documents = documents.drop("parsed")
    for role, join_key in (("owner", "owner_id"), ("sink", SINK)):
        documents = lookup_join(
            documents,
            persons.withColumnRenamed("person", role),
            {join_key: "encoded_id"},
        )
    return documents


def _rekey(documents: DataFrame, update_name: Column, update_sink: Column) -> DataFrame:
    """Set ``name`` from the owner where ``update_name``, and ``_sinkPartition`` from the sink where ``update_sink``."""
    sink_name = F.col("sink.name")
    sink_changed = update_sink & ~sink_name.eqNullSafe(F.col(SINK_PARTITION))
    new_body = js.with_string_field(F.col("body"), SINK_PARTITION, sink_name)
    return documents.withColumns(
        {
            "name": F.when(update_name, F.col("owner.name")).otherwise(F.col("name")),
            "body": F.when(sink_changed, new_body).otherwise(F.col("body")),
            SINK_PARTITION: F.when(sink_changed, sink_name).otherwise(
                F.col(SINK_PARTITION)
            ),
        }
    )
