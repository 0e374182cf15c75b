"""Collection maintenance jobs.

Each job is idempotent and overwrites the collection in one atomic commit, so a failure leaves the previous documents
readable. Jobs accept both flat documents, as written by loads, and stored rows, and always write stored rows. A job's
report is read from the files it wrote, so consume it before the next job replaces them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.concurrency import run_concurrently
from edgeloom.functions.values import column
from edgeloom.operators import inspection, maintenance
from edgeloom.operators.changes import (
    RELATION_KEY,
    is_delete,
    get_latest_person_changes,
)
from edgeloom.operators.columns import SchemaError
from edgeloom.operators.documents import IS_EDGE, SINK, SINK_PARTITION, SOURCE
from edgeloom.operators.keyed import lookup_join, num_partitions_for_files
from edgeloom.operators.stored import (
    KEY,
    STORED_COLUMNS,
    current_documents,
    has_stored_columns,
    ensure_stored_schema,
    next_number,
    pack_documents,
)
from edgeloom.scratch import Scratch, materialize
from edgeloom.sources.tables import Table, write_table


def read_stored_rows(collection: Table) -> DataFrame:
    """Read the collection in the stored schema used for inspection and maintenance, with unique ``doc_no`` values."""
    return _read_stored_with_next_doc_no(collection)[0]


def _read_stored_with_next_doc_no(collection: Table) -> tuple[DataFrame, int]:
    if collection.latest().partition_key not in (None, *KEY):
        raise SchemaError(
            f"upkeep needs a collection keyed on one of {KEY}, or on nothing"
        )
    df, next_doc_no = collection.read(), 1
    if has_stored_columns(df.columns):
        next_doc_no, null_count = df.agg(
            next_number(), F.count_if(F.col("doc_no").isNull())
        ).first()
        if not null_count:
            return df, next_doc_no
    packed = ensure_stored_schema(
        collection.read(write_time="_write_time"), next_doc_no, "_write_time"
    )
    extra_columns = {
        f"values_{i}": name
        for i, name in enumerate(packed.columns)
        if name not in STORED_COLUMNS
    }
    count_exprs = {
        alias: F.count(column(name)) for alias, name in extra_columns.items()
    }
    packed, metrics = Scratch(collection.spark).measure(
        packed, next_number=next_number(), **count_exprs
    )
    return (
        packed.drop(
            *(name for alias, name in extra_columns.items() if not metrics[alias])
        ),
        metrics["next_number"],
    )


def upsert_documents(
    collection: Table,
    documents: DataFrame,
    rejected_path: str,
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Upsert flat ``documents`` into the collection.

    Incoming documents are deduplicated by key, keeping the one with the highest ``precedence`` values. Documents with
    a null id or endpoint are written to ``rejected_path``. Returns the full collection with the ``action`` per key.
    """
    is_invalid = F.col("id").isNull()
    if IS_EDGE in documents.columns:
        is_invalid |= F.col(IS_EDGE).eqNullSafe(True) & (
            F.col(SOURCE).isNull() | F.col(SINK).isNull()
        )
    batch = documents.where(~is_invalid)
    written_at = datetime.now(UTC)
    collection.declare(pack_documents(batch, written_at).schema)
    stored_rows, next_doc_no = _read_stored_with_next_doc_no(collection)
    num_partitions = num_partitions_for_files(
        stored_rows.select().union(batch.select())
    )
    group_fn = partial(collection.grouped, keys=KEY, tasks=num_partitions)
    merged = maintenance.upsert(
        stored_rows, batch, precedence, written_at, next_doc_no, group_fn
    )
    return run_concurrently(
        collection.spark,
        lambda: collection.replace_annotated(merged, ["action"], is_placed=True),
        lambda: write_table(documents.where(is_invalid), rejected_path),
    )[0]


def compact(collection: Table) -> DataFrame:
    """Keep only the latest version of each key. Return the documents with their previous ``versions`` count."""
    return collection.replace_annotated(
        current_documents(read_stored_rows(collection), versions=F.count("*")),
        ["versions"],
    )


def check_links(collection: Table) -> DataFrame:
    """Return the edges that can't be traversed, using :func:`inspection.find_broken_links`. Read-only."""
    return inspection.find_broken_links(read_stored_rows(collection))


def backfill_edge_keys(collection: Table, persons: DataFrame) -> DataFrame:
    """Move edges with missing partition keys to their source's partition. Return them with a ``resolved`` flag."""
    documents = maintenance.backfill_keys(read_stored_rows(collection), persons)
    documents = collection.replace_annotated(documents, [SINK_PARTITION, "resolved"])
    return documents.where(F.col("resolved").isNotNull()).select(
        "doc_no", "id", "resolved", "name", SINK_PARTITION
    )


def propagate_renames(collection: Table, person_changes: DataFrame) -> DataFrame:
    """Update partition keys to each person's latest name, and return the changed documents."""
    latest_names = (
        get_latest_person_changes(person_changes)
        .where(~is_delete())
        .select("id", "name")
    )
    documents = maintenance.apply_renames(read_stored_rows(collection), latest_names)
    documents = collection.replace_annotated(
        documents, [SINK_PARTITION, "old_name", "changed"]
    )
    return documents.where("changed").select(
        "doc_no", "id", "old_name", "name", SINK_PARTITION
    )


def erase_people(collection: Table, person_changes: DataFrame) -> DataFrame:
    """Delete people whose latest change is a delete, cascading to their edges. Return the deleted keys.

    Deleted documents are invisible to readers, but remain in storage until :meth:`Table.unused_folders` are removed.
    """
    stored_rows = read_stored_rows(collection)
    marked = maintenance.mark_for_erasure(
        stored_rows, get_latest_person_changes(person_changes).where(is_delete())
    )
    erased = materialize(
        marked.where(F.col("reason").isNotNull()).select("doc_no", *KEY, "reason")
    )
    collection.replace(
        lookup_join(stored_rows, erased.select("doc_no"), ["doc_no"], "anti")
    )
    return erased


def export_tables(
    stored_rows: DataFrame, person_path: str, relation_path: str, quarantine_path: str
) -> list[DataFrame]:
    """Export stored documents to tables. Return the persons, the relations and the quarantined unreadable documents."""
    table_name = F.col("table_name")
    with Scratch(stored_rows.sparkSession) as scratch:
        df = scratch.keep(maintenance.to_table_rows(stored_rows))
        return run_concurrently(
            stored_rows.sparkSession,
            lambda: write_table(
                df.where(table_name == "person").select("doc_no", "id", "name", "age"),
                person_path,
            ),
            lambda: write_table(
                df.where(table_name == "relation").select("doc_no", *RELATION_KEY),
                relation_path,
            ),
            lambda: write_table(
                df.where(table_name.isNull()).select("document.*"), quarantine_path
            ),
        )
