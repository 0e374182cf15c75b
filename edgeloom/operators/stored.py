"""Storage format of a schemaless collection: one row per write.

Each row has the document key (``name``, ``id``), the other fields as JSON in ``body``, and the write order
(``written_at``, then ``doc_no``). Earlier loads used several document formats, and bodies may be malformed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions import json_values as js
from edgeloom.functions.encoding import percent_encode
from edgeloom.functions.values import column
from edgeloom.operators.documents import IS_EDGE, SOURCE, as_json
from edgeloom.operators.keyed import max_row_per_key

KEY = ("name", "id")
WRITE_ORDER = ("written_at", "doc_no")
STORED_COLUMNS = ("doc_no", "written_at", *KEY, "body")


def pack_documents(
    documents: DataFrame,
    written_at: datetime,
    start_doc_no: int | None = None,
    **extra_cols: Column,
) -> DataFrame:
    """Serialize flat documents into stored rows, adding any ``extra_cols`` alongside the body.

    Rows are numbered from ``start_doc_no``, with gaps and in no particular order. If it is omitted, ``doc_no`` is left
    null for the caller to assign.
    """
    doc_no = (
        F.lit(None).cast("bigint")
        if start_doc_no is None
        else generate_doc_no(start_doc_no)
    )
    exprs = {
        "doc_no": doc_no,
        "written_at": F.lit(written_at),
        **_packed_columns(documents.columns),
        **extra_cols,
    }
    return documents.select([expr.alias(name) for name, expr in exprs.items()])


def ensure_stored_schema(
    documents: DataFrame, start_doc_no: int, write_time_col: str
) -> DataFrame:
    """Conform a table of stored rows, flat documents or both to the stored schema.

    Flat documents take ``written_at`` from ``write_time_col``. Rows without a ``doc_no`` are numbered from
    ``start_doc_no``. Other columns keep their values only in rows that were already in the stored format.
    """
    input_cols = [name for name in documents.columns if name != write_time_col]
    exprs = {
        "doc_no": generate_doc_no(start_doc_no),
        "written_at": F.col(write_time_col),
    }
    if not has_stored_columns(input_cols):
        return documents.select(
            [
                expr.alias(name)
                for name, expr in {**exprs, **_packed_columns(input_cols)}.items()
            ]
        )
    extra_cols = [name for name in input_cols if name not in STORED_COLUMNS]
    exprs |= _packed_columns([*KEY, *extra_cols])
    return documents.select(
        *(F.coalesce(name, expr).alias(name) for name, expr in exprs.items()),
        *(
            F.when(F.col("body").isNotNull(), column(name)).alias(name)
            for name in extra_cols
        ),
    )


def has_stored_columns(columns: Sequence[str]) -> bool:
    """Return whether ``columns`` includes every column of the stored schema."""
    return set(STORED_COLUMNS) <= set(columns)


def next_number() -> Column:
    """Return an aggregate for the start of a large unused ``doc_no`` range: the current maximum plus one.

    Wraps around to the minimum bigint only once the maximum reaches ``2**62``.
    """
    max_doc_no = F.coalesce(F.max("doc_no"), F.lit(0))
    return F.when(max_doc_no < 2**62, max_doc_no + 1).otherwise(-(2**63))


def generate_doc_no(start_doc_no: int) -> Column:
    """Generate a unique ``doc_no`` for each row, starting from ``start_doc_no``."""
    return F.monotonically_increasing_id() + start_doc_no


def key_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Return the storage key expressions for a flat document with the given columns."""
    name = F.col("name") if "name" in columns else F.lit(None)
    return {"name": name.cast("string"), "id": F.col("id").cast("string")}


def _packed_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Return the key and body expressions for a flat document with the given columns."""
    return {
        **key_columns(columns),
        "body": as_json([field for field in columns if field not in KEY]),
    }


def unpack_documents(stored: DataFrame, *fields: str) -> DataFrame:
    """Add the ``parsed`` body (null if malformed), ``is_edge``, and the given ``fields`` (null if not strings)."""
    parsed = F.col("parsed")
    return js.with_json_object(stored, "parsed", F.col("body")).withColumns(
        {
            "is_edge": js.is_true(parsed, IS_EDGE),
            **{field: js.string_field(parsed, field) for field in fields},
        }
    )


def kind() -> Column:
    """Return the document type of an unpacked row: ``edge`` or ``vertex``."""
    return F.when(F.col("is_edge"), "edge").otherwise("vertex")


def owner() -> Column:
    """Return the encoded id of the person who owns a document: an edge's source, or the vertex itself.

    Rows must be unpacked with ``entity`` and the source field. Vertices with an ``entity`` have unencoded stored ids.
    """
    vertex_id = F.when(
        F.col("entity").isNotNull(), percent_encode(F.col("id"))
    ).otherwise(F.col("id"))
    return F.when(F.col("is_edge"), F.col(SOURCE)).otherwise(vertex_id)


def current_documents(stored: DataFrame, **totals: Column) -> DataFrame:
    """Return the latest write for each key, optionally with aggregates over all of the key's writes."""
    return max_row_per_key(stored, KEY, WRITE_ORDER, **totals)
