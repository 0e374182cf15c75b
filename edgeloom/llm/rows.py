"""Join helpers that avoid shuffling wide rows when the other side is small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.values import column
from edgeloom.scratch import Scratch

# Broadcast threshold for narrow tables (a key and one or two numeric columns). Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``, ignoring case."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast threshold."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``df`` against ``ids``, whose only column is named after the join key. The join is null-safe."""
    (id_column,) = ids.columns
    right_key = unique_column_name(df, "listed")
    ids, id_count = Scratch(df.sparkSession).count(ids.distinct().toDF(right_key))
    return df.join(
        broadcast_if_small(ids, id_count),
        column(id_column).eqNullSafe(F.col(right_key)),
        "anti",
    )
