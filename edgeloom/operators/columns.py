"""Schema checks and projections that prepare tables for graph construction."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.encoding import Encoder, percent_encode
from edgeloom.functions.values import column


class SchemaError(ValueError):
    """Raised when a required column is missing or column names conflict."""


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise :class:`SchemaError` unless ``df`` has all the named columns (case-sensitive)."""
    if missing := [name for name in names if name not in df.columns]:
        raise SchemaError(
            f"{description} lacks {missing}; its columns are {df.columns}"
        )


def require_distinct(names: Sequence[str], description: str) -> None:
    """Raise :class:`SchemaError` on duplicate column names, ignoring case as Spark does."""
    name_counts = Counter(name.lower() for name in names)
    if duplicates := sorted({name for name in names if name_counts[name.lower()] > 1}):
        raise SchemaError(f"{description} would have clashing columns {duplicates}")


def tag(df: DataFrame, name: str, value: str) -> DataFrame:
    """Add a constant column, such as the entity type of a vertex table."""
    require_distinct([*df.columns, name], "the tagged table")
    return df.withColumn(name, F.lit(value))


def replace_in_column_names(
    df: DataFrame, replacements: Mapping[str, str]
) -> DataFrame:
    """Apply the substring replacements, in order, to all column names."""
    names = df.columns
    for old, new in replacements.items():
        names = [name.replace(old, new) for name in names]
    require_distinct(names, "the renamed table")
    return df.toDF(*names)


def conform_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select exactly the named columns, adding missing ones as null string columns."""
    existing = set(df.columns)
    return df.select(
        [
            column(name) if name in existing else F.lit(None).cast("string").alias(name)
            for name in names
        ]
    )


def encode_columns(
    df: DataFrame, names: Iterable[str], encoder: Encoder = percent_encode
) -> DataFrame:
    """Replace the named columns with their encoded values."""
    return df.withColumns({name: encoder(column(name)) for name in names})


def preview(
    df: DataFrame, order_by: Sequence[Column | str], limit: int = 1000
) -> DataFrame:
    """Return the top rows in a deterministic order, numbered in ``position``. Each task emits at most ``limit`` rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )
