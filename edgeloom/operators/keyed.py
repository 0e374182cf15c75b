"""Skew-tolerant joins and aggregations by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from edgeloom.functions.values import column
from edgeloom.session import ROWS_PER_TASK, num_partitions_for_rows
from edgeloom.sources.filesystem import scanned_bytes

# Low-end estimate of the size of a row in a compressed file.
_STORED_ROW_BYTES = 8
# Approximate row count at which a key is hot, and the expected count of such a key in the detection sample.
HOT_KEY_ROWS = ROWS_PER_TASK // 4
_HOT_KEY_MIN_SAMPLE_COUNT = 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``. Only the join keys of ``df`` are kept.

    ``on`` lists the join keys, or maps those of ``df`` to those of ``lookup_df``.

    Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a shuffle and no later
    step reuses its partitioning. An aggregation on the join key, before or after, silently disables this. This join
    shuffles on expressions derived from the keys, which no aggregation shares, so AQE can still split it.
    """
    key_pairs = on.items() if isinstance(on, Mapping) else [(name, name) for name in on]
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    conditions, key_aliases = [], {}
    for left_key, right_key in key_pairs:
        key_aliases[right_key] = f"_lookup_{len(key_aliases)}"
        left_col = column(left_key)
        right_col = F.col(key_aliases[right_key])
        if (
            not match_nulls
            and left_types[left_key] == right_types[right_key] == "bigint"
        ):
            # A bitwise complement is still a single bigint, for which Spark has a faster sort and hash table.
            conditions.append(F.bitwise_not(left_col) == F.bitwise_not(right_col))
        else:
            # Spark partitions a null-safe join on (coalesce(key, default), isnull(key)).
            conditions.append(left_col.eqNullSafe(right_col))
            if not match_nulls:
                lookup_df = lookup_df.where(column(right_key).isNotNull())
                df = df.where(left_col.isNotNull()) if how in ("inner", "semi") else df
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table with a null-safe semi join on all columns of ``keys_df``.

    An outer join can't broadcast a small batch and would shuffle the whole table. Filtering first only scans it.
    """
    return lookup_join(
        df, keys_df.distinct(), keys_df.columns, "semi", match_nulls=True
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition for an aggregation on high-cardinality ``keys``, scaling the partition count with the input size.

    Partial aggregation of mostly unique keys saves nothing, and fills a hash table with a task's entire input.
    """
    return df.repartition(num_partitions_for_files(df), *map(column, keys))


def num_partitions_for_files(df: DataFrame) -> int:
    """Return a partition count that scales with the size of the input files, to bound the data per task."""
    return num_partitions_for_rows(
        df.sparkSession, scanned_bytes(df) // _STORED_ROW_BYTES
    )


def preaggregate_hot_keys(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Detect hot keys from a small sample and apply ``aggregate`` to all their rows. Other rows are unchanged.

    The result can be shuffled by key without partial aggregation and without producing a skewed partition.
    """
    key_hash = F.xxhash64(*map(column, keys))
    sample = df.sample(min(1.0, _HOT_KEY_MIN_SAMPLE_COUNT / HOT_KEY_ROWS), seed=0)
    hot_hashes = [
        row[0]
        for row in sample.groupBy(key_hash)
        .count()
        .where(F.col("count") >= _HOT_KEY_MIN_SAMPLE_COUNT)
        .collect()
    ]
    return (
        df.where(~key_hash.isin(hot_hashes)).unionByName(
            aggregate(df.where(key_hash.isin(hot_hashes)))
        )
        if hot_hashes
        else df
    )


def group_for_sort_aggregate(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group for aggregates over strings or structs, which use sort-based aggregation. Adds a ``_key_hash`` column.

    Sorting is fast only when the eight-byte sort prefix distinguishes rows, so a hash of the full key comes first.
    """
    return df.groupBy(
        F.xxhash64(*map(column, keys)).alias("_key_hash"), *map(column, keys)
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Return the maximum row per key by ``order_by``. Nulls sort lowest and the remaining columns break ties.

    Null keys are treated as equal. ``aggs`` adds aggregates over each key's rows. Partial aggregation runs before the
    shuffle, so a hot key shuffles only one row per task.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    aggregated = group_for_sort_aggregate(df, keys).agg(
        F.max(F.struct(*map(column, sort_cols))).alias("_greatest"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    output_cols = [
        column(name) if name in keys else F.col("_greatest")[name].alias(name)
        for name in df.columns
    ]
    return aggregated.select(*output_cols, *aggs)


def upsert_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by key, keeping the maximum row from ``updates``, or else from ``existing``. The schemas may differ."""
    combined = union_all([existing, updates.withColumn("_is_new", F.lit(True))])
    return max_row_per_key(combined, keys, ["_is_new"]).drop("_is_new")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``position``.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
