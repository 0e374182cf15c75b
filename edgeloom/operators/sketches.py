"""Capacity estimates from fixed-size sketches, which are built per task and then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.values import column, utc_date
from edgeloom.operators.keyed import union_all
from edgeloom.operators.stored import kind, unpack_documents

# 2**14 registers give a standard error below 1%.
_REGISTER_BITS = 14


def estimate_active_vertices(
    relation_changes: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate the distinct vertex ids in edge changes for each UTC date and the trailing window ending on it.

    The trailing window merges the daily HyperLogLog sketches, so the change feed is read only once.
    """
    daily_sketches = (
        relation_changes.select(
            utc_date(F.col("changed_at")), F.explode(F.array("fromid", "toid"))
        )
        .toDF("day", "id")
        .groupBy("day")
        # Hash the ids first because the sketch ignores the empty string, which is a valid id.
        .agg(
            F.hll_sketch_agg(
                F.when(F.col("id").isNotNull(), F.xxhash64("id")), _REGISTER_BITS
            ).alias("sketch")
        )
    )
    day_offset = F.col("days_on")
    return (
        daily_sketches.withColumn(
            "days_on", F.explode(F.lit(list(range(trailing_days))))
        )
        .groupBy(F.date_add("day", day_offset).alias("change_date"))
        .agg(
            F.max(F.when(day_offset == 0, F.hll_sketch_estimate("sketch"))).alias(
                "active_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_week"),
        )
        .where(F.col("active_day").isNotNull())
        .withColumn("active_week", F.greatest("active_day", "active_week"))
    )


def estimate_size_percentiles(
    stored: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of body size in bytes for vertices and for edges, with a rank error of ``1 / accuracy``."""
    size = F.octet_length("body").cast("bigint")
    summary = (
        unpack_documents(stored)
        .groupBy(kind().alias("kind"))
        .agg(
            F.count("*").alias("documents"),
            F.max(size).alias("max_bytes"),
            F.percentile_approx(
                size, [percentile / 100 for percentile in percentiles], accuracy
            ).alias("sizes"),
        )
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "sizes")
    ).alias("percentile", "size_bytes")
    return summary.select("*", by_percentile).select(
        "kind", "percentile", "documents", "max_bytes", "size_bytes"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find the values whose relative frequency among a column's non-null rows is at least ``min_support``.

    The first pass keeps a fixed number of candidates per column (Karp, Shenker and Papadimitriou, 2003) and the second
    counts only those. Neither shuffles the long tail of values. Returns ``side``, ``id``, ``estimate`` and ``total``.
    """
    count_dfs = []
    for name in columns:
        values = df.select(column(name).alias("id")).where(F.col("id").isNotNull())
        # At most 2 / min_support candidates, regardless of table size.
        candidates = values.freqItems(["id"], min_support / 2).select(
            F.explode("id_freqItems").alias("candidate")
        )
        counts = (
            values.join(
                F.broadcast(candidates), F.col("id") == F.col("candidate"), "left"
            )
            .groupBy(F.col("candidate").alias("id"))
            .agg(F.count("*").alias("estimate"))
            .agg(
                F.collect_list(F.struct("id", "estimate")).alias("counted"),
                F.sum("estimate").alias("total"),
            )
        )
        count_dfs.append(
            counts.select(F.lit(name).alias("side"), F.inline("counted"), "total")
        )
    # The tolerance prevents floating-point error from dropping a value that is exactly at the threshold.
    is_heavy_hitter = F.col("id").isNotNull() & (
        F.col("estimate") >= F.col("total") * min_support * (1 - 1e-9)
    )
    return union_all(count_dfs).where(is_heavy_hitter)
