"""Running totals and previous/next values within ordered groups of any size.

A window function processes a whole group in one task. Here, groups large enough to appear in a small sample are split
into blocks, using sampled rows as boundaries. Windows run per block, and one summary row per block propagates the
result across block boundaries. Small groups form a single block and add no overhead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from edgeloom.scratch import Scratch
from edgeloom.session import get_shuffle_partitions

# Sorting this many rows in one task is faster than distributing them across several.
MIN_BLOCK_ROWS = 250_000
# Limits the size of both broadcasts: the block boundaries and the block summaries.
MAX_BLOCK_BOUNDARIES = 1 << 13
_SAMPLES_PER_BLOCK = 16


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sum_before: Mapping[str, Column] | None = None,
    last_before: Mapping[str, Column] | None = None,
    first_after: Mapping[str, Column] | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and ordered by ``order_by``, which must be unique within a key.

    Each mapping is from output column name to expression. ``sum_before`` sums it over all preceding rows, or is 0 if
    there are none. ``last_before`` and ``first_after`` take the previous and next non-null value. Null keys are treated
    as equal and nulls sort first. The input is materialized first, in ``scratch`` if given, so it is computed only once.
    """
    sums = sum_before or {}
    lasts = last_before or {}
    firsts = first_after or {}
    output_cols = [*df.columns, *sums, *lasts, *firsts]
    scratch = scratch or Scratch(df.sparkSession)
    df, row_count = scratch.count(df)
    df = df.withColumns(
        {
            "_key": F.struct(F.lit(0), *keys),
            "_place": F.struct(*order_by),
            **sums,
            **lasts,
            **firsts,
        }
    )

    def build_window_exprs(
        window: WindowSpec, sort_cols: Sequence[str]
    ) -> dict[str, Column]:
        preceding = window.orderBy(*sort_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        following = window.orderBy(*map(F.desc, sort_cols)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return {
            **{
                name: F.coalesce(F.sum(name).over(preceding), F.lit(0)) for name in sums
            },
            **{name: F.last(name, ignorenulls=True).over(preceding) for name in lasts},
            **{name: F.last(name, ignorenulls=True).over(following) for name in firsts},
        }

    with_blocks = _split_into_blocks(df, row_count, scratch)
    if with_blocks is None:
        return df.withColumns(
            build_window_exprs(Window.partitionBy(*keys or ["_key"]), order_by)
        ).select(output_cols)

    sort_keys = {
        name: F.when(F.col(name).isNotNull(), F.col("_place"))
        for name in (*lasts, *firsts)
    }
    summaries = (
        with_blocks.where(F.col("_block").isNotNull())
        .groupBy("_key", "_block")
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(F.max_by(name, sort_keys[name]).alias(name) for name in lasts),
            *(F.min_by(name, sort_keys[name]).alias(name) for name in firsts),
        )
    )
    carry_exprs = build_window_exprs(Window.partitionBy("_key"), ["_block"])
    carry_in = summaries.select(
        "_key",
        "_block",
        F.struct(*(carry_exprs[name].alias(name) for name in carry_exprs)).alias("_in"),
    )
    return (
        with_blocks.withColumns(
            build_window_exprs(Window.partitionBy(*keys, "_block"), order_by)
        )
        .join(F.broadcast(carry_in), ["_key", "_block"], "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(F.col("_in")[name], F.lit(0))
                for name in sums
            }
        )
        .withColumns(
            {name: F.coalesce(name, F.col("_in")[name]) for name in (*lasts, *firsts)}
        )
        .select(output_cols)
    )


def _split_into_blocks(
    df: DataFrame, row_count: int, scratch: Scratch
) -> DataFrame | None:
    """Add a ``_block`` index, ascending in large groups and null in small ones. Return None if no group is large."""
    num_blocks = min(
        2 * get_shuffle_partitions(df.sparkSession), MAX_BLOCK_BOUNDARIES // 2
    )
    rows_per_block = max(MIN_BLOCK_ROWS, row_count // num_blocks, _SAMPLES_PER_BLOCK)
    if row_count < 2 * rows_per_block:
        return None
    sample = df.select("_key", "_place").sample(
        _SAMPLES_PER_BLOCK / rows_per_block, seed=0
    )
    bounds_expr = F.filter(
        F.sort_array(F.collect_list("_place")),
        lambda _, i: (i + 1) % _SAMPLES_PER_BLOCK == 0,
    )
    bounds = (
        sample.limit(MAX_BLOCK_BOUNDARIES * _SAMPLES_PER_BLOCK)
        .groupBy("_key")
        .agg(bounds_expr.alias("_cuts"))
    )
    bounds, metrics = scratch.measure(
        bounds.where(F.size("_cuts") > 0), most=F.max(F.size("_cuts"))
    )
    if metrics["most"] is None:
        return None

    block = F.col("_block")
    df = df.join(F.broadcast(bounds.withColumn("_block", F.lit(0))), "_key", "left")
    # Binary search for the number of boundaries at or before each row, unrolled to stay in whole-stage codegen.
    for bit in reversed(range(metrics["most"].bit_length())):
        candidate_block = block + (1 << bit)
        reached_boundary = F.get("_cuts", candidate_block - 1) <= F.col("_place")
        df = df.withColumn(
            "_block", F.when(reached_boundary, candidate_block).otherwise(block)
        )
    return df.drop("_cuts")
