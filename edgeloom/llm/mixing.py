"""Mix sources to target weights by Poisson resampling, using only Spark SQL functions.

A source's sampling *rate* is the expected number of copies per document needed to reach its target share. Each
document's copy count is drawn from a Poisson distribution with that mean. Sampling is seeded by a hash, so it needs
no coordination within a source of any size and is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.arrays import bind, record
from edgeloom.functions.values import column, stable_random
from edgeloom.llm.rows import broadcast_if_small
from edgeloom.operators.keyed import lookup_join
from edgeloom.scratch import Scratch
from edgeloom.session import get_shuffle_partitions

# Copies are generated in runs of this size. Sources with a higher sampling rate are repartitioned by run to avoid skew.
COPIES_PER_RUN = 64
# Truncate the distribution at mean +/- _TAIL * (stddev + 1). Counts beyond that are too rare for a draw to resolve.
_TAIL = 10


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str | None = "n_chars",
) -> DataFrame:
    """Resample rows so that each source's share of the total size matches its weight, and randomize their order.

    ``weights`` need not sum to one. Unlisted sources are dropped, and weights are normalized over the sources present.
    By default, a source's weight is its size to the power ``exponent``, which favours small sources. The expected
    output size is ``epochs`` times the input size. Without a ``size_column``, sizes are row counts.

    Adds or overwrites two columns: ``copy_no``, the zero-based index of each copy of a row, and ``shuffle_key``.
    The result is globally sorted by ``shuffle_key``, then id and ``copy_no``.

    Null is treated as a regular source. Sizes that are null or below 1 count as 1. Text is passed through unchanged.
    Rows with the same id get the same random value, and rows with a null id are seeded by their content. The result
    is empty if the input is empty or has no source with a positive weight.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    size = F.greatest(column(size_column) if size_column else F.lit(1), F.lit(1))
    # Alias the input columns by position to avoid name collisions with the intermediate columns.
    passthrough = {
        f"_{i}": name
        for i, name in enumerate(docs.columns)
        if name.lower() not in ("copy_no", "shuffle_key")
    }
    content_hash = F.xxhash64(F.to_json(F.struct(*map(column, passthrough.values()))))
    df = docs.select(
        *(column(name).alias(alias) for alias, name in passthrough.items()),
        F.when(column(id_column).isNull(), content_hash)
        .otherwise(F.xxhash64(column(id_column)))
        .alias("identity"),
        column(source_column).alias("source"),
        size.alias("size"),
    )
    rates_df, max_rate = _compute_sampling_rates(
        df, _source_weight(weights, exponent), epochs
    )
    num_copies = poisson_quantile(stable_random("identity", seed=seed), F.col("rate"))
    copies_df = _copies(
        lookup_join(df, rates_df, ["source"], "inner", match_nulls=True),
        num_copies,
        max_rate,
    )

    # The keys are uniform, so equal-width ranges give balanced partitions without a pass to sample range bounds.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    columns = (F.col(alias).alias(name) for alias, name in passthrough.items())
    keyed_df = copies_df.select(
        *columns,
        "copy_no",
        stable_random("identity", "copy_no", seed=seed).alias("shuffle_key"),
    )
    partitioned_df = keyed_df.repartitionById(
        num_partitions, F.floor(F.col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions(
        "shuffle_key", column(id_column), "copy_no"
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``, which must be in [0, 1).

    Terms are computed from their ratios over the truncated support and normalized by their sum. This avoids
    factorials and exp(-mean), which underflows for means above about 750.
    """
    half_width = _TAIL * (F.sqrt(mean) + 1)
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))

    def scan_cdf(target_mass: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            total = acc.total + acc.term
            quantile = F.when(total <= target_mass, count + 1).otherwise(acc.reached)
            return record(
                term=acc.term * mean / (count + 1), total=total, reached=quantile
            )

        initial = record(term=F.lit(1.0), total=F.lit(0.0), reached=min_count)
        return F.aggregate(
            F.sequence(min_count, F.ceil(mean + half_width)), initial, add_term
        )

    return bind(probability * scan_cdf(F.lit(0.0))["total"], scan_cdf)["reached"]


def _source_weight(
    weights: Mapping[str | None, float] | None, exponent: float
) -> Column:
    """Build the weight expression for a row holding a ``source`` and its total ``size``."""
    if weights is None:
        return F.pow("size", exponent)
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def _compute_sampling_rates(
    df: DataFrame, weight: Column, epochs: float
) -> tuple[DataFrame, float]:
    """Return the sampling ``rate`` of each ``source`` with a positive weight, and the maximum rate."""
    sizes_df = (
        df.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .withColumn("weight", weight)
    )
    relative_rate = F.col("weight") / F.col("size")
    metrics = {
        "sources": F.count("*"),
        "size": F.sum("size"),
        "weight": F.sum("weight"),
        "densest": F.max(relative_rate),
    }
    sizes_df, stats = Scratch(df.sparkSession).measure(sizes_df, **metrics)
    scale = epochs * float(stats["size"]) / stats["weight"] if stats["weight"] else 0.0
    rates_df = sizes_df.where(F.col("weight") > 0).select(
        "source", (relative_rate * scale).alias("rate")
    )
    return broadcast_if_small(rates_df, stats["sources"]), scale * (
        stats["densest"] or 0.0
    )


def _copies(df: DataFrame, num_copies: Column, max_rate: float) -> DataFrame:
    """Replicate each row ``num_copies`` times, numbering the copies in ``copy_no``."""

    def split_into_runs(total: Column) -> Column:
        starts = F.when(
            total > 0, F.sequence(F.lit(0), total - 1, F.lit(COPIES_PER_RUN))
        )
        return F.transform(
            starts,
            lambda start: F.array(start, F.least(start + COPIES_PER_RUN, total) - 1),
        )

    runs_df = df.withColumn("run", F.explode(bind(num_copies, split_into_runs)))
    if max_rate > COPIES_PER_RUN:
        is_high_rate = F.col("rate") > COPIES_PER_RUN
        high_rate_df = runs_df.where(is_high_rate).repartition(
            get_shuffle_partitions(df.sparkSession), "identity", "run"
        )
        runs_df = runs_df.where(~is_high_rate).union(high_rate_df)
    return runs_df.withColumn(
        "copy_no", F.explode(F.sequence(F.col("run")[0], F.col("run")[1]))
    )
