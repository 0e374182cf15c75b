"""Many-to-many joins of rows to group members, split into work units with bounded output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.operators.ordered import add_window_columns
from edgeloom.session import num_partitions_for_rows

PAGE_ROWS = 128


def with_members(
    df: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    first: Column | None = None,
) -> DataFrame:
    """Join each row to all members with the same ``keys``, or to at most ``first`` of them, sorted by ``order_by``.

    A plain join of two large groups has a small input and a huge output, which adaptive query execution can't detect.
    Here each group is split into pages and a row is replicated to each page it needs, so the shuffle scales with the
    output and distributes it. ``order_by`` must be unique within a group, and the tables may share only the join keys.
    """
    indexed_members = add_window_columns(
        members, keys, order_by, sum_before={"_place": F.lit(1)}
    )
    group_sizes = indexed_members.groupBy(*keys).agg(F.count("*").alias("_wanted"))
    left = lookup_join(df, group_sizes, keys, "inner")
    if first is not None:
        left = left.withColumn("_wanted", F.least("_wanted", first))
    left = left.withColumn(
        "_page",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_wanted") - 1) / PAGE_ROWS))),
    )
    paged_members = indexed_members.withColumn(
        "_page", F.floor(F.col("_place") / PAGE_ROWS)
    )
    joined = lookup_join(left, paged_members.hint("merge"), [*keys, "_page"], "inner")
    return joined.where(F.col("_place") < F.col("_wanted")).drop(
        "_wanted", "_page", "_place"
    )


def find_two_hop_paths(
    contacts: DataFrame, pairs: DataFrame, hubs: DataFrame | None, num_paths: int
) -> DataFrame:
    """Return one row per ``path`` from an ``id`` via a ``member`` to another ``candidate_id``, plus the ``pairs``.

    ``contacts`` must not be skewed on ``member``. Its other columns are attributes of the id, and are repeated with the
    prefix ``other_`` for the candidate. The paths, estimated at ``num_paths``, are shuffled as one array per contact, so
    grouping by ``id``, ``slice`` and ``candidate_id`` needs no further shuffle. ``slice`` salts only the ids in ``hubs``.
    """
    num_partitions = num_partitions_for_rows(contacts.sparkSession, num_paths)
    id_cols = contacts.drop("member").columns
    aliases = {
        name: "candidate_id" if name == "id" else f"other_{name}" for name in id_cols
    }
    adjacency = (
        contacts.repartition("member")
        .groupBy("member")
        .agg(F.collect_list(F.struct(*id_cols)).alias("circle"))
    )
    candidates = adjacency.select(
        "circle", *(F.col("circle")[name].alias(aliases[name]) for name in id_cols)
    )
    pair_arrays = pairs.withColumns(
        {name: F.array(name) for name in aliases.values() if name in pairs.columns}
    )
    df = union_all(
        [
            candidates.select(
                F.inline_outer("circle"), *aliases.values(), F.lit(True).alias("path")
            ),
            pair_arrays,
        ]
    )

    def compute_salt(candidate: Column) -> Column:
        return F.pmod(F.xxhash64(candidate), F.lit(num_partitions))

    if hubs is None:
        df = df.repartition(num_partitions, "id").withColumn(
            "slice", F.lit(None).cast("bigint")
        )
    else:
        salts = F.when(
            F.col("_is_hub"),
            F.array_distinct(F.transform("candidate_id", compute_salt)),
        )
        df = lookup_join(df, hubs.select("id", F.lit(True).alias("_is_hub")), ["id"])
        df = (
            df.withColumn("slice", F.explode_outer(salts))
            .drop("_is_hub")
            .repartition(num_partitions, "id", "slice")
        )
    df = df.select(
        *df.drop("candidate_id").columns,
        F.posexplode_outer("candidate_id").alias("_at", aliases["id"]),
    )
    df = df.withColumns(
        {aliases[name]: F.get(aliases[name], "_at") for name in id_cols if name != "id"}
    ).drop("_at")
    in_slice = F.col("slice").isNull() | (
        F.col("slice") == compute_salt(F.col("candidate_id"))
    )
    return df.where(in_slice & (F.col("id") != F.col("candidate_id")))


def group_identical_sets(memberships: DataFrame) -> DataFrame:
    """Return each id's set ``size`` and ``class_id``, the minimum id with the same set of members.

    Expects distinct ``(id, member)`` rows. Sets are compared by an order-independent 128-bit hash, so they are never
    collected into arrays.
    """
    hash_cols = (
        F.bit_xor(F.xxhash64(F.lit(half), "member")).alias(half)
        for half in ("high", "low")
    )
    set_hashes = memberships.groupBy("id").agg(F.count("*").alias("size"), *hash_cols)
    classes = set_hashes.groupBy("size", "high", "low").agg(
        F.min("id").alias("class_id")
    )
    return lookup_join(set_hashes, classes, ["size", "high", "low"]).drop("high", "low")
