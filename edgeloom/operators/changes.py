"""Batch processing of change data capture (CDC) feeds.

Each feed row has a ``change_id``, an event time ``changed_at`` and an ``op``; any op but ``delete`` is a full-row upsert.
Rows may be duplicated or arrive out of order, so changes are ordered only by event time and then ``change_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.values import seconds_between, utc_date
from edgeloom.operators.documents import SINK_PARTITION
from edgeloom.operators.keyed import max_row_per_key, union_all
from edgeloom.operators.ordered import add_window_columns

CHANGE_ORDER = ("changed_at", "change_id")
RELATION_KEY = ("fromid", "toid", "relationtype")
LATE_THRESHOLD_SECONDS = 2 * 3600


def is_delete() -> Column:
    """Return whether a change is a delete. Never null."""
    return F.col("op").eqNullSafe("delete")


def has_both_endpoints() -> Column:
    """Return whether both endpoint ids of a relation are non-null."""
    return F.col("fromid").isNotNull() & F.col("toid").isNotNull()


def initial_change_order(order_by: Sequence[str] = CHANGE_ORDER) -> dict[str, Column]:
    """Return null timestamp and sequence columns, so that initial snapshot rows sort before every change."""
    time_column, sequence_column = order_by
    return {
        time_column: F.lit(None).cast("timestamp"),
        sequence_column: F.lit(None).cast("bigint"),
    }


def get_latest_person_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each non-null id."""
    return max_row_per_key(changes.where(F.col("id").isNotNull()), ["id"], CHANGE_ORDER)


def delivery_report(
    feed: DataFrame, late_seconds: int = LATE_THRESHOLD_SECONDS
) -> DataFrame:
    """Report a feed's distinct changes, duplicates and delivery delays per UTC arrival date."""
    delay = seconds_between(F.col("changed_at"), F.col("arrived_at"))
    return (
        feed.groupBy(*CHANGE_ORDER, "arrived_at")
        .count()
        .groupBy(utc_date(F.col("arrived_at")).alias("arrival_date"))
        .agg(
            F.count("*").alias("changes"),
            F.sum(F.col("count") - 1).alias("repeats"),
            F.count_if(delay < 0).alias("early"),
            F.count_if(delay > late_seconds).alias("late"),
            F.max(delay).alias("longest_delay_seconds"),
        )
    )


def merge_relations(relations: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes and return the remaining distinct edges, excluding rows with a null endpoint.

    ``origin`` is ``unchanged``, ``restated`` or ``added``, and ``changed_at`` is the time of the latest change.
    """
    last_change = F.col("last")
    combined = union_all(
        [
            relations.select(*RELATION_KEY, F.lit(True).alias("known")),
            changes.select(
                *RELATION_KEY,
                F.struct(*CHANGE_ORDER, is_delete().alias("deletes")).alias("last"),
            ),
        ]
    )
    by_edge = combined.where(has_both_endpoints()).groupBy(*RELATION_KEY)
    edges = by_edge.agg(F.max("known").alias("known"), F.max(last_change).alias("last"))
    origin = (
        F.when(last_change.isNull(), "unchanged")
        .when(F.col("known"), "restated")
        .otherwise("added")
    )
    active_edges = edges.where(last_change.isNull() | ~last_change["deletes"])
    return active_edges.select(*RELATION_KEY, origin.alias("origin"), "last.changed_at")


def validity_periods(
    persons: DataFrame,
    changes: DataFrame,
    tracked_columns: Sequence[str] = ("name", "age"),
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which an id exists with the same tracked values.

    ``valid_from`` is null for the initial state from ``persons``, and ``valid_to`` is null for the current period.
    """
    state = F.struct(*tracked_columns)
    events = union_all(
        [
            changes.select(
                "id", *CHANGE_ORDER, F.when(~is_delete(), state).alias("state")
            ),
            persons.select("id", state.alias("state")),
        ]
    )
    states = max_row_per_key(
        events.where(F.col("id").isNotNull()), ["id", "changed_at"], ["change_id"]
    )
    states = add_window_columns(
        states.drop("change_id"),
        ["id"],
        ["changed_at"],
        last_before={"before": F.struct("state")},
    )
    transitions = states.where(~F.col("state").eqNullSafe(F.col("before.state"))).drop(
        "before"
    )
    periods = add_window_columns(
        transitions,
        ["id"],
        ["changed_at"],
        first_after={"valid_to": F.col("changed_at")},
    )
    non_deleted = periods.where(F.col("state").isNotNull())
    return non_deleted.select(
        "id", F.col("changed_at").alias("valid_from"), "valid_to", "state.*"
    )


def resolve_edge_keys_as_of(
    relation_changes: DataFrame, persons: DataFrame, person_changes: DataFrame
) -> DataFrame:
    """Return both endpoints' partition keys as of each edge change, and whether both endpoints existed then.

    This as-of join uses a union and a window: each endpoint becomes a lookup row in its person's timeline and takes
    the latest preceding state. This avoids a many-to-many join between a person's edge changes and their own changes.
    """
    state = F.struct(
        (~is_delete()).alias("present"),
        F.when(~is_delete(), F.col("name")).alias("name"),
    )
    states = (
        union_all(
            [
                person_changes.select("id", "name", *CHANGE_ORDER, "op").distinct(),
                persons.groupBy("id").agg(F.max("name").alias("name")),
            ]
        )
        .where(F.col("id").isNotNull())
        .select("id", *CHANGE_ORDER, state.alias("state"))
    )
    endpoints = F.posexplode(F.array("fromid", "toid")).alias("end", "id")
    lookups = (
        relation_changes.select(*CHANGE_ORDER, "fromid", "toid")
        .distinct()
        .select(*CHANGE_ORDER, endpoints)
    )
    # State rows have a null "end", so they sort before lookup rows with the same timestamp.
    order_by = ["changed_at", "end", "change_id"]
    resolved = add_window_columns(
        union_all([states, lookups]),
        ["id"],
        order_by,
        last_before={"found": F.col("state")},
    )
    endpoint_index = F.col("end")
    matched_state = F.col("found")
    return (
        resolved.where(endpoint_index.isNotNull())
        .groupBy("change_id")
        .agg(
            F.max(F.when(endpoint_index == 0, matched_state["name"])).alias("name"),
            F.max(F.when(endpoint_index == 1, matched_state["name"])).alias(
                SINK_PARTITION
            ),
            F.bool_and(matched_state["present"].eqNullSafe(True)).alias("routable"),
        )
    )
