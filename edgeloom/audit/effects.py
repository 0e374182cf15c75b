"""Policy effects for rule violations, and their assignment to resource scopes."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.audit.rules import UNREADABLE, Rule, with_finding
from edgeloom.operators.keyed import lookup_join


class Effect(StrEnum):
    """Policy effects, ordered from least to most strict. The strictest is the default."""

    DISABLED = "Disabled"
    AUDIT = "Audit"
    DENY = "Deny"


def outcome(effect: Column, finding: Column) -> Column:
    """Return ``skipped`` if no effect is active, otherwise ``compliant``, ``unreadable``, ``flagged`` or ``denied``."""
    return (
        F.when(effect.isNull() | (effect == Effect.DISABLED.value), "skipped")
        .when(finding.isNull(), "compliant")
        .when(finding == UNREADABLE, UNREADABLE)
        .when(effect == Effect.AUDIT.value, "flagged")
        .otherwise("denied")
    )


def apply_effect(
    resources: DataFrame, rule: Rule, effect: Effect | str = Effect.DENY
) -> DataFrame:
    """Add the ``outcome`` of applying the rule to all resources with a single effect."""
    result = outcome(F.lit(Effect(effect).value), F.col("finding"))
    return with_finding(resources, rule).withColumn("outcome", result).drop("finding")


def apply_assignments(
    resources: DataFrame, rule: Rule, assignments: DataFrame
) -> DataFrame:
    """Return the ``assignments`` count, strictest ``effect`` and ``outcome`` for each resource the rule applies to.

    An assignment covers the resource at its ``scope_path`` and all its descendants.
    """
    findings = with_finding(resources.where(rule.applies), rule).select("id", "finding")
    resource_effects = (
        lookup_join(
            _explode_scopes(findings, "id"), _aggregate_by_scope(assignments), ["scope"]
        )
        .groupBy("id", "finding")
        .agg(
            F.coalesce(F.sum("assignments"), F.lit(0)).alias("assignments"),
            _effect_from_strictness(F.max("strictness")).alias("effect"),
        )
    )
    return resource_effects.withColumn(
        "outcome", outcome(F.col("effect"), F.col("finding"))
    ).drop("finding")


def review_assignments(
    resources: DataFrame, rule: Rule, assignments: DataFrame
) -> DataFrame:
    """Return each assignment's ``effect``, the number of ``resources`` it covers, and its ``status``.

    The status is ``unused`` if it covers no resources, ``overridden`` if a stricter assignment covers its entire scope,
    and ``in_force`` otherwise.
    """
    resource_counts = (
        _explode_scopes(resources.where(rule.applies), "id")
        .groupBy("scope")
        .agg(F.count("*").alias("resources"))
    )
    assigned_strictness = assignments.select(
        "assignment_id", "scope_path", _strictness().alias("own")
    )
    effective_strictness = lookup_join(
        _explode_scopes(assigned_strictness, "scope_path"),
        _aggregate_by_scope(assignments),
        ["scope"],
    )
    effective_strictness = effective_strictness.groupBy(
        assigned_strictness.columns
    ).agg(F.max("strictness").alias("strictest"))
    is_overridden = F.col("strictest") > F.col("own")
    return lookup_join(
        effective_strictness, resource_counts, {"scope_path": "scope"}
    ).select(
        "assignment_id",
        "scope_path",
        _effect_from_strictness(F.col("own")).alias("effect"),
        F.coalesce("resources", F.lit(0)).alias("resources"),
        F.when(F.isnull("resources"), "unused")
        .when(is_overridden, "overridden")
        .otherwise("in_force")
        .alias("status"),
    )


def _explode_scopes(df: DataFrame, path_col: str) -> DataFrame:
    """Explode each path into a ``scope`` row for itself and each ancestor, turning a prefix match into an equi-join."""
    exploded = df.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.size(F.split(path_col, "/"))))
    )
    return exploded.withColumn(
        "scope", F.expr(f"substring_index({path_col}, '/', depth)")
    ).drop("depth")


def _aggregate_by_scope(assignments: DataFrame) -> DataFrame:
    scopes = assignments.groupBy(F.col("scope_path").alias("scope"))
    return scopes.agg(
        F.count("*").alias("assignments"), F.max(_strictness()).alias("strictness")
    )


def _strictness() -> Column:
    """Return the 1-based position of ``effect`` in :class:`Effect`. Null or unknown effects use the default."""
    position = F.array_position(
        F.lit([effect.value for effect in Effect]), F.col("effect")
    )
    return F.when(position > 0, position).otherwise(len(Effect)).cast("int")


def _effect_from_strictness(strictness: Column) -> Column:
    return F.try_element_at(F.lit([effect.value for effect in Effect]), strictness)
