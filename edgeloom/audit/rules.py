"""Composable rules over JSON settings that compile to a single Spark predicate.

Conditions always evaluate to true or false, never null, so every resource matches either a condition or its negation.
JSON null is treated as absent, and comparisons are case- and whitespace-sensitive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions import json_values as js

Condition = Callable[[Column], Column]

UNREADABLE = "unreadable"


def equals(path: str, expected: str) -> Condition:
    """Match if the field, cast to string, equals ``expected``. ``"false"`` matches both the boolean and the string."""
    return lambda settings: js.field_text(settings, path).eqNullSafe(expected)


def present(path: str) -> Condition:
    """Match if the field exists and is not null."""
    return lambda settings: js.field_text(settings, path).isNotNull()


def absent(path: str) -> Condition:
    """Match if the field is missing or null."""
    return negate(present(path))


def any_member(path: str, condition: Condition) -> Condition:
    """Match if the field is an array with at least one element that satisfies the condition."""
    return lambda settings: F.exists(
        js.list_field(settings, path), condition
    ).eqNullSafe(True)


def all_of(*conditions: Condition) -> Condition:
    """Combine conditions with logical AND."""
    return lambda settings: reduce(
        operator.and_, (condition(settings) for condition in conditions), F.lit(True)
    )


def any_of(*conditions: Condition) -> Condition:
    """Combine conditions with logical OR."""
    return lambda settings: reduce(
        operator.or_, (condition(settings) for condition in conditions), F.lit(False)
    )


def negate(condition: Condition) -> Condition:
    """Return the logical negation of a condition."""
    return lambda settings: ~condition(settings)


@dataclass(frozen=True)
class Rule:
    """An audit rule for the given resource ``types``, violated when a resource's settings match ``broken_when``."""

    name: str
    types: Sequence[str]
    broken_when: Condition

    @property
    def applies(self) -> Column:
        """Whether the rule applies to a row's resource type."""
        return F.col("type").isin(*self.types)

    def finding(self) -> Column:
        """Evaluate rows from :func:`with_settings` to the rule name if violated, ``unreadable``, or null otherwise."""
        settings = F.col("settings")
        return F.when(
            self.applies,
            F.when(settings.isNull(), UNREADABLE).when(
                self.broken_when(settings), self.name
            ),
        )


def with_settings(resources_df: DataFrame, rule: Rule | None = None) -> DataFrame:
    """Parse ``properties`` into ``settings``: an empty object for null input, and null if it is not a JSON object.

    If ``rule`` is given, rows it does not apply to are not parsed and get null settings.
    """
    properties_json = F.coalesce("properties", F.lit("{}"))
    return js.with_json_object(
        resources_df,
        "settings",
        F.when(rule.applies, properties_json) if rule else properties_json,
    )


def with_finding(resources_df: DataFrame, rule: Rule) -> DataFrame:
    """Evaluate the rule on every row and add the result as ``finding``."""
    return (
        with_settings(resources_df, rule)
        .withColumn("finding", rule.finding())
        .drop("settings")
    )


def violations(resources_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per resource and violated ``rule``. All rules share a single scan and JSON parse."""
    in_scope_df = resources_df.where(
        F.col("type").isin(
            sorted({type_name for rule in rules for type_name in rule.types})
        )
    )
    findings = F.array_distinct(
        F.array(*(rule.finding() for rule in rules)).cast("array<string>")
    )
    findings_df = with_settings(in_scope_df).withColumn("rule", F.explode(findings))
    return findings_df.where(F.col("rule").isNotNull()).drop("settings")
