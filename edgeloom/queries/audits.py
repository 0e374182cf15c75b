"""Network audits of the resource inventory and resource change requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.audit import effects, network, reports, rules
from edgeloom.operators.keyed import union_all
from edgeloom.plans.admission import split_requests
from edgeloom.queries.inputs import table
from edgeloom.scratch import new_folder


def network_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each resource is a database exposed to the public network, and why."""
    exposure_df = network.explain_exposure(table(spark, data_dir, "resources"))
    return exposure_df.select(
        "id", "verdict", "public_access", "filter_off", "has_ip_rule"
    )


def network_exposure_deny(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deny requests that would expose a database, then read back and union the outputs of all decisions."""
    requests = table(spark, data_dir, "resource_requests")
    requests_by_decision = split_requests(
        requests, network.exposure_rule(), new_folder(spark, "decisions")
    )
    return union_all(
        df.select(
            "request_id",
            "resource_id",
            "requested_at",
            F.lit(decision).alias("decision"),
        )
        for decision, df in requests_by_decision.items()
    )


def policy_effects_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the exposure rule for each database using the strictest effect assigned to its scopes."""
    resources = table(spark, data_dir, "resources")
    assignments = table(spark, data_dir, "policy_assignments")
    return effects.apply_assignments(resources, network.exposure_rule(), assignments)


def policy_assignment_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each assignment of the exposure rule as in force, unused or overridden."""
    resources = table(spark, data_dir, "resources")
    assignments = table(spark, data_dir, "policy_assignments")
    return effects.review_assignments(resources, network.exposure_rule(), assignments)


def firewall_baseline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List firewall baseline violations for databases, storage accounts and vaults."""
    return rules.violations(
        table(spark, data_dir, "resources"), network.FIREWALL_BASELINE
    ).select("id", "rule", "type")


def compliance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate database exposure per resource group, per subscription and overall."""
    totals = reports.rollup(
        table(spark, data_dir, "resources"), network.exposure_rule()
    )
    return totals.withColumnsRenamed(
        {"covered": "databases", "broken": "exposed", "broken_share": "exposed_share"}
    )


def ip_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct allowed addresses and the malformed IP rules for each database."""
    return network.ip_coverage(table(spark, data_dir, "resources"))


def exposure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each database would have been exposed if every request had been accepted."""
    return reports.violation_periods(
        table(spark, data_dir, "resource_requests"), network.exposure_rule()
    )
