"""Network compliance rules and reports for cloud resources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.audit.rules import (
    Rule,
    absent,
    all_of,
    any_member,
    any_of,
    equals,
    negate,
    present,
    with_settings,
)
from edgeloom.functions import json_values as js
from edgeloom.functions.addresses import address_range, count_covered_addresses

DATABASE = "database"

# Conditions that determine whether a database account is reachable from the public network.
PUBLIC_ACCESS = any_of(
    absent("publicNetworkAccess"), equals("publicNetworkAccess", "Enabled")
)
NETWORK_FILTER_DISABLED = any_of(
    absent("isVirtualNetworkFilterEnabled"),
    equals("isVirtualNetworkFilterEnabled", "false"),
)
HAS_IP_RULE = any_member("ipRules", present("ipAddressOrRange"))

# Baseline rules for restricting resource access to known subnets.
FIREWALL_BASELINE = (
    Rule(
        "network_filter",
        [DATABASE],
        negate(equals("isVirtualNetworkFilterEnabled", "true")),
    ),
    Rule(
        "subnet_rule",
        [DATABASE],
        negate(any_member("virtualNetworkRules", present("id"))),
    ),
    Rule(
        "default_deny",
        ["storage", "vault"],
        negate(equals("networkAcls.defaultAction", "Deny")),
    ),
    Rule(
        "subnet_rule",
        ["storage", "vault"],
        negate(any_member("networkAcls.virtualNetworkRules", present("id"))),
    ),
)


def exposure_rule(resource_type: str = DATABASE) -> Rule:
    """Build the ``exposed`` rule: public access is allowed, and either the network filter is off or an IP rule exists."""
    return Rule(
        "exposed",
        [resource_type],
        all_of(PUBLIC_ACCESS, any_of(NETWORK_FILTER_DISABLED, HAS_IP_RULE)),
    )


def explain_exposure(
    resources_df: DataFrame, resource_type: str = DATABASE
) -> DataFrame:
    """Add each resource's ``verdict`` and its three underlying flags, which are null if it was not evaluated."""
    rule = exposure_rule(resource_type)
    settings = F.col("settings")
    flags = {
        "public_access": PUBLIC_ACCESS,
        "filter_off": NETWORK_FILTER_DISABLED,
        "has_ip_rule": HAS_IP_RULE,
    }
    verdict = F.when(
        rule.applies, F.coalesce(rule.finding(), F.lit("compliant"))
    ).otherwise("not_applicable")
    is_evaluated = settings.isNotNull()
    output_columns = {
        "verdict": verdict,
        **{name: F.when(is_evaluated, flag(settings)) for name, flag in flags.items()},
    }
    return (
        with_settings(resources_df, rule).withColumns(output_columns).drop("settings")
    )


def ip_coverage(resources_df: DataFrame, resource_type: str = DATABASE) -> DataFrame:
    """Count the rules, malformed rules and distinct allowed addresses for each account with IP rules."""
    ip_rules = js.list_field(F.col("settings"), "ipRules")
    cidrs = F.array_compact(
        F.transform(
            ip_rules, lambda ip_rule: js.field_text(ip_rule, "ipAddressOrRange")
        )
    )
    accounts_df = with_settings(
        resources_df.where(F.col("type") == resource_type)
    ).where(HAS_IP_RULE(F.col("settings")))
    ranges = F.col("ranges")
    return accounts_df.select(
        "id", F.transform(cidrs, address_range).alias("ranges")
    ).select(
        "id",
        F.size(ranges).cast("bigint").alias("rules"),
        (F.size(ranges) - F.size(F.array_compact(ranges)))
        .cast("bigint")
        .alias("invalid_rules"),
        count_covered_addresses(ranges).alias("addresses"),
    )
