"""Reports that aggregate a rule's findings across the organisation and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.audit.rules import UNREADABLE, Rule, with_finding
from edgeloom.operators.keyed import union_all
from edgeloom.operators.ordered import add_window_columns

REQUEST_ORDER = ("requested_at", "request_id")


def rollup(resources_df: DataFrame, rule: Rule) -> DataFrame:
    """Count ``covered``, ``broken`` and ``unreadable`` resources per resource group, per subscription and overall.

    ``broken_share`` excludes unreadable resources. The grand total row is returned even if no resource is covered.
    """
    finding = F.col("finding")
    group_columns = ("subscription", "resource_group")
    counts = {
        "covered": F.count("*"),
        "broken": F.count_if(finding == rule.name),
        "unreadable": F.count_if(finding == UNREADABLE),
    }
    level = (
        F.when(F.grouping_id() == 0, "group")
        .when(F.grouping_id() == 1, "subscription")
        .otherwise("all")
    )
    rollup_df = (
        with_finding(resources_df.where(rule.applies), rule)
        .rollup(*group_columns)
        .agg(
            level.alias("level"), *(count.alias(name) for name, count in counts.items())
        )
    )
    default_total_df = resources_df.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("level")
    )
    return (
        union_all([rollup_df, default_total_df])
        .groupBy("level", *group_columns)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts))
        .withColumn(
            "broken_share",
            F.try_divide("broken", F.col("covered") - F.col("unreadable")),
        )
    )


def violation_periods(requests_df: DataFrame, rule: Rule) -> DataFrame:
    """Return one row per run of consecutive non-compliant requests for a resource, skipping unreadable requests.

    Violations are grouped into periods by the next compliant request, which closes the period (gaps and islands).
    """
    finding = F.col("finding")
    request = F.struct(*REQUEST_ORDER)
    evaluated_df = with_finding(requests_df, rule).where(
        ~finding.eqNullSafe(UNREADABLE)
    )
    history_df = add_window_columns(
        evaluated_df.select("resource_id", *REQUEST_ORDER, finding).distinct(),
        ["resource_id"],
        REQUEST_ORDER,
        first_after={"closer": F.when(finding.isNull(), request)},
    )
    periods_df = (
        history_df.where(finding.isNotNull())
        .groupBy("resource_id", "closer")
        .agg(F.min(request).alias("opener"), F.count("*").alias("requests"))
    )
    return periods_df.select(
        F.col("opener.request_id").alias("opened_by"),
        "resource_id",
        F.col("opener.requested_at").alias("opened_at"),
        F.col("closer.requested_at").alias("closed_at"),
        "requests",
    )
