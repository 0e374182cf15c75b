"""Streaming alerts for resources that violate a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from edgeloom.audit.reports import REQUEST_ORDER
from edgeloom.audit.rules import Rule, with_finding
from edgeloom.operators.changes import initial_change_order
from edgeloom.operators.keyed import lookup_join
from edgeloom.scratch import Scratch
from edgeloom.sources.tables import TransactionId
from edgeloom.streaming.job import SEED_TRANSACTION, StreamJob
from edgeloom.streaming.upserts import LIVE_COLUMN, UpsertTable


class RuleAlerts(StreamJob):
    """Raises and clears ``alerts`` after each batch of requests, seeded with the findings in an inventory.

    A streaming aggregation keeps each resource's latest request in Spark's state store and pre-aggregates hot keys
    before the shuffle. An alert has ``is_new`` set unless the inventory had the same ``verdict``.
    """

    def __init__(
        self, spark: SparkSession, path: str, resources: DataFrame, rule: Rule
    ):
        super().__init__(spark, path)
        self._rule = rule
        self._baseline = self._table("baseline", "resource_id")
        self.alerts = UpsertTable(self._table("alerts"), ["resource_id"], REQUEST_ORDER)

        findings = with_finding(resources, rule).where(F.col("finding").isNotNull())
        self._baseline.append(
            findings.select("id", "finding").toDF("resource_id", "verdict"),
            SEED_TRANSACTION,
        )
        initial_alerts = self._baseline.read().withColumns(
            initial_change_order(REQUEST_ORDER)
        )
        self.alerts.apply(
            initial_alerts.withColumn("is_new", F.lit(False)), SEED_TRANSACTION
        )

    def _writers(self, requests: DataFrame) -> list[DataStreamWriter]:
        request = F.struct(*REQUEST_ORDER, "finding")
        latest = (
            with_finding(requests, self._rule)
            .groupBy("resource_id")
            .agg(F.max(request).alias("latest"))
        )
        return [
            self._each_batch(
                latest.select("resource_id", "latest.*"),
                self._publish,
                output_mode="update",
            )
        ]

    def _publish(
        self, updates: DataFrame, txn: TransactionId, scratch: Scratch
    ) -> None:
        finding = F.col("finding")
        baseline = self._baseline.read_for(updates.select("resource_id"))
        alerts = lookup_join(updates, baseline, ["resource_id"]).select(
            "resource_id",
            finding.alias("verdict"),
            *REQUEST_ORDER,
            (~finding.eqNullSafe(F.col("verdict"))).alias("is_new"),
            finding.isNotNull().alias(LIVE_COLUMN),
        )
        self.alerts.apply(alerts, txn)
