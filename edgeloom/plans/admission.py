"""Admission control: accept or deny requests to create or replace resources."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.audit.effects import Effect, apply_effect
from edgeloom.audit.rules import UNREADABLE, Rule
from edgeloom.concurrency import run_concurrently
from edgeloom.sources.tables import write_table

DECISIONS = ("accepted", "denied", UNREADABLE)


def split_requests(
    requests: DataFrame,
    rule: Rule,
    output_path: str,
    effect: Effect | str = Effect.DENY,
) -> dict[str, DataFrame]:
    """Write each distinct request in full to exactly one of the tables ``accepted``, ``denied`` and ``unreadable``.

    Rows keep their ``outcome``, which identifies requests that are accepted but ``flagged`` under Audit.
    Returns the written tables, keyed by decision.
    """
    outcome = F.col("outcome")
    decision = F.when(outcome.isin(*DECISIONS), outcome).otherwise("accepted")
    # Each decision depends only on its own row, so recomputing a lost cache partition gives the same result.
    results = apply_effect(requests.distinct(), rule, effect).persist()
    try:
        writes = (
            partial(
                write_table, results.where(decision == name), f"{output_path}/{name}"
            )
            for name in DECISIONS
        )
        return dict(
            zip(
                DECISIONS, run_concurrently(requests.sparkSession, *writes), strict=True
            )
        )
    finally:
        results.unpersist()
