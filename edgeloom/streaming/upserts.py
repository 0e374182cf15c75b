"""A merge-on-read table that appends streaming upserts and deletes and compacts them periodically."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.keyed import max_row_per_key
from edgeloom.sources.tables import TransactionId, Table

LIVE_COLUMN = "_live"
# Compaction threshold. A lower value makes reads cheaper and writes more expensive.
MAX_WRITES = 32


@dataclass(frozen=True)
class UpsertTable:
    """Appends batches as row versions and resolves the latest version per key, by ``order``, on read.

    A version with ``_live`` set to false is a tombstone. Tombstones are retained so that a late-arriving older change
    cannot restore a deleted key. After ``MAX_WRITES`` batches, the versions are compacted into a single write.
    """

    table: Table
    key: Sequence[str]
    order: Sequence[str]

    def __post_init__(self) -> None:
        if not self.table.latest().snapshots:
            raise ValueError(
                f"{self.table.path} holds versions and not rows, so it must be a table with snapshots"
            )

    def apply(
        self, batch_df: DataFrame, transaction_id: TransactionId | None = None
    ) -> None:
        """Write a batch of row versions. If there is no ``_live`` column, all rows are treated as upserts."""
        batch_df = (
            batch_df
            if LIVE_COLUMN in batch_df.columns
            else batch_df.withColumn(LIVE_COLUMN, F.lit(True))
        )
        if len(self.table.latest().folders) < MAX_WRITES:
            self.table.append(batch_df, transaction_id)
        else:
            self.table.replace(
                self._newest(self.table.read().unionByName(batch_df)), transaction_id
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._live(self.table.read())

    def read_keys(self, keys: Sequence[Any]) -> DataFrame:
        """Return the current rows for the given partition key values. The partition key must be part of ``key``."""
        return self._live(self.table.read_keys(keys))

    def versions_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the latest version, including tombstones, of each key matching ``lookup_df`` on all its columns."""
        return self._newest(self.table.read_for(lookup_df))

    def _newest(self, versions: DataFrame) -> DataFrame:
        return max_row_per_key(versions, self.key, [*self.order, LIVE_COLUMN])

    def _live(self, versions: DataFrame) -> DataFrame:
        return self._newest(versions).where(LIVE_COLUMN).drop(LIVE_COLUMN)
