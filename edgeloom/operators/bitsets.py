"""Integer bitsets for testing membership without shuffling the input rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.keyed import lookup_join
from edgeloom.scratch import Scratch

# Broadcast threshold, in 64-bit words. Larger bitsets use a regular join.
MAX_BROADCAST_WORDS = 2_000_000


@dataclass(frozen=True)
class BitSet:
    """A materialized bitset with one bit per integer. Each row holds a word covering 64 consecutive integers."""

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, value: Column, scratch: Scratch) -> BitSet:
        """Build a bitset from the values of a ``bigint`` column."""
        words, num_words = scratch.count(
            df.groupBy(_word(value)).agg(F.bit_or(_bit_mask(value)).alias("_bits"))
        )
        return cls(F.broadcast(words) if num_words <= MAX_BROADCAST_WORDS else words)

    def mark(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row's value is in the set."""
        joined = lookup_join(df.select("*", _word(value)), self.words, ["_word"])
        is_set = F.coalesce(
            F.col("_bits").bitwiseAND(_bit_mask(value)) != 0, F.lit(False)
        )
        return joined.withColumn(output_column, is_set).drop("_word", "_bits")

    def select(self, df: DataFrame, value: Column) -> DataFrame:
        """Return the rows whose value is in the set."""
        return self.mark(df, value, "_is_set").where("_is_set").drop("_is_set")


def _word(value: Column) -> Column:
    return F.shiftright(value, 6).alias("_word")


def _bit_mask(value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
