"""IPv4 ranges in CIDR notation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_PREFIX_LENGTH = "0?(?:3[0-2]|[0-2]?[0-9])"
_RANGE = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}(?:/{_PREFIX_LENGTH})?\z"


def address_range(text: Column) -> Column:
    """Parse ``a.b.c.d[/n]`` into a half-open integer range ``(start, stop)``, or null if malformed."""
    parts = F.split(F.concat(text, F.lit("/32")), "[./]").cast("array<bigint>")
    address = F.aggregate(
        F.slice(parts, 1, 4),
        F.lit(0).cast("bigint"),
        lambda acc, octet: acc * 256 + octet,
    )
    size = F.pow(2, 32 - parts[4]).cast("bigint")
    start = address.bitwiseAND(-size)
    return F.when(
        text.rlike(_RANGE), F.struct(start.alias("start"), (start + size).alias("stop"))
    )


def count_covered_addresses(ranges: Column) -> Column:
    """Count the distinct addresses in an array of ranges, ignoring null elements."""

    def merge_range(acc: Column, next_range: Column) -> Column:
        stop = F.greatest(acc["stop"], next_range["stop"])
        added_count = stop - F.greatest(acc["stop"], next_range["start"])
        return F.struct((acc["total"] + added_count).alias("total"), stop.alias("stop"))

    zero = F.lit(0).cast("bigint")
    initial_state = F.struct(zero.alias("total"), zero.alias("stop"))
    return F.aggregate(
        F.sort_array(F.array_compact(ranges)), initial_state, merge_range
    )["total"]
