"""Parsing rules for delimited text, implemented as column expressions.

A field is either unquoted (containing no delimiter or quote) or fully quoted. Inside quotes, the escape character
escapes a quote or itself and is otherwise literal. An empty field is null if unquoted and the empty string if quoted.

Spark's CSV reader silently repairs malformed quoting and applies one file's header to all files, so it can neither
match columns by name nor identify malformed records. All patterns here are possessive: they run in linear time and
constant stack space on fields of any length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Dialect:
    """Format options for a set of delimited files.

    The first ``skip_lines`` lines of each file are ignored regardless of content. With ``multiline``, a line ending
    inside quotes is part of the value. For files that escape quotes by doubling them, set ``escape`` to the quote.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = "\\"
    skip_lines: int = 0
    multiline: bool = False

    def __post_init__(self):
        special_chars = (self.delimiter, self.quote, self.escape)
        if any(
            len(char) != 1 or not char.isascii() or char in "\r\n"
            for char in special_chars
        ):
            raise ValueError(
                "delimiter, quote and escape must be single ASCII characters, and not line ends"
            )
        if self.delimiter in (self.quote, self.escape):
            raise ValueError("the delimiter must differ from the quote and the escape")
        if self.skip_lines < 0:
            raise ValueError("skip_lines can't be negative")

    @property
    def _opened(self) -> str:
        """Regex matching a quoted field up to, but excluding, its closing quote."""
        quote = re.escape(self.quote)
        escape = re.escape(self.escape)
        plain = f"[^{quote}{escape}]*+"
        escaped = escape + (quote if escape == quote else ".")
        return f"{quote}{plain}(?:{escaped}{plain})*+"

    def _field(self, excluded_chars: str = "") -> str:
        """Build a regex matching a field with none of ``excluded_chars`` outside quotes."""
        quote = re.escape(self.quote)
        return f"(?>{self._opened}{quote}|[^{re.escape(self.delimiter)}{quote}{excluded_chars}]*+)"

    @property
    def header_pattern(self) -> str:
        """Regex matching any file from its start through the header's line ending. Group 1 captures the header.

        Behaves the same in Java and Python. For a malformed multiline header, only its first line is captured.
        """
        field, line = self._field(r"\n"), r"[^\n]*+"
        header = (
            rf"{field}(?:{re.escape(self.delimiter)}{field})*+\r?(?![^\n])|{line}"
            if self.multiline
            else line
        )
        skipped = rf"(?:{line}\n?){{0,{self.skip_lines}}}+"
        return rf"(?s)\A(?:{_BYTE_ORDER_MARK})?+{skipped}(?:\r?\n)*+({header})\n?"

    @property
    def unfinished(self) -> str | None:
        """Regex matching a possibly incomplete record with valid quoting so far, or None unless ``multiline``."""
        field = self._field(r"\n")
        escape = re.escape(self.escape)
        pattern = rf"(?s)(?:{field}{re.escape(self.delimiter)})*+(?:{self._opened}{escape}?|{field}\r?)"
        return pattern if self.multiline else None

    def is_well_quoted(self, record: Column, fields: Column | None = None) -> Column:
        """Check whether every field is unquoted or fully quoted. Pass ``fields`` if the record is already split."""
        return (
            F.array_join(
                self.split(record) if fields is None else fields, self.delimiter
            )
            == record
        )

    def split(self, record: Column) -> Column:
        """Split a record into raw fields, stopping before the first field with malformed quoting."""
        delimiter = re.escape(self.delimiter)
        terminated = F.concat(record, F.lit(self.delimiter))
        quote_aware_split = F.regexp_extract_all(
            terminated, F.lit(rf"(?s)\G({self._field()}){delimiter}"), 1
        )
        return F.when(record.contains(self.quote), quote_aware_split).otherwise(
            F.split(record, delimiter)
        )

    def value(self, field: Column) -> Column:
        """Unquote and unescape a raw field. An unquoted empty field becomes null."""
        inner = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.when(
            inner.contains(self.escape), F.regexp_replace(inner, self._shielded, "$1")
        ).otherwise(inner)
        return F.when(field.startswith(self.quote), unescaped).when(field != "", field)

    def names(self, header: Column) -> Column:
        """Parse a header into column names; null if it is missing, malformed, or has empty or duplicate names."""
        names = F.transform(
            self.split(header), lambda field: F.coalesce(self.value(field), F.lit(""))
        )
        has_valid_names = F.size(F.array_remove(F.array_distinct(names), "")) == F.size(
            names
        )
        return F.when(self.is_well_quoted(header) & has_valid_names, names)

    def count_quotes(self, line: Column) -> Column:
        """Count the unescaped quotes in a line, i.e. those that open or close a field."""
        return F.regexp_count(
            F.regexp_replace(line, self._shielded, ""), F.lit(re.escape(self.quote))
        )

    @property
    def _shielded(self) -> str:
        """Regex matching an escape sequence. Group 1 captures the escaped character."""
        escape = re.escape(self.escape)
        return f"{escape}([{re.escape(self.quote)}{escape}])"


DEFAULT_DIALECT = Dialect()
