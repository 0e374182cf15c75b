"""Credential detection and redaction using only Spark SQL functions, with no shuffle.

Known secret formats are matched by regex. Unknown formats are detected by entropy: each long run of key characters is
scanned, per character class, for a window of high Shannon entropy. An allow-list filters out false positives.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.arrays import bind, record, prefix_scan
from edgeloom.functions.values import column


@dataclass(frozen=True)
class SecretPattern:
    """Detection rule for a known secret format. ``pattern`` is a Java regex that must not match the empty string."""

    kind: str
    pattern: str
    # Optional post-filter: a match is kept only if this regex is found within it.
    confirm: str | None = None
    # Optional pre-filter: every match must contain one of these substrings, so texts without any are skipped.
    hints: tuple[str, ...] = ()


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and the minimum entropy, in bits, at which a window of its characters is flagged."""

    alphabet: str
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        confirm=r"""\A[^:=]*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
        hints=(":", "="),
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
# About 95% of random 20-character windows reach these thresholds, and a longer key has many windows that could.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits, 3.5),
    CharacterClass(string.ascii_lowercase + string.digits, 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 3.8),
)
# Strings that fully match one of these regexes are exempt from entropy detection.
ALLOW_LIST = (
    r"(?:[A-Z]?[a-z]{2,}+|[0-9]{1,8}+(?![0-9a-z])|[+/_-])++",  # words, identifiers and paths
    r"[A-Z_-]++",  # constants and uppercase words
    r"[0-9+/_-]++",  # numbers and dates
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"sha(?:1|256|384|512)-.*",  # integrity digests
    r".*(?i:example|placeholder|abcdefgh|01234567).*",  # sample keys and alphabets
)
ENTROPY_KIND = "entropy"

_MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string>>"
# Sums of c * log2(c) use fixed-point arithmetic to avoid floating-point drift over a long run.
_FIXED_POINT_SCALE = 1 << 30
_PAGE_CHARS = 512


@dataclass(frozen=True)
class SecretScanner:
    """Configurable regex and entropy secret detector. The allow-list applies only to entropy matches."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    window: int = 20

    def spans(self, text: Column) -> Column:
        """Return an array of each secret's ``kind``, ``start`` and exclusive ``end`` (zero-based code point offsets).

        Each pattern yields its leftmost non-overlapping matches; spans of different kinds may overlap. Spans are
        sorted by start, then by pattern order, with entropy matches last. Null and empty texts return an empty
        array. Texts are scanned in full regardless of length.
        """
        text = F.coalesce(text, F.lit(""))
        kinds = [*(rule.kind for rule in self.shapes), ENTROPY_KIND]
        matches = [
            *(_match_secret_pattern(text, rule) for rule in self.shapes),
            self._random_runs(text),
        ]

        def tag_matches(rank: int) -> Column:
            return F.transform(
                matches[rank],
                lambda match: record(
                    start=match.start, rank=F.lit(rank), end=match.end
                ),
            )

        ordered = F.sort_array(F.concat(*map(tag_matches, range(len(matches)))))
        return F.transform(
            ordered,
            lambda span: record(
                kind=F.lit(kinds)[span.rank], start=span.start, end=span.end
            ),
        )

    def _random_runs(self, text: Column) -> Column:
        """Return the ``start`` and ``end`` of single-class runs with a high-entropy window, unless allow-listed."""
        if not self.classes:
            return F.array().cast(_MATCHES_SCHEMA)

        def scan_class(candidate: Column, charset: CharacterClass) -> Column:
            def is_secret(run: Column) -> Column:
                # Overlapping pages cover every window, bound memory use, and allow an early exit on the first match.
                page_regex = f"(?=(.{{{self.window},{self.window + _PAGE_CHARS - 1}}})).{{1,{_PAGE_CHARS}}}"
                pages = F.regexp_extract_all(run.value, F.lit(page_regex), 1)
                has_high_entropy = F.exists(
                    pages,
                    lambda page: peak_entropy(page, charset.alphabet, self.window)
                    >= charset.min_entropy,
                )
                return ~self._is_allowed(run.value) & has_high_entropy

            runs = F.filter(
                _find_regex_matches(candidate.value, self._run_of(charset.alphabet)),
                is_secret,
            )
            offset = candidate.start
            return F.transform(
                runs, lambda run: record(start=offset + run.start, end=offset + run.end)
            )

        def scan_all_classes(candidate: Column) -> Column:
            return F.array_distinct(
                F.concat(*(scan_class(candidate, charset) for charset in self.classes))
            )

        candidates = _find_regex_matches(
            text, self._run_of("".join(charset.alphabet for charset in self.classes))
        )
        return F.flatten(
            F.transform(
                F.filter(candidates, lambda match: ~self._is_allowed(match.value)),
                scan_all_classes,
            )
        )

    def _run_of(self, alphabet: str) -> str:
        char_regex = _alphabet_regex(alphabet)
        return f"(?<!{char_regex}){char_regex}{{{self.window},}}"

    def _is_allowed(self, value: Column) -> Column:
        return value.rlike(
            r"\A(?:"
            + "|".join(f"(?:{pattern})" for pattern in self.allow_list)
            + r")\z"
        )


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and secret ``spans`` of every row, including duplicates. See :meth:`SecretScanner.spans`."""
    return docs.select(
        column(id_column),
        (scanner or SecretScanner()).spans(column(text_column)).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    *,
    placeholder: str = "[REDACTED]",
    text_column: str = "text",
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging adjacent and overlapping spans.

    All rows are returned. Null texts and texts without secrets are unchanged.
    """
    text = column(text_column)

    def redact(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0,
            F.array_join(_text_outside_spans(text, spans), placeholder),
        ).otherwise(text)

    return docs.withColumn(
        text_column, bind((scanner or SecretScanner()).spans(text), redact)
    )


def peak_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, over a sliding window of ``window`` characters.

    ``run`` must be at least one window long. A window's entropy is log2(w) - sum(c * log2(c)) / w over its character
    counts c. Each step changes only two counts, so the sum is updated incrementally.
    """
    terms = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(window + 2)
    ]
    # deltas[c] is the increase in the sum when a count goes from c to c + 1.
    deltas = F.array(
        *(
            F.lit(curr - prev).cast("bigint")
            for prev, curr in zip(terms, terms[1:], strict=False)
        )
    )

    def find_min_sum(symbols: Column) -> Column:
        def slide_window(state: Column, pos: Column) -> Column:
            incoming = symbols[pos]
            outgoing = F.get(symbols, pos - window)
            same_symbol = incoming.eqNullSafe(outgoing).cast("int")
            decrement = F.when(
                pos >= window, deltas[state.counts[outgoing] - 1]
            ).otherwise(0)

            def update_count(count: Column, symbol: Column) -> Column:
                return (
                    count
                    + (symbol == incoming).cast("int")
                    - symbol.eqNullSafe(outgoing).cast("int")
                )

            return record(
                counts=F.transform(state.counts, update_count),
                total=state.total
                - decrement
                + deltas[state.counts[incoming] - same_symbol],
                least=F.when(pos >= window, F.least(state.least, state.total)),
            )

        null_sum = F.lit(None).cast("bigint")
        initial = record(
            counts=F.array_repeat(F.lit(0), len(alphabet)),
            total=F.lit(0).cast("bigint"),
            least=null_sum,
        )
        positions = F.sequence(F.lit(0), F.size(symbols) - 1)
        return F.aggregate(
            positions,
            initial,
            slide_window,
            lambda state: F.least(state.least, state.total),
        )

    symbols = F.transform(
        F.split(run, ""), lambda character: F.position(character, F.lit(alphabet)) - 1
    )
    return math.log2(window) - bind(symbols, find_min_sum) / float(
        _FIXED_POINT_SCALE * window
    )


def _alphabet_regex(alphabet: str) -> str:
    """Build a regex character class matching any one character of ``alphabet``."""
    return "[" + "".join(map(re.escape, sorted(set(alphabet)))) + "]"


def _match_secret_pattern(text: Column, rule: SecretPattern) -> Column:
    matches = _find_regex_matches(text, rule.pattern)
    if rule.confirm:
        matches = F.filter(matches, lambda match: match.value.rlike(rule.confirm))
    if not rule.hints:
        return matches
    return F.when(
        reduce(operator.or_, map(text.contains, rule.hints)), matches
    ).otherwise(F.array().cast(_MATCHES_SCHEMA))


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end`` and ``value``. Offsets are prefix sums of the match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        matches = F.zip_with(
            values,
            ends,
            lambda value, end: record(
                start=end - F.length(value), end=end, value=value
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after sorted spans, merging adjacent and overlapping spans."""
    gap_starts = F.concat(F.array(F.lit(0)), prefix_scan(spans.end, F.greatest))
    gap_ends = F.concat(spans.start, F.array(F.length(text)))
    gaps = F.zip_with(
        gap_starts, gap_ends, lambda start, end: record(start=start, size=end - start)
    )
    gaps = F.filter(
        gaps, lambda gap, i: (gap.size > 0) | (i == 0) | (i == F.size(spans))
    )

    # Spark resolves a character offset by scanning from the start of the string, so slice short pages to keep it cheap.
    def extract_gap(pages: Column, gap: Column) -> Column:
        first_page = F.floor(gap.start / _PAGE_CHARS) + 1
        num_pages = F.floor(gap.size / _PAGE_CHARS) + 2
        page_text = F.array_join(
            F.slice(pages, first_page.cast("int"), num_pages.cast("int")), ""
        )
        return page_text.substr(gap.start % _PAGE_CHARS + 1, gap.size)

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return bind(
        pages,
        lambda bound_pages: F.transform(
            gaps, lambda gap: extract_gap(bound_pages, gap)
        ),
    )
