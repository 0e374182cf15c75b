"""Find exact and approximate matches of benchmark items in documents, using pigeonhole filtering.

If an item is split into k + 1 pieces and occurs with at most k edits, at least one piece occurs exactly. Tasks
therefore scan their documents for all pieces at once, and compute the edit distance only around the hits. There are
no false negatives, and document text is never shuffled.

Most hits are false positives. They are first checked against a *segment* of a few adjacent pieces that fits in a
machine word: by the same argument, some segment of g pieces has fewer than g edits (Navarro and Baeza-Yates, 1999).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, islice

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.values import column
from edgeloom.llm.edit_distance import (
    WORD_BITS,
    character_masks,
    substring_distance,
    substring_distances,
)
from edgeloom.llm.rows import exclude_ids
from edgeloom.llm.text import (
    TextNormalizer,
    to_code_points,
    decode,
    from_code_points,
    make_batch_udf,
    encode_utf8,
)
from edgeloom.operators.ordered import add_window_columns
from edgeloom.scratch import Scratch

_PIECES_PER_SEGMENT = 3
# Segments compare code points modulo this number. That can cause false positives, but never false negatives.
_ALPHABET_SIZE = 128
_CHARS_PER_BATCH = 1 << 20
_HITS_PER_BATCH = 1 << 13


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id, ``item_id`` and minimum edit ``distance`` for each benchmark item found in a document.

    ``benchmark`` has ``item_id`` and ``text``. Both sides are normalized to lower-case words joined by single spaces,
    and a match may differ by ``error_rate`` times the item's length. Items are sent to tasks in blocks of
    ``block_chars`` characters (plus at most one item), and each block costs one pass over the documents.

    Null and empty documents never match. Neither do null items or items shorter than ``min_chars``, which are not
    evidence of a leak. Texts are never truncated. Rows with a duplicate id, including null, are reported once with
    their minimum distance. If either input is empty, so is the result.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1")
    spark = docs.sparkSession
    result_scratch, block_matches = Scratch(spark), []
    with Scratch(spark) as scratch:
        # An item's number is its offset in the concatenation of all distinct texts, which also determines its block.
        texts = (
            benchmark.where(F.length("text") >= max(min_chars, 1))
            .select("text")
            .distinct()
        )
        numbered = add_window_columns(
            texts, [], ["text"], sum_before={"number": F.length("text")}
        )
        numbered, metrics = scratch.measure(numbered, last=F.max("number"))
        for block_start in range(0, (metrics["last"] or 0) + 1, block_chars):
            block = numbered.where(
                F.col("number").between(block_start, block_start + block_chars - 1)
            )
            items = dict(block.select("number", encode_utf8(F.col("text"))).collect())
            matcher = _BenchmarkMatcher(items, error_rate, min_chars)
            leaks = make_batch_udf(
                matcher, "array<struct<number: bigint, distance: int>>"
            )(encode_utf8(column(text_column)))
            matches = docs.select(column(id_column).alias("id"), F.inline_outer(leaks))
            block_matches.append(
                scratch.keep(matches.where(F.col("number").isNotNull()))
            )
        item_ids = (
            benchmark.select("item_id", "text")
            .distinct()
            .join(numbered, "text")
            .drop("text")
        )
        min_distances = (
            scratch.combined(block_matches)
            .join(item_ids, "number")
            .groupBy("id", "item_id")
            .agg(F.min("distance"))
        )
        return result_scratch.keep(min_distances.toDF(id_column, "item_id", "distance"))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Drop the rows of ``docs`` whose id is reported by :func:`find_leaks` with the same options."""
    return exclude_ids(
        docs,
        find_leaks(docs, benchmark, id_column=id_column, **options).select(
            column(id_column)
        ),
    )


class _BenchmarkMatcher:
    """Yields the (item number, distance) matches for each text in a batch. The index is built once per task."""

    def __init__(self, items: dict[int, bytes], error_rate: float, min_chars: int):
        self._items = items
        self._error_rate = error_rate
        self._min_chars = max(min_chars, 1)

    def __call__(self, texts: Iterable[bytes]) -> Iterator[list[tuple[int, int]]]:
        if self._index is None:
            yield from ([] for _ in texts)
            return
        batch, batch_chars = [], 0
        for text in _normalize_texts(texts):
            batch.append(text)
            batch_chars += len(text)
            if batch_chars >= _CHARS_PER_BATCH:
                yield from self._index.search(batch)
                batch, batch_chars = [], 0
        yield from self._index.search(batch)

    @cached_property
    def _index(self) -> _PieceIndex | None:
        numbered = zip(self._items, _normalize_texts(self._items.values()), strict=True)
        patterns = {
            number: text for number, text in numbered if len(text) >= self._min_chars
        }
        return _PieceIndex(patterns, self._error_rate) if patterns else None


def _normalize_texts(texts: Iterable[bytes]) -> Iterator[str]:
    normalizer = TextNormalizer()
    return (from_code_points(normalizer.words(decode(text))[1:-1]) for text in texts)


class _PieceIndex:
    """Aho-Corasick index over the pieces of a block of items, mapping each piece to its segments and items."""

    def __init__(self, patterns: dict[int, str], error_rate: float):
        self._patterns = patterns
        self._budgets = {
            number: int(len(pattern) * error_rate)
            for number, pattern in patterns.items()
        }
        postings = defaultdict(list)
        segments = []
        masks = []
        for number, pattern in patterns.items():
            for bounds in _split_into_pieces(len(pattern), self._budgets[number] + 1):
                for start, end in zip(bounds, bounds[1:], strict=False):
                    postings[pattern[start:end]].append(
                        (len(segments), end - bounds[0])
                    )
                segment = pattern[bounds[0] : bounds[-1]][:WORD_BITS]
                segments.append((number, bounds[0], len(segment), len(bounds) - 2))
                masks.append(np.zeros(_ALPHABET_SIZE, np.uint64))
                for character, mask in character_masks(segment).items():
                    masks[-1][ord(character) % _ALPHABET_SIZE] |= np.uint64(mask)
        self._item, self._start_in_item, self._length, self._edits = np.array(
            segments
        ).T
        self._masks = np.concatenate(masks)
        # The postings of piece p are _uses[_first_use[p] : _first_use[p + 1]], as (segment, end offset in segment).
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        self._first_use = np.cumsum([0, *map(len, postings.values())])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, piece in enumerate(postings):
            self._automaton.add_word(piece, number)
        self._automaton.make_automaton()

    def search(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Return the (item number, distance) matches for each text."""
        joined = "\n".join(texts)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        symbols = (to_code_points(joined) % _ALPHABET_SIZE).astype(np.uint8)
        candidates = defaultdict(set)
        for hit_ends, segment_ids, segment_starts in self._hits(joined):
            is_match = self._stretch_occurs(symbols, segment_ids, segment_starts)
            text_indices = np.searchsorted(text_starts, hit_ends[is_match], "right") - 1
            item_starts = (
                segment_starts[is_match]
                - self._start_in_item[segment_ids[is_match]]
                - text_starts[text_indices]
            )
            for text_index, number, offset in np.column_stack(
                [text_indices, self._item[segment_ids[is_match]], item_starts]
            ).tolist():
                candidates[text_index, number].add(offset)
        matches = [[] for _ in texts]
        for (text_index, number), offsets in candidates.items():
            pattern, max_edits = self._patterns[number], self._budgets[number]
            windows = _merge_overlapping_windows(
                (max(offset - max_edits, 0), offset + len(pattern) + max_edits)
                for offset in sorted(offsets)
            )
            distance = min(
                substring_distance(pattern, texts[text_index][start:end])
                for start, end in windows
            )
            if distance <= max_edits:
                matches[text_index].append((number, distance))
        return matches

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all exact hits in bounded batches of (inclusive end offsets, segment ids, implied segment starts)."""
        matches = chain.from_iterable(self._automaton.iter(text))
        while len(batch := np.fromiter(islice(matches, 2 * _HITS_PER_BATCH), np.int64)):
            hit_ends, piece_ids = batch[0::2], batch[1::2]
            posting_ends = np.cumsum(
                self._first_use[piece_ids + 1] - self._first_use[piece_ids]
            )
            for batch_start in range(0, posting_ends[-1], _HITS_PER_BATCH):
                posting_indices = np.arange(
                    batch_start, min(batch_start + _HITS_PER_BATCH, posting_ends[-1])
                )
                hit_indices = np.searchsorted(posting_ends, posting_indices, "right")
                segment_ids, piece_ends = self._uses[
                    self._first_use[piece_ids[hit_indices] + 1]
                    - (posting_ends[hit_indices] - posting_indices)
                ].T
                yield hit_ends[hit_indices], segment_ids, hit_ends[
                    hit_indices
                ] + 1 - piece_ends

    def _stretch_occurs(
        self, symbols: np.ndarray, segment_ids: np.ndarray, segment_starts: np.ndarray
    ) -> np.ndarray:
        """Check whether each segment occurs near its implied start, with fewer edits than it has pieces."""
        lengths = self._length[segment_ids]
        max_edits = self._edits[segment_ids]
        window_starts = segment_starts - max_edits
        mask_offsets = segment_ids * _ALPHABET_SIZE
        steps = range((lengths + 2 * max_edits).max())
        columns = (
            self._masks.take(
                mask_offsets + symbols.take(window_starts + step, mode="clip")
            )
            for step in steps
        )
        return substring_distances(lengths, columns) <= max_edits


def _split_into_pieces(length: int, piece_count: int) -> Iterator[list[int]]:
    """Split an item evenly into pieces and yield the piece boundaries of each segment."""
    bounds = [length * piece // piece_count for piece in range(piece_count + 1)]
    pieces_per_segment = max(
        1, min(_PIECES_PER_SEGMENT, WORD_BITS // math.ceil(length / piece_count))
    )
    segment_count = math.ceil(piece_count / pieces_per_segment)
    for segment in range(segment_count):
        yield bounds[
            piece_count
            * segment
            // segment_count : piece_count
            * (segment + 1)
            // segment_count
            + 1
        ]


def _merge_overlapping_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows. Starts and ends must be in ascending order."""
    merged: list[list[int]] = []
    for start, end in windows:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
