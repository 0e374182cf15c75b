"""Executor-side text processing helpers and an Arrow UDF wrapper for applying them to columns."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SPACE = ord(" ")
# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
SHINGLE_SEED = 42

_ROWS_PER_BATCH = 64


def encode_utf8(text: Column) -> Column:
    """Cast text to binary, treating null as empty. Unlike strings, binary values can pass invalid UTF-8 to Python."""
    return F.coalesce(text, F.lit("")).cast("binary")


def decode(data: bytes) -> str:
    """Decode bytes from :func:`encode_utf8`, replacing invalid sequences with U+FFFD."""
    return data.decode(errors="replace")


def make_batch_udf(
    batch_fn: Callable[..., Iterable], return_ddl: str
) -> Callable[..., Column]:
    """Wrap ``batch_fn`` in an Arrow UDF.

    It is called once per Arrow batch with an iterator for each input column, and must produce one value per row.
    """
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                list(batch_fn(*map(_iter_values, batch.flatten()))), arrow_type
            )

    udf = F.arrow_udf(apply, result_type)
    return lambda *cols: udf(
        F.struct(*(col.alias(f"_{i}") for i, col in enumerate(cols)))
    )


def _iter_values(array: pa.Array) -> Iterator:
    """Yield values as Python objects, converting in small chunks to avoid holding two copies of a batch in memory."""
    for offset in range(0, len(array), _ROWS_PER_BATCH):
        yield from array.slice(offset, _ROWS_PER_BATCH).to_pylist()


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    """Convert an array from :func:`to_code_points` back to a string."""
    return code_points.tobytes().decode("utf-32-le")


class TextNormalizer:
    """Lowercases text and replaces everything except letters, marks and (optionally) digits with spaces."""

    def __init__(self, *, keep_digits: bool = True):
        self._categories = "LMN" if keep_digits else "LM"
        # Lazily populated lookup table. Zero marks a code point that hasn't been seen yet.
        self._table = np.zeros(sys.maxunicode + 1, "<u4")

    def aligned(self, text: str) -> np.ndarray:
        """Return one normalized code point per input code point, preserving offsets."""
        code_points = to_code_points(text)
        normalized = self._table.take(code_points)
        if normalized.all():
            return normalized
        for code_point in np.unique(code_points[normalized == 0]).tolist():
            is_word_char = unicodedata.category(chr(code_point))[0] in self._categories
            self._table[code_point] = (
                ord(chr(code_point).lower()[0]) if is_word_char else SPACE
            )
        return self._table.take(code_points)

    def words(self, text: str) -> np.ndarray:
        """Return normalized code points with exactly one space before, between and after words."""
        code_points = self.aligned(f" {text} ")
        keep_mask = code_points != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        return code_points[keep_mask]


def shingle_hashes(data: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined shingle of ``shingle_words`` words.

    A text with fewer words is a single shingle. Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    words = data.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        "<u8",
    )
