"""Read raw files as numbered lines, each annotated with its file's header metadata.

A small file is read as a single row and split into lines in the same task. A large file is read by many tasks, and
only the first sees the header or knows its line numbers. Its header is therefore prefetched, and its line numbers
are computed afterwards from the line count of each split.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.keyed import lookup_join
from edgeloom.operators.ordered import add_window_columns
from edgeloom.scratch import Scratch
from edgeloom.session import overridden
from edgeloom.sources.dialect import Dialect
from edgeloom.sources.filesystem import Folder
from edgeloom.sources.raw_folder import RawFolder

# File-level metadata columns attached to every line.
FILE_COLUMNS = ("file_path", "header_line", "width", "layout")

_INITIAL_PROBE_BYTES = 1 << 12
_MAX_PROBE_BYTES = 1 << 24
_PROBING_THREADS = 16
# Lookup tables for large files are broadcast up to this size (measured as JSON); larger ones use a shuffle join.
_MAX_BROADCAST_BYTES = 1 << 26
# Spark's default 4 MB open cost would pack only 32 small files into each task, producing many tiny output files.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST = "128k"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


@dataclass(frozen=True)
class FileLines:
    """Line reader for the files in a raw folder. Uses the dialect to locate each file's header."""

    folder: RawFolder
    dialect: Dialect

    def headers(self) -> DataFrame:
        """Return ``file_path`` and column ``names`` for each non-empty file, reading only a prefix of large files."""
        texts_df = self._whole_texts().union(self._large_starts())
        return self._with_header(texts_df).select("file_path", "names")

    def store(
        self, parse: Callable[[DataFrame], DataFrame], scratch: Scratch
    ) -> DataFrame:
        """Read every file once, apply the row-wise transform ``parse`` to its lines, and materialize the result.

        Each input row has ``file_path``, the ``line`` without its line ending, a ``crlf`` flag for that ending, and a
        ``garbled`` flag for invalid UTF-8. It also has the header's last line number (``header_line``) and, for a
        valid header, its column count (``width``) and hash (``layout``). ``parse`` must pass through unknown columns.
        The result contains all lines with a 1-based ``line_no``, and ``names`` is set on the header line.
        """
        files_df = self._with_header(self._whole_texts()).withColumn(
            "pieces", F.split("text", "\n")
        )
        metadata_cols = [*FILE_COLUMNS, "names", "is_valid"]
        df = files_df.select(*metadata_cols, F.size("pieces").alias("count"), "pieces")
        df = df.select(
            *metadata_cols, "count", F.posexplode_outer("pieces").alias("index", "text")
        )
        df = df.withColumn("line_no", (F.col("index") + 1).cast("bigint"))
        df = df.withColumn(
            "names", F.when(F.col("line_no") == F.col("header_line"), F.col("names"))
        )
        with overridden(df.sparkSession, _OPEN_COST_SETTING, _OPEN_COST):
            lines_df = scratch.keep(
                parse(
                    _strip_line_endings(df, F.col("line_no") < F.col("count")).drop(
                        "count", "index"
                    )
                )
            )
        return (
            lines_df.unionByName(self._store_split(parse, scratch))
            if self._split_files
            else lines_df
        )

    def _store_split(
        self, parse: Callable[[DataFrame], DataFrame], scratch: Scratch
    ) -> DataFrame:
        def broadcast_if_small(df: DataFrame) -> DataFrame:
            df, metrics = scratch.measure(
                df, bytes=F.sum(F.octet_length(F.to_json(F.struct("*"))))
            )
            return F.broadcast(df) if metrics["bytes"] <= _MAX_BROADCAST_BYTES else df

        headers_df = broadcast_if_small(
            self._with_header(self._large_starts()).select(*FILE_COLUMNS, "names")
        )
        lines_df = lookup_join(
            self.folder.lines(list(self._split_files)),
            headers_df.drop("names"),
            ["file_path"],
        )
        lines_df = lines_df.withColumns(
            {"is_valid": F.is_valid_utf8("text"), "text": F.make_valid_utf8("text")}
        )
        parsed_df = scratch.keep(parse(_strip_line_endings(lines_df, F.lit(True))))

        splits_df = parsed_df.groupBy("file_path", "split").agg(
            F.count("*").alias("lines"), F.min("row").alias("first_row")
        )
        splits_df = add_window_columns(
            splits_df,
            ["file_path"],
            ["split"],
            sum_before={"earlier": F.col("lines")},
            scratch=scratch,
        )
        offsets_df = broadcast_if_small(
            splits_df.select(
                "file_path",
                "split",
                (F.col("earlier") + 1 - F.col("first_row")).alias("shift"),
            )
        )
        numbered_df = lookup_join(
            parsed_df, offsets_df, ["file_path", "split"]
        ).withColumn("line_no", F.col("row") + F.col("shift"))
        names_df = headers_df.select(
            "file_path", F.col("header_line").cast("bigint").alias("line_no"), "names"
        )
        return lookup_join(numbered_df, names_df, ["file_path", "line_no"]).drop(
            "split", "row", "shift"
        )

    @cached_property
    def _starts(self) -> dict[str, bytes | None]:
        """Each large file's prefix through the end of its header, by path; None if the file must be read whole."""
        file_sizes = self.folder.large_files()
        with ThreadPoolExecutor(_PROBING_THREADS) as pool:
            prefixes = pool.map(
                partial(_read_header_bytes, self.folder.storage, self.dialect),
                file_sizes,
                file_sizes.values(),
            )
            return dict(zip(file_sizes, prefixes, strict=True))

    @property
    def _split_files(self) -> dict[str, bytes]:
        return {
            path: prefix for path, prefix in self._starts.items() if prefix is not None
        }

    def _whole_texts(self) -> DataFrame:
        return self.folder.texts(
            also=[path for path, prefix in self._starts.items() if prefix is None]
        )

    def _large_starts(self) -> DataFrame:
        prefixes = self._split_files
        table = pa.table(
            {
                "file_path": pa.array(list(prefixes), "string"),
                "text": pa.array(prefixes.values(), "binary"),
            }
        )
        return self.folder.files.sparkSession.createDataFrame(table).withColumn(
            "text", F.col("text").cast("string")
        )

    def _with_header(self, texts_df: DataFrame) -> DataFrame:
        """Add header metadata (``names``, ``header_line``, ``width``, ``layout``) and an ``is_valid`` UTF-8 flag."""
        pattern = self.dialect.header_pattern
        df = texts_df.withColumns(
            {
                "start": F.regexp_extract("text", pattern, 0),
                "is_valid": F.is_valid_utf8("text"),
            }
        )
        df = df.withColumn("start", F.regexp_replace("start", r"\r?\n\z", ""))
        df = df.withColumn("header", F.regexp_extract("start", pattern, 1))
        is_utf8_header = F.col("is_valid") | ~F.col("header").contains(
            _REPLACEMENT_CHARACTER
        )
        names = F.when(is_utf8_header, self.dialect.names(F.col("header")))
        df = df.withColumns(
            {"names": names, "header_line": F.size(F.split("start", "\n"))}
        ).drop("start", "header")
        return df.withColumns(
            {"width": F.array_size("names"), "layout": F.xxhash64("names")}
        )


def _strip_line_endings(lines_df: DataFrame, has_line_feed: Column) -> DataFrame:
    """Convert LF-split ``text`` to ``line``, stripping the CR of a CRLF, and add the ``crlf`` and ``garbled`` flags.

    Assumes invalid bytes have already been converted to replacement characters.
    """
    text = F.col("text")
    is_crlf = text.endswith("\r") & has_line_feed
    line = F.when(is_crlf, F.left(text, F.length(text) - 1)).otherwise(text)
    has_invalid_utf8 = ~F.col("is_valid") & text.contains(_REPLACEMENT_CHARACTER)
    return lines_df.withColumns(
        {"line": line, "crlf": is_crlf, "garbled": has_invalid_utf8}
    ).drop("text", "is_valid")


def _read_header_bytes(
    storage: Folder, dialect: Dialect, path: str, size: int
) -> bytes | None:
    """Read a file through the end of its header. Return None if the header does not fit in ``_MAX_PROBE_BYTES``.

    Also return None if the file ends in a bare carriage return, which Spark's line reader cannot distinguish from a
    line ending.
    """
    if storage.read_bytes(path, size - 1, 1) == b"\r":
        return None
    probe_size = _INITIAL_PROBE_BYTES
    while probe_size <= _MAX_PROBE_BYTES:
        data = storage.read_bytes(path, 0, probe_size)
        header_match = re.match(dialect.header_pattern.encode(), data)
        is_truncated = dialect.unfinished and re.fullmatch(
            dialect.unfinished.encode(), data[header_match.start(1) :]
        )
        if len(data) < probe_size or (
            header_match.end() < len(data) and not is_truncated
        ):
            return header_match[0]
        probe_size *= 4
    return None
