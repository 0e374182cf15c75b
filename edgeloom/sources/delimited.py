"""Parse delimited files into records using each file's own header, and report malformed lines separately."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.operators.ordered import add_window_columns
from edgeloom.scratch import Scratch
from edgeloom.sources.dialect import DEFAULT_DIALECT, Dialect
from edgeloom.sources.lines import FILE_COLUMNS, FileLines
from edgeloom.sources.raw_folder import RawFolder, table_name

_LAYOUT_COUNT_THRESHOLD = 64


@dataclass(frozen=True)
class DelimitedFiles:
    """Reader for raw files that share a dialect. All values are strings, with no trimming or type conversion.

    Files are read and parsed once, on first access to the records, and materialized in ``scratch``. Valid rows,
    malformed lines and column names are all derived from that table.
    """

    folder: RawFolder
    dialect: Dialect = DEFAULT_DIALECT
    scratch: Scratch | None = None

    def headers(self) -> DataFrame:
        """Return each ``file_path`` and its column ``names`` (null if no valid header) without parsing records."""
        headers_df = FileLines(self.folder, self.dialect).headers()
        return self.folder.files.select("file_path").join(
            headers_df, "file_path", "left"
        )

    def columns(self, limit: int | None = None) -> list[tuple[str, str]]:
        """Return the sorted, distinct (table, column) pairs from all valid headers, capped at ``limit`` if set."""
        if self._few_layouts is not None:
            return sorted(
                {
                    (row.table_name, name)
                    for row in self._few_layouts
                    for name in row.names
                }
            )[:limit]
        columns_df = self._layouts.select("table_name", F.explode("names")).distinct()
        return sorted(
            map(
                tuple, columns_df.collect() if limit is None else columns_df.take(limit)
            )
        )

    def rows(
        self,
        columns: Sequence[str] | Mapping[str, str],
        lineage: Mapping[str, str] | None = None,
        table: str | None = None,
    ) -> DataFrame:
        """Return the valid records, optionally for one ``table``. Columns missing from a file's header are null.

        ``columns`` lists header names, or maps them to output names. ``lineage`` maps the lineage columns to include
        (any of ``file_path``, ``modified_at`` and ``line_no``) to their output names.
        """
        output_names = (
            columns
            if isinstance(columns, Mapping)
            else {name: name for name in columns}
        )
        lineage_cols = lineage or {}
        valid_df = self._records().where(F.col("reason").isNull())
        if table is not None:
            valid_df = valid_df.where(F.col("table_name") == table)
        if "modified_at" in lineage_cols:
            valid_df = self._dated(valid_df)
        valid_df = self._with_places(valid_df, list(output_names))
        fields = {
            f"field_{index}": F.get("fields", F.get("places", index))
            for index in range(len(output_names))
        }
        df = valid_df.withColumns(fields).select(
            *lineage_cols, *(self.dialect.value(F.col(name)) for name in fields)
        )
        return df.toDF(*lineage_cols.values(), *output_names.values())

    def bad_lines(self) -> DataFrame:
        """Return records rejected by :meth:`rows`: ``file_path``, 1-based ``line_no``, ``reason`` and raw ``line``."""
        return (
            self._records()
            .where(F.col("reason").isNotNull())
            .select("file_path", "line_no", "reason", "line")
        )

    def fingerprints(self) -> DataFrame:
        """Return a 128-bit content ``fingerprint`` and ``lines`` count for each file with a valid header and data.

        Line endings, empty lines and line order are ignored, so partial results can be summed across file splits.
        """
        line = F.coalesce("line", F.array_join("fields", self.dialect.delimiter))
        hash_sums = (
            F.sum(F.xxhash64(F.lit(seed), "layout", line).cast("decimal(38,0)"))
            for seed in range(2)
        )
        by_file = self._records().where(F.col("width").isNotNull()).groupBy("file_path")
        return self._dated(
            by_file.agg(
                F.count("*").alias("lines"), F.array(*hash_sums).alias("fingerprint")
            )
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df, self.folder.files.select("file_path", "modified_at"), ["file_path"]
        )

    def _records(self) -> DataFrame:
        return self._lines.where("line_no > header_line AND NOT is_empty")

    def _with_places(self, records_df: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Add ``places``, the field index of each requested column, or -1 if it is missing from the file's header."""
        if self._few_layouts is None:
            indices = F.array(
                *(F.array_position("names", name).cast("int") - 1 for name in cols)
            )
            layouts_df = self._layouts.select(
                "table_name", "layout", indices.alias("places")
            )
            return lookup_join(records_df, layouts_df, ["table_name", "layout"])
        cases = (
            f"WHEN layout = {layout} THEN array({', '.join(str(names.index(n) if n in names else -1) for n in cols)})"
            for _, layout, names in self._few_layouts
        )
        return records_df.withColumn(
            "places", F.expr(f"CASE {' '.join(cases)} WHEN true THEN array(-1) END")
        )

    def _headers(self) -> DataFrame:
        headers_df = self._lines.where("line_no = header_line AND names IS NOT NULL")
        return headers_df.select("table_name", "layout", "names").distinct()

    @cached_property
    def _few_layouts(self) -> list[Row] | None:
        """The distinct valid headers per table, or None if there are too many to inline in the query plan."""
        layouts = self._headers().take(_LAYOUT_COUNT_THRESHOLD + 1)
        return sorted(layouts) if len(layouts) <= _LAYOUT_COUNT_THRESHOLD else None

    @cached_property
    def _layouts(self) -> DataFrame:
        """The distinct valid headers as a materialized lookup table, used when there are too many to inline."""
        return self._scratch.keep(self._headers())

    @cached_property
    def _scratch(self) -> Scratch:
        return self.scratch or Scratch(self.folder.files.sparkSession)

    @cached_property
    def _lines(self) -> DataFrame:
        """All parsed records, plus empty lines, headers and any lines before the header."""
        spark = self.folder.files.sparkSession
        scratch = self._scratch
        reader = FileLines(self.folder, self.dialect)
        if not self.dialect.multiline:
            return reader.store(
                lambda df: self._parse(df.withColumn("broken", F.lit(False))), scratch
            )
        with Scratch(spark) as staging:
            lines_df = reader.store(lambda df: df, staging)
            headers_df = (
                lines_df.where("line_no = header_line")
                .withColumn("broken", F.lit(False))
                .drop("crlf")
            )
            records_df = _merge_multiline_records(
                lines_df.where("line_no > header_line"), self.dialect, staging
            )
            return scratch.keep(
                self._parse(union_all([records_df.drop("record"), headers_df]))
            )

    def _parse(self, records_df: DataFrame) -> DataFrame:
        """Add the raw ``fields`` and the rejection ``reason``, if any. Only rejected records retain their ``line``."""
        line = F.col("line")
        reason = (
            F.when(F.col("width").isNull(), "bad_header")
            .when(
                F.col("broken") | ~self.dialect.is_well_quoted(line, F.col("fields")),
                "broken_quoting",
            )
            .when(F.size("fields") < F.col("width"), "too_few_fields")
            .when(F.size("fields") > F.col("width"), "too_many_fields")
            .when(F.col("garbled"), "invalid_utf8")
        )
        return (
            records_df.withColumn("fields", self.dialect.split(line))
            .withColumns(
                {
                    "reason": reason,
                    "is_empty": line == "",
                    "table_name": table_name(F.col("file_path")),
                }
            )
            .withColumn("line", F.when(F.col("reason").isNotNull(), line))
            .drop("broken", "garbled", "crlf")
        )


def _merge_multiline_records(
    lines_df: DataFrame, dialect: Dialect, scratch: Scratch
) -> DataFrame:
    """Merge lines spanned by a quoted value into one record, without reading a whole file in a single task.

    A line starts inside a quoted value if an odd number of quotes precede it in its file. This only holds up to the
    first malformed record. From there on record boundaries are unreliable, so the remaining lines are left unmerged
    and flagged as ``broken``.
    """
    lines_df = lines_df.withColumn("quotes", dialect.count_quotes("line"))
    running_sums = {"quotes_before": F.col("quotes")}
    lines_df = add_window_columns(
        lines_df, ["file_path"], ["line_no"], sum_before=running_sums, scratch=scratch
    )
    starts_inside = F.col("quotes_before") % 2 == 1
    ends_inside = (F.col("quotes_before") + F.col("quotes")) % 2 == 1
    balanced = F.concat_ws(
        "",
        F.when(starts_inside, dialect.quote),
        "line",
        F.when(ends_inside, f"\n{dialect.quote}"),
    )
    line_no = F.col("line_no")
    lines_df = add_window_columns(
        lines_df.select(
            *FILE_COLUMNS,
            "line_no",
            "line",
            "garbled",
            F.when(~ends_inside, "")
            .when(F.col("crlf"), "\r\n")
            .otherwise("\n")
            .alias("quoted_line_end"),
            F.when(~ends_inside, line_no).alias("end"),
            F.when(~dialect.is_well_quoted(balanced), line_no).alias("fault"),
        ),
        ["file_path"],
        ["line_no"],
        last_before={"earlier_fault": F.col("fault")},
        first_after={"later_fault": F.col("fault"), "later_end": F.col("end")},
        scratch=scratch,
    )
    record_end = F.coalesce("end", "later_end")
    error_line_no = F.coalesce("earlier_fault", "fault", "later_fault")
    is_malformed = record_end.isNull() | F.coalesce(
        error_line_no <= record_end, F.lit(False)
    )
    record_id = F.when(is_malformed, F.col("line_no")).otherwise(record_end)
    text = (
        F.when(is_malformed, F.col("line"))
        .otherwise(F.concat("line", "quoted_line_end"))
        .alias("text")
    )
    return lines_df.groupBy(
        *FILE_COLUMNS, is_malformed.alias("broken"), record_id.alias("record")
    ).agg(
        F.min("line_no").alias("line_no"),
        F.bool_or("garbled").alias("garbled"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("line_no", text)))["text"], ""
        ).alias("line"),
    )
