"""Copy delimited files from the raw zone into one Parquet table per table name, with all columns as strings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from edgeloom.concurrency import run_concurrently
from edgeloom.functions.values import column
from edgeloom.operators.columns import SchemaError
from edgeloom.operators.keyed import union_all
from edgeloom.scratch import Scratch
from edgeloom.sources.delimited import DelimitedFiles
from edgeloom.sources.dialect import DEFAULT_DIALECT, Dialect
from edgeloom.sources.raw_folder import RawFolder, table_name
from edgeloom.sources.tables import RESERVED_COLUMNS, TransactionId, Table

SOURCE_FILE = "_source_file"
MAX_COLUMNS = 100_000

_HEADER_NAME = "header_name"
_COPY = "copy"
_FINISHED = "finished"
_LEDGER_SCHEMA = (
    "file_path string, size_bytes bigint, modified_at timestamp, run_no int"
)
_TABLE_STATS_SCHEMA = "table_name string, column_name string, row_count bigint, null_count bigint, empty_count bigint, char_count bigint"
_COLUMN_COUNTS = (
    "struct(count(*) AS row_count, count(*) - count({0}) AS null_count, count_if({0} = '') AS empty_count,"
    " coalesce(sum(length({0})), 0) AS char_count)"
)


class BadRecordsError(ValueError):
    """Raised when the raw files contain a malformed record and ``fail_on_bad_records`` is set."""


@dataclass(frozen=True)
class CuratedZone:
    """A directory of curated tables. Metadata table names contain a dot, so they can't collide with data tables."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> Table:
        """Return the table with the given name, escaping special path and glob characters."""
        folder = (
            re.sub(r"[^\w-]", lambda match: quote(match[0], safe=""), name)
            or "(unnamed)"
        )
        return Table(self.spark, f"{self.path}/{folder}")

    @property
    def catalog(self) -> Table:
        """The ``table_name`` and ``column_name`` of every copied column."""
        return Table(self.spark, f"{self.path}/copy.catalog")

    @property
    def quarantine(self) -> Table:
        """The rejected lines, with their file path, line number and rejection reason."""
        return Table(self.spark, f"{self.path}/copy.quarantine")

    @property
    def ledger(self) -> Table:
        """The files ingested by incremental copies, each with its ``run_no``."""
        return Table(self.spark, f"{self.path}/copy.ledger")

    def table_names(self) -> list[str]:
        """Return the sorted names of the curated tables."""
        return sorted(
            name
            for (name,) in self.catalog.read()
            .select("table_name")
            .coalesce(1)
            .distinct()
            .collect()
        )


def copy_tables(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    *,
    dialect: Dialect = DEFAULT_DIALECT,
    wildcard: str = "*",
    fail_on_bad_records: bool = False,
    max_columns: int | None = MAX_COLUMNS,
) -> CuratedZone:
    """Overwrite the curated tables from all matching raw files, and retire tables that no longer have source files.

    Tables and columns are inferred from file names and headers. Bad records are quarantined or, with
    ``fail_on_bad_records``, fail the copy before any table is modified. The copy also fails up front if the total
    column count across all tables exceeds ``max_columns``, which usually indicates missing headers. Pass None to
    disable the limit.
    """
    zone = CuratedZone(spark, curated_path)
    with Scratch(spark) as scratch:
        files = DelimitedFiles(
            RawFolder.discover(spark, raw_path, wildcard), dialect, scratch
        )
        if fail_on_bad_records and (
            bad_line := files.bad_lines().orderBy("file_path", "line_no").first()
        ):
            raise BadRecordsError(
                f"{bad_line.file_path}, line {bad_line.line_no}: {bad_line.reason}"
            )
        _copy_files(files, zone, None, max_columns)
    return zone


def copy_new_files(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    *,
    dialect: Dialect = DEFAULT_DIALECT,
    wildcard: str = "*",
    max_columns: int | None = MAX_COLUMNS,
) -> CuratedZone:
    """Incrementally append new files to the curated tables, tagging each row with its ``_source_file``.

    Each run first records its files in the ledger, and each table tracks its last committed run. The next call
    therefore resumes an interrupted run with the same files, without duplicating rows. Do not use this function and
    :func:`copy_tables` on the same zone.
    """
    zone = CuratedZone(spark, curated_path)
    ledger = zone.ledger
    ledger.declare(StructType.fromDDL(_LEDGER_SCHEMA))

    def complete_run(run_no: int) -> None:
        run_files = RawFolder(raw_path, ledger.read().where(F.col("run_no") == run_no))
        with Scratch(spark) as run_scratch:
            _copy_files(
                DelimitedFiles(run_files, dialect, run_scratch),
                zone,
                run_no,
                max_columns,
            )
        ledger.mark(TransactionId(_FINISHED, run_no))

    progress = ledger.latest().progress
    last_run = progress.get(_COPY, 0)
    if last_run > progress.get(_FINISHED, 0):
        complete_run(last_run)

    discovered_files = RawFolder.discover(spark, raw_path, wildcard).files
    with Scratch(spark) as scratch:
        new_files, new_count = scratch.count(
            discovered_files.join(ledger.read(), "file_path", "anti")
        )
        if new_count or not last_run:
            ledger.append(
                new_files.withColumn("run_no", F.lit(last_run + 1)),
                TransactionId(_COPY, last_run + 1),
            )
            complete_run(last_run + 1)
    return zone


def describe_tables(zone: CuratedZone) -> DataFrame:
    """Return row, null, empty string and character counts for each column of the curated tables."""

    def profile_table(name: str) -> DataFrame:
        df = zone.table(name).read()
        column_mapping = _resolve_column_names([], df.schema)
        renamed = df.select(*map(column, column_mapping.values())).toDF(
            *(f"c{i}" for i in range(len(column_mapping)))
        )
        count_exprs = ", ".join(
            _COLUMN_COUNTS.format(col_name) for col_name in renamed.columns
        )
        stats = renamed.selectExpr(f"array({count_exprs}) AS counts").select(
            F.posexplode("counts")
        )
        header_name = F.lit(list(column_mapping))[F.col("pos")]
        return stats.select(
            F.lit(name).alias("table_name"), header_name.alias("column_name"), "col.*"
        )

    profiles = run_concurrently(
        zone.spark, *(partial(profile_table, name) for name in zone.table_names())
    )
    return (
        union_all(profiles)
        if profiles
        else zone.spark.createDataFrame([], _TABLE_STATS_SCHEMA)
    )


def describe_files(zone: CuratedZone) -> DataFrame:
    """Return the run number, loaded row count and quarantined line count of each incrementally ingested file."""
    lineage_dfs = [
        zone.ledger.read().select("file_path", "run_no"),
        zone.quarantine.read().select("file_path", F.lit(False).alias("is_good")),
        *(
            zone.table(name)
            .read()
            .select(F.col(SOURCE_FILE).alias("file_path"), F.lit(True).alias("is_good"))
            for name in zone.table_names()
        ),
    ]
    return (
        union_all(lineage_dfs)
        .groupBy("file_path")
        .agg(
            table_name(F.col("file_path")).alias("table_name"),
            F.max("run_no").alias("run_no"),
            F.count_if("is_good").alias("row_count"),
            F.count_if(~F.col("is_good")).alias("bad_count"),
        )
    )


def _copy_files(
    files: DelimitedFiles,
    zone: CuratedZone,
    run_no: int | None,
    max_columns: int | None,
) -> None:
    """Write the data tables, quarantine and catalog. Overwrite if ``run_no`` is None, otherwise append as that run."""

    def write(table: Table, df: DataFrame) -> None:
        if run_no is None:
            table.replace(df)
        else:
            table.append(df, TransactionId(_COPY, run_no))

    def copy_table(name: str, header_names: Sequence[str]) -> None:
        table = zone.table(name)
        column_mapping = _resolve_column_names(
            header_names, table.latest().schema if run_no else []
        )
        lineage = {"file_path": SOURCE_FILE} if run_no else {}
        df = files.rows(column_mapping, lineage, table=name)
        annotated_cols = (
            column(c).alias(c, metadata={_HEADER_NAME: header})
            for header, c in column_mapping.items()
        )
        write(table, df.select(*annotated_cols, *lineage.values()))

    columns = files.columns(None if max_columns is None else max_columns + 1)
    if max_columns is not None and len(columns) > max_columns:
        raise SchemaError(
            f"the files have over {max_columns} different columns; do they lack their headers?"
        )
    headers_by_table = {
        name: [pair[1] for pair in pairs]
        for name, pairs in groupby(columns, key=itemgetter(0))
    }
    copy_tasks = (
        partial(copy_table, name, header_names)
        for name, header_names in headers_by_table.items()
    )
    if run_no is None and zone.catalog.exists():
        for name in set(zone.table_names()) - set(headers_by_table):
            zone.table(name).retire()
    catalog_arrays = [pa.array(map(itemgetter(i), columns), "string") for i in range(2)]
    catalog = pa.table(catalog_arrays, ["table_name", "column_name"])
    run_concurrently(
        zone.spark,
        *copy_tasks,
        lambda: write(zone.quarantine, files.bad_lines()),
        lambda: write(zone.catalog, zone.spark.createDataFrame(catalog).coalesce(1)),
    )


def _resolve_column_names(
    header_names: Iterable[str], existing_fields: Iterable[StructField]
) -> dict[str, str]:
    """Map header names to unique column names, preserving the table's existing mappings.

    Spark column names are case-insensitive, so if ``id`` already exists, the header ``ID`` is stored as ``ID_2``.
    """
    mapping = {
        field.metadata[_HEADER_NAME]: field.name
        for field in existing_fields
        if _HEADER_NAME in field.metadata
    }
    used_names = {
        SOURCE_FILE,
        *RESERVED_COLUMNS,
        *(name.lower() for name in mapping.values()),
    }
    for name in sorted(
        set(header_names) - set(mapping), key=lambda name: (name != name.lower(), name)
    ):
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        mapping[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(mapping[name].lower())
    return mapping
