"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import time
from collections import Counter
from contextlib import contextmanager, nullcontext, suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.graph import PropertyGraph
from edgeloom.sources.tables import Table

PERSONS_SCHEMA = "id string, name string, age string"
RELATIONS_SCHEMA = "fromid string, toid string, relationtype string"

# A small graph with three dangling edges (person "b" is missing) and an isolated vertex (person "g").
SAMPLE_PERSONS = [
    ("a", "Alice", "34"),
    ("c", "Charlie", "30"),
    ("d", "David", "29"),
    ("e", "Esther", "32"),
    ("f", "Fanny", "36"),
    ("g", "Gab", "60"),
]
SAMPLE_RELATIONS = [
    ("a", "b", "friend"),
    ("b", "c", "friend"),
    ("c", "b", "follow"),
    ("f", "c", "follow"),
    ("e", "f", "follow"),
    ("e", "d", "follow"),
    ("d", "a", "friend"),
    ("a", "e", "friend"),
]


def bag(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset of tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def build_graph(spark, persons, relations) -> PropertyGraph:
    """Build a graph from persons (tuples or IDs) and relations. The relation type defaults to ``knows``."""
    persons = [
        person if isinstance(person, tuple) else (person, None, None)
        for person in persons
    ]
    relations = [(*relation, "knows")[:3] for relation in relations]
    tables = spark.createDataFrame(persons, PERSONS_SCHEMA), spark.createDataFrame(
        relations, RELATIONS_SCHEMA
    )
    return PropertyGraph.from_tables(*tables)


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(root)


def with_failing_evaluation(df: DataFrame) -> DataFrame:
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.where(F.assert_true(F.rand(0) > 2, "made to fail").isNull())


@contextmanager
def crash_before_commit(table_name: str):
    """Inject and expect a failure after the named table's files are written but before they are committed."""
    original_commit = Table._commit

    def failing_commit(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise OSError("made to fail")
        return original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made to fail"
    ):
        patch.setattr(Table, "_commit", failing_commit)
        yield


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def shuffle_files(spark):
    """Yield a function that returns the sizes of shuffle files created in this context that are still on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()

    def get_file_sizes() -> list[int]:
        sizes = []
        for path in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                sizes.append(path.stat().st_size)
        return sizes

    yield get_file_sizes


@contextmanager
def shuffled_bytes(spark):
    """Yield a function that returns the number of shuffle bytes written since entering this context."""
    with pytest.MonkeyPatch.context() as patch, shuffle_files(spark) as get_file_sizes:
        patch.setattr(
            "edgeloom.scratch.short_lived_shuffles", nullcontext, raising=False
        )
        patch.setattr("edgeloom.sources.tables.short_lived_shuffles", nullcontext)
        yield lambda: sum(get_file_sizes())


def wait_until(condition) -> bool:
    """Poll ``condition`` for up to five seconds and return whether it holds, e.g. to wait for Spark's cleanup."""
    deadline = time.monotonic() + 5
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.05)
    return condition()


def build_numbered_graph(spark, num_persons: int, *target_exprs: str) -> PropertyGraph:
    """Build a graph with IDs from 0, linking each ``id`` to the SQL expressions' values modulo ``num_persons``."""
    ids = spark.range(num_persons, numPartitions=2)
    targets_sql = ", ".join(
        f"string(pmod({expr}, {num_persons}))" for expr in target_exprs
    )
    relations = ids.selectExpr(
        "string(id) AS fromid",
        f"explode(array({targets_sql})) AS toid",
        "'knows' AS relationtype",
    )
    persons = ids.selectExpr(
        "string(id) AS id", "md5(string(id)) AS name", "string(id % 80) AS age"
    )
    return PropertyGraph.from_tables(persons, relations)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match a DuckDB query, ignoring row order and comparing floats to nine digits."""
    connection = connect_duckdb(data_dir)
    actual = actual_df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = ", ".join(
        f'"{name}"' for name in actual.column_names if name not in float_columns
    )
    connection.register("got", actual).register("expected", expected)
    extra, missing = (
        connection.sql(
            f"SELECT {exact_columns} FROM {left} EXCEPT ALL SELECT {exact_columns} FROM {right} LIMIT 3"
        ).fetchall()
        for left, right in (("got", "expected"), ("expected", "got"))
    )
    assert not extra and not missing, f"extra: {extra}; missing: {missing}"
    for name in float_columns:
        actual_values, expected_values = (
            connection.sql(f'SELECT "{name}" FROM {view} ORDER BY {exact_columns}, 1')
            .to_arrow_table()[0]
            .to_numpy()
            for view in ("got", "expected")
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, equal_nan=True
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]
