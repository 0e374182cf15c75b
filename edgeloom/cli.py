"""Command-line interface for running the main jobs on given paths and queries on a directory of tables."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from edgeloom.audit.effects import Effect, apply_effect
from edgeloom.audit.network import DATABASE, exposure_rule
from edgeloom.operators.columns import SchemaError
from edgeloom.plans import copy, load, maintain, send
from edgeloom.queries.catalog import all_queries
from edgeloom.session import build_session
from edgeloom.sources.dialect import DEFAULT_DIALECT, Dialect
from edgeloom.sources.tables import Table, read_table, write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid input, exit with a one-line error message and status 1."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (
        copy.BadRecordsError,
        SchemaError,
        FileNotFoundError,
        FileExistsError,
    ) as exc:
        raise SystemExit(f"edgeloom: {exc}") from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edgeloom", description="Load and maintain a property-graph collection."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    run_parser = add_command("run", _run, "raw", "curated", "collection")
    copy_parser = add_command("copy", _copy, "raw", "curated")
    copy_parser.add_argument(
        "--wildcard", default="*", help="copy only the files whose names match"
    )
    mode_group = copy_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--new-only", action="store_true", help="add the files that no earlier run took"
    )
    mode_group.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad record instead of quarantining it",
    )
    send_parser = add_command("send", _send, "raw", "curated", "reports")
    send_parser.add_argument(
        "--format", required=True, help="the connector's data source name"
    )
    send_parser.add_argument(
        "--vertices", choices=["plain", "drop", "keep", "bag"], default="plain"
    )
    send_parser.add_argument(
        "--partition-key", help="put each edge under its source's value of this column"
    )
    send_parser.add_argument(
        "--encode",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="vertex columns to percent-encode",
    )
    for command_parser in (run_parser, copy_parser, send_parser):
        for option_name in ("delimiter", "quote", "escape"):
            command_parser.add_argument(
                f"--{option_name}", default=getattr(DEFAULT_DIALECT, option_name)
            )
        command_parser.add_argument(
            "--skip-lines", type=int, default=0, help="lines before each file's header"
        )
        command_parser.add_argument(
            "--multiline", action="store_true", help="quoted values may span lines"
        )
    for command_parser in (run_parser, send_parser):
        command_parser.add_argument("--person-table", default="person")
        command_parser.add_argument("--relation-table", default="relation")

    load_parser = add_command("load", _load, "persons", "relations", "collection")
    load_parser.add_argument("--format", default="parquet")
    for command_parser in (load_parser, send_parser):
        command_parser.add_argument(
            "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
        )
    load_keyed_parser = add_command(
        "load-keyed", _load_keyed, "persons", "relations", "collection", "reports"
    )
    load_keyed_parser.add_argument("--partition-key", default="name")
    load_keyed_parser.add_argument(
        "--buckets", type=int, help="by default one per core, and at least 16"
    )
    for command_parser in (run_parser, load_parser, load_keyed_parser, send_parser):
        command_parser.add_argument("--label-column", default="relationtype")
    for command_parser in (run_parser, load_parser):
        command_parser.add_argument(
            "--upsert-key",
            nargs="+",
            metavar="FIELD",
            help="replace documents that agree in these",
        )

    add_command("compact", _compact, "collection")
    audit_parser = add_command("audit", _audit, "resources", "output")
    audit_parser.add_argument(
        "--effect", type=Effect, choices=list(Effect), default=Effect.DENY
    )
    audit_parser.add_argument(
        "--type", default=DATABASE, help="the resource type that the rule covers"
    )

    add_command("list", _list)
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=list(all_queries()), metavar="name")
    query_parser.add_argument("data_dir", help="a folder of Parquet tables")
    query_parser.add_argument(
        "--output",
        help="write the result to this table instead of showing its first rows",
    )
    return parser


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _dialect(options: argparse.Namespace) -> Dialect:
    return Dialect(
        options.delimiter,
        options.quote,
        options.escape,
        options.skip_lines,
        options.multiline,
    )


def _print_row_count(label: str, df: DataFrame) -> None:
    print(f"{label}: {df.count()}")


def _run(options: argparse.Namespace) -> None:
    """Copy raw files to curated tables and append their graph to a collection."""
    spark = _get_or_create_session(options)
    collection = load.load_files(
        spark,
        options.raw,
        options.curated,
        options.collection,
        dialect=_dialect(options),
        person_table=options.person_table,
        relation_table=options.relation_table,
        label_column=options.label_column,
        upsert_key=options.upsert_key,
    )
    _print_row_count("documents in the collection", collection.read())
    _print_row_count(
        "lines in quarantine",
        copy.CuratedZone(spark, options.curated).quarantine.read(),
    )


def _send(options: argparse.Namespace) -> None:
    """Copy raw files to curated tables and send their graph to a store through its connector."""
    spark = _get_or_create_session(options)
    send.send_files(
        spark,
        options.raw,
        options.curated,
        options.reports,
        send.Connector(options.format, dict(options.option)),
        send.DocumentFormat(options.vertices, options.partition_key, options.encode),
        dialect=_dialect(options),
        person_table=options.person_table,
        relation_table=options.relation_table,
        label_column=options.label_column,
    )
    _print_row_count(
        "lines in quarantine",
        copy.CuratedZone(spark, options.curated).quarantine.read(),
    )
    _print_row_count(
        "people without an id",
        read_table(spark, f"{options.reports}/people_without_id"),
    )
    _print_row_count(
        "dangling edges", read_table(spark, f"{options.reports}/dangling_edges")
    )


def _copy(options: argparse.Namespace) -> None:
    """Copy raw files to one Parquet table per table name."""
    copy_args = (_get_or_create_session(options), options.raw, options.curated)
    copy_kwargs = {"dialect": _dialect(options), "wildcard": options.wildcard}
    if options.new_only:
        zone = copy.copy_new_files(*copy_args, **copy_kwargs)
    else:
        zone = copy.copy_tables(
            *copy_args, **copy_kwargs, fail_on_bad_records=options.strict
        )
    for name in zone.table_names():
        _print_row_count(f"rows in {name}", zone.table(name).read())
    _print_row_count("lines in quarantine", zone.quarantine.read())


def _load(options: argparse.Namespace) -> None:
    """Append person and relation tables to a collection as plain documents."""
    collection = load.load_graph(
        _get_or_create_session(options),
        options.persons,
        options.relations,
        options.collection,
        format=options.format,
        options=dict(options.option),
        label_column=options.label_column,
        upsert_key=options.upsert_key,
    )
    _print_row_count("documents in the collection", collection.read())


def _load_keyed(options: argparse.Namespace) -> None:
    """Load a collection where each edge is co-located with its source and stores its destination's partition key."""
    result = load.load_keyed_graph(
        _get_or_create_session(options),
        options.persons,
        options.relations,
        options.collection,
        options.reports,
        label_column=options.label_column,
        partition_key=options.partition_key,
        buckets=options.buckets,
    )
    _print_row_count("documents in the collection", result.collection.read())
    _print_row_count("people without an id", result.people_without_id)
    _print_row_count("dangling edges", result.dangling_edges)
    _print_row_count("keys shared by several documents", result.shared_keys)


def _compact(options: argparse.Namespace) -> None:
    """Compact a collection to the latest version of each document and list unused folders."""
    collection = Table(_get_or_create_session(options), options.collection)
    _print_row_count("documents in the collection", maintain.compact(collection))
    for folder in collection.unused_folders():
        print(f"unused: {folder}")


def _audit(options: argparse.Namespace) -> None:
    """Apply the network exposure rule to a table of resources, and write each with its outcome."""
    resources_df = read_table(_get_or_create_session(options), options.resources)
    outcomes_df = write_table(
        apply_effect(resources_df, exposure_rule(options.type), options.effect),
        options.output,
    )
    outcomes_df.groupBy("outcome").count().orderBy("outcome").show()


def _list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query."""
    result_df = all_queries()[options.name](
        _get_or_create_session(options), options.data_dir
    )
    if options.output:
        _print_row_count("rows written", write_table(result_df, options.output))
    else:
        result_df.show(truncate=40)
