"""Pre-load data quality checks for problems that would drop or duplicate data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.encoding import needs_encoding, percent_encode
from edgeloom.functions.values import column, normalize_id
from edgeloom.operators.documents import edge_id
from edgeloom.operators.graph import PropertyGraph
from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.scratch import materialize

MAX_ID_LENGTH = 255


def _sum_counts(count: Column | str, condition: Column | None = None) -> Column:
    count_col = F.col(count) if isinstance(count, str) else count
    return F.coalesce(
        F.sum(count_col if condition is None else F.when(condition, count_col)),
        F.lit(0),
    )


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare two tables row by row on the source's columns, counting duplicates, in one shuffle.

    Returns one row: ``source_rows``, ``target_rows``, the number of rows ``missing`` from and ``extra`` in the target,
    and whether the tables are ``consistent``.
    """
    row = F.struct(*map(column, source.columns)).alias("row")
    combined = source.select(row, F.lit(True).alias("is_source")).union(
        target.select(row, F.lit(False))
    )
    row_counts = combined.groupBy("row").agg(
        F.count_if("is_source").alias("in_source"),
        F.count_if(~F.col("is_source")).alias("in_target"),
    )
    count_diff = F.col("in_source") - F.col("in_target")
    return row_counts.agg(
        _sum_counts("in_source").alias("source_rows"),
        _sum_counts("in_target").alias("target_rows"),
        _sum_counts(count_diff, count_diff > 0).alias("missing"),
        _sum_counts(-count_diff, count_diff < 0).alias("extra"),
        (F.count_if(count_diff != 0) == 0).alias("consistent"),
    )


def detect_header_drift(
    headers: DataFrame, expected: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compare the ``names`` in each file's header with those expected for its ``table_name``."""
    cols_by_table = F.create_map(
        *(
            F.lit(item)
            for name, columns in expected.items()
            for item in (name, list(columns))
        )
    )
    expected_cols = F.try_element_at(cols_by_table, "table_name")
    actual_cols = F.col("names")
    missing = F.array_except(expected_cols, actual_cols)
    extra = F.array_except(actual_cols, expected_cols)
    status = (
        F.when(actual_cols.isNull(), "no_header")
        .when(actual_cols == expected_cols, "same")
        .when(F.size(missing) + F.size(extra) == 0, "reordered")
        .otherwise("changed")
    )
    return headers.where(expected_cols.isNotNull()).select(
        "file_path",
        "table_name",
        status.alias("status"),
        F.array_join(missing, ",").alias("missing"),
        F.array_join(extra, ",").alias("extra"),
    )


def find_resent_files(fingerprints: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file of their ``table_name``, with its path in ``first_sent_as``."""
    content_keys = ["table_name", "fingerprint"]
    earliest_path = F.min(F.struct("modified_at", "file_path"))["file_path"].alias(
        "first_sent_as"
    )
    files = lookup_join(
        fingerprints,
        fingerprints.groupBy(content_keys).agg(earliest_path),
        content_keys,
    )
    duplicates = files.where(F.col("file_path") != F.col("first_sent_as"))
    return duplicates.select("file_path", "table_name", "first_sent_as", "lines")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every column, cast to string, from one scan and one count per distinct value."""

    def unpivot(source: DataFrame, weight: int) -> DataFrame:
        pairs = (
            F.struct(F.lit(name), column(name).cast("string")) for name in df.columns
        )
        return source.select(F.inline(F.array(*pairs)), F.lit(weight)).toDF(
            "column_name", "value", "copies"
        )

    # A zero-weight row keeps every column in the report even when the table is empty.
    null_row = df.sparkSession.range(1, numPartitions=1).select(
        [F.lit(None).alias(name) for name in df.columns]
    )
    value_counts = (
        unpivot(df, 1)
        .union(unpivot(null_row, 0))
        .groupBy("column_name", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    value = F.col("value")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("copies")).alias("rarity"), value))
    )
    return value_counts.groupBy("column_name").agg(
        _sum_counts("copies").alias("row_count"),
        _sum_counts("copies", value.isNull()).alias("null_count"),
        _sum_counts("copies", value == "").alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        _sum_counts("copies", needs_encoding(value)).alias("unsafe_count"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
    )


def build_integrity_report(graph: PropertyGraph) -> DataFrame:
    """Return one row per ``finding`` and ``subject``, with the number of ``occurrences``.

    Findings are ``missing_vertex``, ``duplicate_vertex``, ``edge_id_collision`` (different edges with the same id),
    ``null_vertex_id`` and ``null_endpoint``.
    """
    subject, count = F.col("subject"), F.col("count")

    def to_findings(
        counts: DataFrame, label: str, null_label: str | None = None
    ) -> DataFrame:
        finding = F.when(subject.isNotNull(), label).otherwise(null_label)
        return counts.select(
            finding.alias("finding"), subject.cast("string"), count.alias("occurrences")
        )

    vertex_ids = graph.vertices.groupBy(F.col("id").alias("subject")).count()
    endpoints = graph.edges.select(
        F.explode(F.array_distinct(F.array("src", "dst"))).alias("subject")
    )
    dangling_endpoints = (
        endpoints.groupBy("subject").count().join(vertex_ids, "subject", "anti")
    )
    # Encoding is injective, so collisions can be found on raw ids and only the colliding ones need encoding.
    raw_id = edge_id(F.col("src"), graph.label, F.col("dst"), encoder=lambda text: text)
    edge_ids = (
        graph.edges.select("src", "dst", graph.label)
        .distinct()
        .groupBy(raw_id.alias("subject"))
        .count()
    )
    return union_all(
        [
            to_findings(dangling_endpoints, "missing_vertex", "null_endpoint"),
            to_findings(
                vertex_ids.where(subject.isNull() | (count > 1)),
                "duplicate_vertex",
                "null_vertex_id",
            ),
            to_findings(
                edge_ids.where(count > 1).withColumn(
                    "subject", percent_encode(subject)
                ),
                "edge_id_collision",
            ),
        ]
    )


def find_invalid_ids(
    graph: PropertyGraph, max_length: int = MAX_ID_LENGTH
) -> DataFrame:
    """Return ids of plain documents that are ``missing``, ``too_long`` or ``unencoded`` (edges won't match them)."""
    documents = graph.vertices.select(
        F.lit("vertex").alias("kind"), F.col("id").cast("string")
    ).union(
        graph.edges.select(
            F.lit("edge"), edge_id(F.col("src"), graph.label, F.col("dst"))
        )
    )
    doc_id = F.col("id")
    problems = F.array(
        F.when(doc_id.isNull() | (doc_id == ""), "missing").when(
            F.length(doc_id) > max_length, "too_long"
        ),
        F.when((F.col("kind") == "vertex") & needs_encoding(doc_id), "unencoded"),
    )
    return (
        documents.withColumn("problem", F.explode(problems))
        .where(F.col("problem").isNotNull())
        .groupBy("kind", "id", "problem")
        .agg(F.count("*").alias("documents"))
    )


def repair_endpoints(graph: PropertyGraph) -> tuple[DataFrame, DataFrame]:
    """Resolve each endpoint to a vertex. Returns the edges with no null endpoint, and the ids that need a placeholder.

    Adds ``new_src`` and ``src_fix`` to the edges. The fix is ``none`` for a known id, ``matched`` if exactly one vertex
    id matches ignoring case and surrounding spaces, and otherwise ``placeholder``. The same applies to ``dst``.
    """
    ids = graph.ids()
    edges = graph.edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    normalized_ids = (
        ids.groupBy(normalize_id(F.col("id")).alias("folded"))
        .agg(F.min("id").alias("meant"), F.count("*").alias("spellings"))
        .where(F.col("spellings") == 1)
    )
    dangling_ids = (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
        .join(ids, "id", "anti")
    )
    fixes = lookup_join(
        dangling_ids.withColumn("folded", normalize_id(F.col("id"))),
        normalized_ids,
        ["folded"],
    )
    fix_type = F.nvl2("meant", F.lit("matched"), F.lit("placeholder"))
    fixes = materialize(fixes.select("id", "meant", fix_type.alias("fix")))
    for side in ("src", "dst"):
        fix_cols = {
            f"{side}_fix": F.coalesce("fix", F.lit("none")),
            f"new_{side}": F.coalesce("meant", side),
        }
        edges = (
            lookup_join(edges, fixes, {side: "id"})
            .withColumns(fix_cols)
            .drop("fix", "meant")
        )
    return edges, fixes.where(F.col("meant").isNull()).select("id")


def compare_partition_keys(
    graph: PropertyGraph, candidates: Sequence[str]
) -> DataFrame:
    """Report the document skew and cross-partition edge count for each vertex column considered as partition key."""
    graph = graph.with_unique_vertices()
    keys = F.array(*(column(name).cast("string") for name in candidates))
    vertices = graph.vertices.select("id", keys.alias("keys"))
    edges = graph.edges.select("src", "dst", graph.label).distinct()
    triplets = PropertyGraph(vertices, edges, graph.label_column).triplets(
        {"keys": "keys"}, {"keys": "sink_keys"}
    )
    documents = triplets.select("keys", "sink_keys").union(
        vertices.select("keys", "keys")
    )
    partitions = (
        documents.select(F.posexplode_outer("keys").alias("index", "key"), "sink_keys")
        .groupBy("index", "key")
        .agg(
            F.count("*").alias("size"),
            F.count_if(~F.col("key").eqNullSafe(F.get("sink_keys", "index"))).alias(
                "crossing"
            ),
        )
    )
    candidate_indices = graph.edges.sparkSession.range(
        len(candidates), numPartitions=1
    ).toDF("index")
    return (
        union_all([partitions, candidate_indices])
        .groupBy(
            F.get(F.lit(list(candidates)), F.col("index").cast("int")).alias(
                "candidate"
            )
        )
        .agg(
            F.count("size").alias("partition_count"),
            _sum_counts("size").alias("documents"),
            F.coalesce(F.max("size"), F.lit(0)).alias("largest_partition"),
            _sum_counts("size", F.col("key").isNull()).alias("null_key_documents"),
            _sum_counts("crossing").alias("crossing_edges"),
        )
    )
