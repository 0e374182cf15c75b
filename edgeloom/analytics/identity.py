"""Entity resolution: find and merge vertices that represent the same person under different ids."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics import similarity as set_similarity
from edgeloom.analytics.components import component_roots
from edgeloom.analytics.iteration import VertexIndex
from edgeloom.analytics.similarity import candidate_pairs, verify_pairs
from edgeloom.functions.values import column, plausible_age
from edgeloom.operators.bitsets import BitSet
from edgeloom.operators.graph import PropertyGraph, symmetrize_edges
from edgeloom.operators.keyed import (
    max_row_per_key,
    lookup_join,
    num_partitions_for_files,
    preaggregate_hot_keys,
)
from edgeloom.operators.pairing import group_identical_sets
from edgeloom.scratch import Scratch, materialize
from edgeloom.session import num_partitions_for_rows

# Prevents floating-point error from reducing the allowed edit distance for a name exactly at the threshold.
_TOLERANCE = 1e-9
# Hash buckets per alias. About one in this many other ids is a false positive and is looked up unnecessarily.
_HASHES_PER_ALIAS = 64


@dataclasses.dataclass(frozen=True)
class MatchRule:
    """Contact, name and age thresholds that must all be met for two vertices to match.

    Similarities range from 0 to 1: Jaccard for contacts, and one minus the normalized edit distance for names. A
    missing age is compatible with any age, but a vertex without a name never matches.
    """

    contact_label: str = "knows"
    contact_similarity: float = 0.5
    min_shared_contacts: int = 2
    name_similarity: float = 0.8
    max_age_gap: int = 1


DEFAULT_RULE = MatchRule()


def normalize_name(name: Column) -> Column:
    """Lowercase a name, strip punctuation and combining marks, and sort its words alphabetically."""
    words = F.regexp_extract_all(
        F.lower(F.regexp_replace(name, r"\p{M}", "")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.nullif(F.array_join(F.sort_array(words), " "), F.lit(""))


def find_aliases(graph: PropertyGraph, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Map each ``id`` that matches another to a ``person_id``, the smallest id in its cluster of transitive matches.

    ``match_score`` is the mean of name and contact similarity for the id's best match.

    Candidate pairs are generated by blocking on shared non-hub contacts. Only profiles with enough hub contacts to
    match on hubs alone also go through :func:`alias_candidates`. Among those, ids with identical name, age and
    contacts are matched to one representative, and only that representative is compared with other profiles.
    """
    vertex_index = VertexIndex.of(graph)
    id_col = F.col("id")
    member_col = F.col("member")
    with Scratch(graph.edges.sparkSession) as scratch:
        pairs, pair_count = scratch.count(
            vertex_index.pairs(graph.with_label(rule.contact_label))
        )
        contacts = symmetrize_edges(pairs).toDF("id", "member")
        sizes = scratch.keep(contacts.groupBy("id").agg(F.count("*").alias("size")))
        hubs = BitSet.of(
            sizes.where(F.col("size") > set_similarity.COMMON_MEMBER), id_col, scratch
        )
        marked = hubs.mark(contacts, member_col, "is_hub")
        hub_counts = (
            marked.where("is_hub").groupBy("id").agg(F.count("*").alias("hubs"))
        )
        aggs = F.max(normalize_name(F.col("name"))).alias("name"), F.max(
            plausible_age(F.col("age"))
        ).alias("age")
        profiles = vertex_index.encode(
            graph.vertices.groupBy("id").agg(*aggs), "id"
        ).join(sizes, "id")
        profiles = profiles.where(
            F.col("name").isNotNull() & (F.col("size") >= rule.min_shared_contacts)
        )
        profiles = scratch.keep(
            profiles.join(hub_counts, "id", "left").fillna(0, ["hubs"])
        )

        def select_contacts(people: DataFrame) -> DataFrame:
            return scratch.keep(
                BitSet.of(people, id_col, scratch).select(contacts, id_col)
            )

        hub_heavy = profiles.where(
            _meets_contact_threshold(F.col("hubs"), F.col("size"), rule)
        )
        hub_heavy_contacts = select_contacts(hub_heavy)
        dedup_keys = ["class_id", "name", "age"]
        hub_heavy = scratch.keep(
            hub_heavy.join(group_identical_sets(hub_heavy_contacts).drop("size"), "id")
        )
        hub_heavy = lookup_join(
            hub_heavy,
            hub_heavy.groupBy(dedup_keys).agg(F.min("id").alias("first")),
            dedup_keys,
            match_nulls=True,
        )
        hub_heavy = scratch.keep(hub_heavy)
        representatives = hub_heavy.where("id = first")
        duplicates = hub_heavy.where("id <> first")
        hub_pairs = alias_candidates(hub_heavy_contacts, representatives, rule)
        for key, side in (("id", "a"), ("other", "b")):
            hub_pairs = lookup_join(
                hub_pairs,
                representatives.select("id", F.struct("name", "age").alias(side)),
                {key: "id"},
            )

        rare_contacts = (
            BitSet.of(duplicates, id_col, scratch)
            .mark(marked, id_col, "is_copy")
            .where("NOT is_hub AND NOT is_copy")
        )
        non_hub_pairs = _shared_contact_candidates(
            rare_contacts.select("id", "member"), profiles, rule, 2 * pair_count
        )
        candidates = scratch.keep(
            non_hub_pairs.union(
                _filter_matching_profiles(hub_pairs, rule).select(non_hub_pairs.columns)
            ).distinct()
        )
        candidate_contacts = select_contacts(
            candidates.select(F.explode(F.array("id", "other")).alias("id"))
        )
        similar = verify_pairs(
            candidates.drop("name_similarity"),
            candidate_contacts,
            rule.contact_similarity,
        )
        name_scores = candidates.withColumns(
            {"id_a": F.least("id", "other"), "id_b": F.greatest("id", "other")}
        )
        similar = similar.where(F.col("shared") >= rule.min_shared_contacts).join(
            name_scores, ["id_a", "id_b"]
        )
        scored = similar.select(
            "id_a", "id_b", (F.col("name_similarity") + F.col("similarity")) / 2
        )
        matches = materialize(
            scored.union(duplicates.select("first", "id", F.lit(1.0))).toDF(
                "src", "dst", "score"
            )
        )

    best_scores = (
        symmetrize_edges(matches)
        .groupBy(F.col("src").alias("id"))
        .agg(F.max("score").alias("match_score"))
    )
    members = component_roots(matches.select("src", "dst")).join(best_scores, "id")
    person_ids = members.groupBy("root").agg(F.min("id").alias("person_id"))
    aliases = lookup_join(members, person_ids, ["root"]).select(
        "id", "person_id", "match_score"
    )
    return vertex_index.decode(aliases, "id", "person_id")


def _meets_contact_threshold(
    overlap: Column, union_size: Column, rule: MatchRule
) -> Column:
    """Check whether two contact sets with the given ``overlap`` and ``union_size`` could satisfy the rule."""
    return (overlap >= rule.min_shared_contacts) & (
        overlap >= (rule.contact_similarity - 2 * _TOLERANCE) * union_size
    )


def _filter_matching_profiles(pairs: DataFrame, rule: MatchRule) -> DataFrame:
    """Keep pairs whose profiles ``a`` and ``b`` meet the age and name thresholds, and add ``name_similarity``."""
    edit_distance = F.when(F.col("a.name") == F.col("b.name"), 0).otherwise(
        F.levenshtein("a.name", "b.name")
    )
    max_length = F.greatest(F.length("a.name"), F.length("b.name"))
    age_gap = F.coalesce(F.abs(F.col("a.age") - F.col("b.age")), F.lit(0))
    scored = pairs.withColumn(
        "name_similarity",
        F.when(age_gap <= rule.max_age_gap, (max_length - edit_distance) / max_length),
    )
    return scored.where(F.col("name_similarity") >= rule.name_similarity)


def _shared_contact_candidates(
    contacts: DataFrame, profiles: DataFrame, rule: MatchRule, estimated_rows: int
) -> DataFrame:
    """Return pairs that match on name and age and share enough non-hub ``contacts`` to match if their hubs overlap.

    ``estimated_rows`` is the approximate row count of ``contacts``. Pairs are generated and filtered within the task
    that holds each contact's block, so only those that pass the filter are shuffled.
    """
    enriched = lookup_join(contacts, profiles, ["id"], "inner").repartition(
        num_partitions_for_rows(contacts.sparkSession, estimated_rows), "member"
    )
    profile = F.struct("size", "id", "hubs", "name", "age")
    blocks = enriched.groupBy("member").agg(
        F.sort_array(F.collect_list(profile)).alias("circle")
    )
    exploded = blocks.select("circle", F.posexplode("circle").alias("place", "b"))
    pairs = exploded.select(
        "b", F.explode(F.slice("circle", 1, F.col("place"))).alias("a")
    )
    grouped = _filter_matching_profiles(
        pairs.where(_meets_contact_threshold(F.col("a.size"), F.col("b.size"), rule)),
        rule,
    ).groupBy(
        F.col("a.id").alias("id"),
        F.col("b.id").alias("other"),
        (F.col("a.size") + F.col("b.size")).alias("sizes"),
        "name_similarity",
    )
    overlap_bounds = grouped.agg(
        (F.count("*") + F.max(F.least("a.hubs", "b.hubs"))).alias("most")
    )
    return overlap_bounds.where(
        _meets_contact_threshold(F.col("most"), F.col("sizes") - F.col("most"), rule)
    ).drop("most")


def alias_candidates(
    contacts: DataFrame, profiles: DataFrame, rule: MatchRule
) -> DataFrame:
    """Generate candidate pairs of ``profiles`` (``id``, ``name``) using :func:`candidate_pairs`.

    Blocking on rare contacts avoids an all-pairs comparison of profiles with a common name. Hub blocks are split
    further by requiring one name to contain a segment of the other. All similar names satisfy this, and it avoids an
    all-pairs comparison of a hub's neighbours.
    """

    def block_by_name(df: DataFrame) -> DataFrame:
        return _with_name_blocking_keys(
            lookup_join(df, profiles.select("id", "name"), ["id"], "inner"),
            rule.name_similarity,
        )

    profile_contacts = lookup_join(contacts, profiles.select("id"), ["id"], "semi")
    blocking_fn = block_by_name if rule.name_similarity > 0 else None
    return candidate_pairs(
        profile_contacts,
        rule.contact_similarity,
        min_shared=rule.min_shared_contacts,
        divide=blocking_fn,
    )


def _with_name_blocking_keys(df: DataFrame, min_similarity: float) -> DataFrame:
    """Explode ``name`` into one row per blocking key (``block``), with the key to probe for matches (``sought``).

    The longer of two names determines their maximum edit distance k. If it is split into k + 1 segments, at least one
    is unedited and is therefore a substring of the other name. Segments probe for substrings and vice versa, within
    length buckets that keep very long names from being paired with short ones.
    """
    name = F.col("name")
    length = F.length("name").cast("bigint")

    def count_segments(size: Column) -> Column:
        max_edits = F.floor(size * (1 - min_similarity) + _TOLERANCE)
        return F.greatest(F.least(max_edits + 1, size), F.lit(1))

    def length_bucket(size: Column) -> Column:
        return F.floor(F.log2(size))

    def hash_segment(index: Column) -> Column:
        start, end = (
            F.floor(boundary * length / count_segments(length))
            for boundary in (index - 1, index)
        )
        return F.xxhash64(length_bucket(length), F.substr(name, start + 1, end - start))

    def build_segment_specs(size: Column) -> Column:
        widths = (
            round_fn(size / count_segments(size)) for round_fn in (F.floor, F.ceil)
        )
        return F.array(
            *(
                F.struct(length_bucket(size).alias("band"), width.alias("width"))
                for width in widths
            )
        )

    def hash_substrings(spec: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(length - spec["width"] + 1, F.lit(1)))
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                spec["band"], F.substr(name, start, spec["width"])
            ),
        )

    match_lengths = F.sequence(
        length, F.greatest(F.floor(length / min_similarity + _TOLERANCE), length)
    )
    substring_keys = F.flatten(
        F.transform(
            F.array_distinct(
                F.flatten(F.transform(match_lengths, build_segment_specs))
            ),
            hash_substrings,
        )
    )
    segment_keys = F.transform(
        F.sequence(F.lit(1), count_segments(length)), hash_segment
    )
    # Key each substring by the bitwise complement of its hash, so that it joins to segments but not other substrings.
    blocking_keys = F.array_union(
        segment_keys, F.transform(substring_keys, lambda key: F.bitwise_not(key))
    )
    return (
        df.withColumn("block", F.explode(blocking_keys))
        .withColumn("sought", F.bitwise_not("block"))
        .drop("name")
    )


def merge_aliases(graph: PropertyGraph, aliases: DataFrame) -> PropertyGraph:
    """Merge aliases into one vertex per person, deduplicate edges and drop edges between aliases of the same person.

    A merged vertex takes its properties from a row of the surviving id.
    """
    scratch = Scratch(aliases.sparkSession)
    id_mapping, alias_count = scratch.count(
        aliases.select("id", "person_id").where("id <> person_id")
    )
    vertices = lookup_join(
        graph.vertices.where(F.col("id").isNotNull()), id_mapping, ["id"]
    )
    person_id = F.coalesce("person_id", "id")
    vertices = vertices.withColumns(
        {"id": person_id, "_survives": person_id == F.col("id")}
    ).drop("person_id")
    vertices = max_row_per_key(vertices, ["id"], ["_survives"]).drop("_survives")
    edges = _remap_edges(
        preaggregate_hot_keys(
            graph.edges, graph.edges.columns, lambda df: df.distinct()
        ),
        id_mapping,
        alias_count,
    )
    # Range partitioning splits a hub's edges and co-locates those of other vertices, helping compression and aggregation.
    range_cols = [
        column(name) for name in dict.fromkeys(["src", "dst", *edges.columns])
    ]
    edges = (
        edges.repartitionByRange(num_partitions_for_files(graph.edges), *range_cols)
        .distinct()
        .sortWithinPartitions("src")
    )
    return PropertyGraph(vertices, edges, graph.label_column)


def _remap_edges(
    edges: DataFrame, id_mapping: DataFrame, alias_count: int
) -> DataFrame:
    """Replace aliased endpoints with their ``person_id``. Only edges that pass a hash-bucket prefilter are joined."""

    def hash_bucket(col_name: str) -> Column:
        return F.pmod(
            F.xxhash64(col_name), F.lit(_HASHES_PER_ALIAS * max(alias_count, 1))
        )

    columns = edges.columns
    dtypes = dict(edges.dtypes)
    buckets = BitSet.of(id_mapping, hash_bucket("id"), Scratch(edges.sparkSession))
    edges = buckets.mark(
        buckets.mark(edges, hash_bucket("src"), "_src_moves"),
        hash_bucket("dst"),
        "_dst_moves",
    )
    # Equal values of different types hash differently, so bypass the prefilter if the id types differ.
    has_mixed_types = F.lit(
        len({dtypes["src"], dtypes["dst"], dict(id_mapping.dtypes)["id"]}) > 1
    )
    needs_lookup = F.col("_src_moves") | F.col("_dst_moves") | has_mixed_types
    remapped = edges.where(needs_lookup).withColumn(
        "_was_loop", F.col("src").eqNullSafe(F.col("dst"))
    )
    for endpoint in ("src", "dst"):
        remapped = (
            lookup_join(remapped, id_mapping, {endpoint: "id"})
            .withColumn(endpoint, F.coalesce("person_id", endpoint))
            .drop("person_id")
        )
    remapped = remapped.where(
        F.col("_was_loop") | ~F.col("src").eqNullSafe(F.col("dst"))
    ).select(*map(column, columns))
    return (
        edges.where(~needs_lookup)
        .select(*map(column, columns))
        .union(remapped.distinct())
    )
