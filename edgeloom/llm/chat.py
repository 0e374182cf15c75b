"""Convert logged conversations into training text, using only Spark SQL functions.

A service that logs every request stores a conversation again after each turn, so training on the log would overweight
the early turns. Each turn gets a rolling hash of the conversation up to that point. A conversation whose last hash
occurs in the middle of another is a prefix of that one, and an anti-join removes it before rendering.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.arrays import record, prefix_scan
from edgeloom.llm.rows import broadcast_if_small
from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.operators.ordered import add_window_columns
from edgeloom.scratch import Scratch

UNKNOWN_ROLE = "unknown"

_MESSAGE_KEY = ["conv_id", "turn", "digest"]
_PART_KEY = ["conv_id", "part"]
_HASH_COLUMNS = ["high", "low"]
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, role, ``after_role``, text, ``end``, ``after_message``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_message: str = "\n"
    trained_role: str = "assistant"

    def defused(self, value: Column) -> Column:
        """Escape start and end markers with a space after their first character, to prevent message injection."""
        for marker in (self.start, self.end):
            if len(marker) > 1:
                value = F.replace(
                    value, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return value


def format_chats(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    *,
    turns_per_part: int = 1_000,
) -> DataFrame:
    """Deduplicate and render conversations, dropping any that is a prefix of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Among identical conversations, the lowest id is kept
    and ``n_copies`` counts them. Only the order of the turn numbers matters. The result has ``conv_id``, ``part``,
    ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``: the ``start`` and exclusive ``end`` offsets, in code
    points, of the trained role's messages. Each conversation is one row (part 0) unless it exceeds ``turns_per_part``
    turns, in which case it is split into parts so that no task has to hold all of it.

    Duplicate rows count once. Distinct messages with the same turn number are all kept, ordered by digest, and null
    turn numbers sort last. A null role becomes ``unknown`` and a null text becomes empty. Text is never truncated.
    Rows with a null ``conv_id`` are dropped. Empty input gives an empty result.
    """
    scratch = Scratch(turns.sparkSession)
    messages = _with_parts(_prepare_messages(turns), turns_per_part, scratch)
    deduplicated = _deduplicate_conversations(
        _prefix_hashes(messages, turns_per_part, scratch), scratch
    )
    deduplicated = deduplicated.withColumn(
        "part", F.explode(F.sequence(F.lit(0), "part"))
    )
    parts = messages.groupBy(_PART_KEY).agg(
        F.collect_set(F.struct("turn", "role", "text")).alias("messages")
    )
    return _render_parts(
        parts.join(deduplicated, _PART_KEY), template or ChatTemplate()
    )


def _digest(role: Column, text: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)))


def _prepare_messages(turns: DataFrame) -> DataFrame:
    """Drop rows with a null ``conv_id``, fill the remaining nulls, and add a ``digest`` of the role and text."""
    filled = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return filled.withColumn("digest", _digest(F.col("role"), F.col("text")))


def _with_parts(
    messages: DataFrame, turns_per_part: int, scratch: Scratch
) -> DataFrame:
    """Add each message's ``part``. Only conversations with over ``turns_per_part`` rows need row numbering."""
    sizes = messages.groupBy("conv_id").count()
    long_conv_ids, row_count = scratch.count(
        sizes.where(F.col("count") > turns_per_part).select("conv_id")
    )
    message_keys = (
        lookup_join(
            messages, broadcast_if_small(long_conv_ids, row_count), ["conv_id"], "semi"
        )
        .select(_MESSAGE_KEY)
        .distinct()
    )
    numbered = add_window_columns(
        message_keys,
        ["conv_id"],
        ["turn", "digest"],
        sum_before={"before": F.lit(1)},
        scratch=scratch,
    )
    assignments = numbered.select(
        *_MESSAGE_KEY, F.floor(F.col("before") / turns_per_part).alias("part")
    )
    overflow, row_count = scratch.count(assignments.where(F.col("part") > 0))
    return lookup_join(
        messages, broadcast_if_small(overflow, row_count), _MESSAGE_KEY
    ).withColumn("part", F.coalesce("part", F.lit(0)))


def _prefix_hashes(
    messages: DataFrame, turns_per_part: int, scratch: Scratch
) -> DataFrame:
    """Return each part's ``is_last`` flag and ``prefixes``, the 128-bit hashes of the conversation up to each turn.

    Within a part, the rolling hash XORs in a hash of each message and its position. It is seeded with a sum over the
    earlier parts, which can be computed block by block for a conversation of any length.
    """
    digests = F.sort_array(F.collect_set(F.struct("turn", "digest")))["digest"]
    parts = scratch.keep(messages.groupBy(_PART_KEY).agg(digests.alias("digests")))
    is_single_part = (F.col("part") == 0) & (F.size("digests") < turns_per_part)
    seeds = {
        hash_column: F.xxhash64(F.lit(hash_column), "part", "digests").cast(
            "decimal(28, 0)"
        )
        for hash_column in _HASH_COLUMNS
    }
    lead_columns = {"next": F.col("part")}
    seeded_parts = add_window_columns(
        parts.where(~is_single_part),
        ["conv_id"],
        ["part"],
        sum_before=seeds,
        first_after=lead_columns,
        scratch=scratch,
    )

    def rolling_hashes(hash_column: str) -> Column:
        seed = F.when(F.col("part") > 0, F.col(hash_column))
        turn_hashes = F.transform(
            "digests",
            lambda digest, index: F.xxhash64(F.lit(hash_column), seed, index, digest),
        )
        return prefix_scan(turn_hashes, lambda acc, x: acc.bitwiseXOR(x)).alias(
            hash_column
        )

    return union_all([parts.where(is_single_part), seeded_parts]).select(
        *_PART_KEY,
        F.col("next").isNull().alias("is_last"),
        F.arrays_zip(*map(rolling_hashes, _HASH_COLUMNS)).alias("prefixes"),
    )


def _deduplicate_conversations(parts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``conv_id``, ``n_copies`` and last ``part`` of the conversations to keep.

    Exact duplicates are collapsed first, so their prefixes are exploded only once. Each task then reduces the prefixes
    to one row per hash, so a greeting that opens most conversations doesn't become a hot key.
    """
    aggregates = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    distinct_parts = scratch.keep(
        parts.groupBy("part", "is_last", "prefixes").agg(*aggregates)
    )
    final_hash = F.inline(F.slice("prefixes", -1, 1))
    proper_prefixes = F.inline(
        F.slice("prefixes", 1, F.size("prefixes") - F.col("is_last").cast("int"))
    )
    conversations = distinct_parts.where("is_last").select(
        *_PART_KEY, "n_copies", final_hash
    )
    return conversations.join(
        distinct_parts.select(proper_prefixes).distinct(), _HASH_COLUMNS, "anti"
    ).drop(*_HASH_COLUMNS)


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    # Digests don't compress, so recomputing them is cheaper than shuffling them with the texts.
    def with_sort_key(message: Column) -> Column:
        return record(
            turn=message.turn,
            digest=_digest(message.role, message.text),
            role=message.role,
            text=message.text,
        )

    def render_message(message: Column) -> Column:
        header = F.concat(
            F.lit(template.start),
            template.defused(message.role),
            F.lit(template.after_role),
        )
        rendered = F.concat(
            header,
            template.defused(message.text),
            F.lit(template.end + template.after_message),
        )
        return record(
            text=rendered,
            head_chars=F.length(header),
            is_trained=message.role == template.trained_role,
        )

    def get_trained_span(message: Column, end_offset: Column) -> Column:
        start = end_offset - F.length(message.text) + message.head_chars
        end = end_offset - len(template.after_message)
        return F.when(message.is_trained, record(start=start, end=end))

    end_offsets = prefix_scan(
        F.transform("pieces.text", lambda text: F.length(text)), operator.add
    )
    return parts.withColumn(
        "pieces",
        F.transform(
            F.sort_array(F.transform("messages", with_sort_key)), render_message
        ),
    ).select(
        "conv_id",
        "part",
        F.size("messages").alias("n_turns"),
        "n_copies",
        F.array_join("pieces.text", "").alias("text"),
        F.array_compact(F.zip_with("pieces", end_offsets, get_trained_span)).alias(
            "trained_spans"
        ),
    )
