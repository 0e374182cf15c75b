"""Typed access to schemaless JSON.

JSON is parsed once into Spark's variant type, which distinguishes ``true`` from ``"true"`` and allows a field's type to
vary between rows. Paths are dotted field names, such as ``networkAcls.defaultAction``.
"""

from __future__ import annotations

import operator
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.arrays import bind, prefix_scan

# Maps a variant's SQL type name prefix to its JSON type. All other SQL types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}
# Regenerated on every run to avoid collisions with stored data.
_END_SENTINEL = uuid.uuid4().hex
# Matches a string literal, a structural character, or a sequence of any other characters.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},]|[^"\[\]{},]++'
# This character never appears unescaped in valid JSON.
_SPLIT_DELIMITER = "\x01"


def with_json_object(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into column ``name``, or null if it is not a JSON object. Duplicate keys keep the last value.

    Spark rejects duplicate keys by default, so this enables ``spark.sql.variant.allowDuplicateKeys`` on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first value. Wrap the input in an array with a sentinel to detect trailing content.
    wrapped_df = df.withColumn(
        name,
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))),
    )
    is_object = F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & (
        F.try_variant_get(name, "$[1]", "string") == _END_SENTINEL
    )
    # The explode blocks predicate pushdown, so the JSON is not reparsed for each downstream filter.
    return wrapped_df.withColumn(
        name,
        F.explode(
            F.array(F.when(is_object, F.try_variant_get(name, "$[0]", "variant")))
        ),
    )


def field(value: Column, path: str) -> Column:
    """Return the field as a variant, or null if it is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def field_text(value: Column, path: str) -> Column:
    """Return the field cast to string, or null if it is missing or JSON null."""
    return F.try_variant_get(value, f"$.{path}", "string")


def string_field(value: Column, path: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(field(value, path)) == "STRING", field_text(value, path)
    )


def is_true(value: Column, path: str) -> Column:
    """Return whether the field is the JSON boolean ``true``. The result is never null."""
    return field_text(value, path).eqNullSafe("true") & (
        F.schema_of_variant(field(value, path)) == "BOOLEAN"
    )


def list_field(value: Column, path: str) -> Column:
    """Return the field's elements if it is a JSON array, otherwise null."""
    return F.try_variant_get(value, f"$.{path}", "array<variant>")


def fields(value: Column) -> Column:
    """Return an object's top-level fields as a map from name to variant."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return F.coalesce(F.try_element_at(type_map, sql_type), F.lit("number"))


def with_string_field(json_text: Column, name: str, value: Column) -> Column:
    """Set a top-level string field in a serialized JSON object, or remove it if ``value`` is null.

    The field is written last. All other members are preserved byte for byte.
    """
    new_member = F.regexp_replace(
        F.to_json(F.struct(value.alias(name))), r"\A.|.\z", ""
    )

    def has_different_key(member: Column) -> Column:
        return (
            F.get(F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}"))), 0)
            != name
        )

    def rebuild_object(parts: Column) -> Column:
        other_members = F.filter(
            F.slice(parts, 2, F.size(parts) - 2), has_different_key
        )
        members = F.concat_ws(",", other_members, F.when(value.isNotNull(), new_member))
        return F.concat(
            parts[0], F.lit("{"), members, F.lit("}"), F.element_at(parts, -1)
        )

    return bind(
        bind(F.regexp_extract_all(json_text, F.lit(_TOKEN), 0), _split_top_level),
        rebuild_object,
    )


def _split_top_level(tokens: Column) -> Column:
    """Split a tokenized JSON object into its leading text, top-level members and trailing text."""
    depth_deltas = F.transform(
        tokens,
        lambda token: token.isin("{", "[").cast("int")
        - token.isin("}", "]").cast("int"),
    )

    def mark_boundary(token: Column, depth_after: Column) -> Column:
        is_boundary = F.when(token == "}", depth_after == 0).otherwise(
            token.isin("{", ",") & (depth_after == 1)
        )
        return F.when(is_boundary, _SPLIT_DELIMITER).otherwise(token)

    return F.split(
        F.array_join(
            F.zip_with(tokens, prefix_scan(depth_deltas, operator.add), mark_boundary),
            "",
        ),
        _SPLIT_DELIMITER,
    )
