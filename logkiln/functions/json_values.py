"""Strict JSON (RFC 8259) parsing on top of Spark's parsers.

Both parsers stop after the first value and ignore trailing content. To detect it, a hash of the input is appended
as a sentinel, which the parser only reaches if the value is followed by nothing but whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    octet_length,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substr,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from logkiln.functions.columns import ColumnOrName, as_column, let

# Spark's parsers accept keys up to MAX_NAME_LENGTH, and any valid JSON shorter than SHORTEST_REFUSED.
MAX_NAME_LENGTH, SHORTEST_REFUSED = 50_000, 1000

NESTED_TYPES = ("array", "object")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def build_parse_schema(schema: str) -> str:
    """Return the output schema of ``parse_json_object``: ``schema`` plus the sentinel and corrupt-record fields."""
    return f"{schema}, _seal bigint, _misfit string"


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object into a struct. Non-string values in string fields are returned as compact JSON.

    A field with a type mismatch is null, and the others are still parsed; use ``matches_schema`` to detect this.
    """
    text = as_column(text)
    suffix_length = when(text.endswith("}"), 1).when(text.endswith("}\r"), 2)
    # Slice by bytes to avoid the two scans of the string that counting characters would require.
    without_closing_brace = substr(
        text.cast("binary"), lit(1), octet_length(text) - suffix_length
    ).cast("string")
    with_sentinel = concat(
        without_closing_brace, lit(',"_seal":'), xxhash64(text).cast("string"), lit("}")
    )
    # Skip input that cannot be an object, because parse errors are expensive.
    without_sentinel = when(text.contains("{"), text)
    return from_json(
        coalesce(with_sentinel, without_sentinel),
        build_parse_schema(schema),
        _STRICT_JSON_OPTIONS,
    )


def matches_schema(parsed: ColumnOrName, text: ColumnOrName) -> Column:
    """Return true only if ``parse_json_object`` found exactly one object in the text, with no type mismatches.

    An empty object, or one with trailing spaces, is parsed correctly but still returns false.
    """
    parsed = as_column(parsed)
    return parsed["_misfit"].isNull() & parsed["_seal"].eqNullSafe(xxhash64(text))


def parse_strict_json(text: ColumnOrName) -> Column:
    """Parse the text as a variant; null unless it is exactly one JSON value. See ``allow_duplicate_keys``."""
    sentinel = xxhash64(text)

    def verify_and_unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            variant_get(pair, "$[0]", "variant"),
        )

    return let(
        try_parse_json(
            concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
        ),
        verify_and_unwrap,
    )


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants, keeping the last value. Spark exposes this only as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def member(value: ColumnOrName, path: str, data_type: str = "variant") -> Column:
    """Extract the field at a dotted path. As a variant, it is SQL null only if missing; a JSON null is preserved."""
    return try_variant_get(value, f"$.{path}", data_type)


def json_type(value: ColumnOrName) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``; SQL null for a missing value."""
    # Keyed by the first character of a nested value, or the first two letters of a scalar's Spark type.
    type_by_prefix = expr(
        "map('[', 'array', '{', 'object',"
        " 'ST', 'string', 'BI', 'number', 'DE', 'number', 'DO', 'number', 'BO', 'boolean', 'VO', 'null')"
    )
    # Check for nested types first, because schema inference on an array can take quadratic time.
    nested_type = try_element_at(type_by_prefix, substring(to_json(value), 1, 1))
    return coalesce(
        nested_type,
        try_element_at(type_by_prefix, substring(schema_of_variant(value), 1, 2)),
    )


def get_variant_fields(value: Column) -> Column:
    """Return the ``key`` and ``value`` of each field in a variant, or null if it is not an object."""
    return map_entries(try_variant_get(value, "$", "map<string,variant>"))


def get_string_field(value: ColumnOrName, path: str) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return when(
        json_type(member(value, path)) == "string", member(value, path, "string")
    )


def skeleton(text: ColumnOrName) -> Column:
    """Reduce valid JSON to its keys and types by emptying string values and truncating numbers to one digit."""
    return regexp_replace(
        text,
        rf'(")(?:({_STRING_BODY_PATTERN}"\s*:)|{_STRING_BODY_PATTERN}("))|(\d)[\d.eE+-]*',
        "$1$2$3$4",
    )


def from_json_with_count_maps(
    text: ColumnOrName, schema: str, map_fields: Sequence[str]
) -> Column:
    """Parse a compact JSON object whose ``map_fields`` hold counts under keys of any length, such as URLs.

    If the input is long enough for a key to exceed Spark's limit, those fields are parsed separately as key-value pairs.
    """
    options = {"mode": "FAILFAST"}
    remaining_json, entries_by_field = text, {}
    for name in map_fields:
        pattern = rf'"{name}":\{{((?:"{_STRING_BODY_PATTERN}":\d+,?)*+)\}}'
        remaining_json = regexp_replace(remaining_json, pattern, f'"{name}":null')
        pairs = regexp_replace(
            regexp_extract(text, pattern, 1),
            rf'("{_STRING_BODY_PATTERN}"):(\d+)',
            '{"k":$1,"v":$2}',
        )
        entries_by_field[name] = from_json(
            concat(lit("["), pairs, lit("]")),
            "array<struct<k:string,v:bigint>>",
            options,
        )

    def restore_map_fields(parsed: Column) -> Column:
        for name, entries in entries_by_field.items():
            parsed = parsed.withField(name, map_from_entries(entries))
        return parsed

    reassembled = let(from_json(remaining_json, schema, options), restore_map_fields)
    return when(
        octet_length(text) <= MAX_NAME_LENGTH, from_json(text, schema, options)
    ).otherwise(reassembled)


def to_compact_json(value: ColumnOrName) -> Column:
    """Serialize to JSON without whitespace, preserving nulls, non-ASCII text and map entry order."""
    return to_json(value, {"ignoreNullFields": "false"})
