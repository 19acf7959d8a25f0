"""Strict JSON parsing on top of ``from_json``.

On its own, ``from_json`` ignores trailing content after the first value, normalizes numbers parsed as strings
(``1.50`` becomes ``1.5``), and parses the array ``[]`` and the string ``"[]"`` to the same string. Each of
these would change which messages are valid or alter their contents.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from shoptrail.functions.binding import let
from shoptrail.schemas import STRING, build_schema

# Prefixed with a Unicode noncharacter to avoid collisions with client-supplied keys.
TYPE_MARKER_FIELD = "\ufdd0opening"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# A quote right after a letter or digit can only close a string, so this never matches a number inside a string.
_NUMBER_FIELD = rf'("(?<=\w")\s*+:\s*+)({_NUMBER})'


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct; null unless it is exactly one well-formed JSON object matching ``schema``.

    String fields accept any value: numbers and booleans verbatim, arrays and objects as JSON text.
    """
    quoted = regexp_replace(text, _NUMBER_FIELD, '$1"$2"')
    return let(
        _parse_with_sentinels(quoted, build_schema(schema, seal=STRING)),
        lambda parsed: parsed.dropFields("seal"),
    )


def is_well_formed(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value of any type."""
    is_null_literal = text.rlike(r"^[ \t\r\n]*null[ \t\r\n]*\z")
    return _parse_with_sentinels(text, STRING).isNotNull() | is_null_literal.eqNullSafe(
        True
    )


def parse_json_array(json_array: Column, element_type: DataType) -> Column:
    """Parse a well-formed JSON array. Values that don't match the schema become null without affecting the rest."""
    from_variant = try_parse_json(json_array).try_cast(ArrayType(element_type))
    # Variants don't support objects with duplicate keys, so fall back to parsing each element separately.
    fallback = transform(
        from_json(json_array, ArrayType(STRING)),
        lambda element: from_json(element, element_type),
    )
    return coalesce(from_variant, fallback)


def add_type_marker(text: Column, key: str) -> Column:
    """Add a ``TYPE_MARKER_FIELD`` sibling to each occurrence of ``key`` to record its value's JSON type.

    The marker is the value's first character, such as ``[`` for an array, and is empty for a string.
    """
    return regexp_replace(
        text,
        rf'"{key}"(?<!\\"{key}")\s*+:\s*+(?=([^"]?))',
        f'"{TYPE_MARKER_FIELD}":"$1",$0',
    )


def _parse_with_sentinels(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` between two sentinels in a JSON array; null unless exactly those three elements result.

    The sentinels contain a hash of the text, so the input can't forge them.
    """
    schema = build_schema(values=ArrayType(data_type), malformed=STRING)

    def parse(bound_text: Column) -> Column:
        text_hash = xxhash64(bound_text).cast("string")
        sentinel = concat(lit('{"seal":"'), text_hash, lit('"}'))
        document = concat(
            lit('{"values":['),
            sentinel,
            lit(","),
            bound_text,
            lit(","),
            sentinel,
            lit("]}"),
        )

        def is_sentinel(value: Column) -> Column:
            return (
                value == sentinel if data_type == STRING else value["seal"] == text_hash
            )

        def extract_value(parsed: Column) -> Column:
            before, value, after = (get(parsed["values"], index) for index in range(3))
            is_valid = parsed["malformed"].isNull() & (size(parsed["values"]) == 3)
            return when(is_valid & is_sentinel(before) & is_sentinel(after), value)

        return let(from_json(document, schema, _STRICT_JSON_OPTIONS), extract_value)

    return let(text, parse)
