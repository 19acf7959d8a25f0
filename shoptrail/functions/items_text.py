"""Parse items serialized as unquoted text, such as ``[{item_id=0042, item_name=Lamp, matte [8K], coupon=null}]``.

The format has no quoting or escaping, so its structure is inferred from brackets and keys:

* A list's elements are the non-empty ``{...}`` objects directly inside it.
* A field ends at a comma that is outside nested brackets and followed by ``key=``.
* Surrounding spaces are trimmed from values. ``null`` and ``(not set)`` become null; other values are preserved.
* Duplicate keys take the last value, and unknown keys are ignored.

The text is rewritten as JSON with string values and parsed with ``from_json``. Nearly all inputs have a regular
structure and take a single-pass fast path. The rest fall back to level-by-level parsing, which costs 50% more.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from shoptrail.functions.binding import let
from shoptrail.schemas import (
    PARAM_VALUE_FIELDS,
    RAW_ITEM,
    RAW_PARAM,
    STRING,
    build_schema,
    texts,
)

# A regex can match nested brackets only to a fixed depth. Deeper ones are escaped first, so any depth is supported.
_MAX_PATTERN_DEPTH = 8
_BALANCED = reduce(
    lambda inner, _: rf"[^\[\]{{}}]*+(?:[\[{{]{inner}[\]}}][^\[\]{{}}]*+)*+",
    range(_MAX_PATTERN_DEPTH),
    r"[^\[\]{}]*+",
)

# These patterns match JSON-escaped text and capture the contents of the outer brackets.
_LIST = rf"\[({_BALANCED})\]"
_PADDED_LIST = rf"(?: |\\[trn])*+{_LIST}(?: |\\[trn])*+"
_OBJECT = rf"\{{ *+({_BALANCED})\}}"

# The field pattern captures the key (absent in a malformed first field) and the trimmed value.
_KEY_LOOKAHEAD = r" *+\w++="
_VALUE = rf"(?: *+(?:[^\[\]{{}}, ]++|[\[{{]{_BALANCED}[\]}}]|,(?!{_KEY_LOOKAHEAD})))*+"
_FIELD = rf"(?:,(?={_KEY_LOOKAHEAD})|^) *+(?:(\w++)=)?+ *+({_VALUE}) *+"

# Keys with nested values, mapped to their opening bracket. _FIELD_AT_ANY_LEVEL stops matching at that bracket.
_NESTING_KEYS = {"item_params": "[", "value": "{"}
_NESTED_VALUE_START = "|".join(
    rf"(?<=\W{key}=)(?=\{bracket})" for key, bracket in _NESTING_KEYS.items()
)
_FIELD_AT_ANY_LEVEL = rf"([{{,]) *+(\w++)=(?:{_NESTED_VALUE_START}| *+({_VALUE}) *+)"
# Nulls and empty objects count as list elements in JSON, but not in this format.
_NULL_OR_EMPTY_ELEMENT = r"[\[,] *+(?:null|\{ *+\})"

# Removing these matches leaves only the brackets and any text before the first or after the last.
_BETWEEN_BRACKETS = r"(?<=[\[\]{}])[^\[\]{}]++(?!\z)"

# Placeholder values that clients send for missing fields.
_MISSING_VALUE = r':"(?:null|\(not set\))"'


def is_unbroken(text: Column) -> Column:
    """Check whether the trimmed text is a single ``[...]`` with balanced square and curly brackets."""

    def is_balanced_list(brackets: Column) -> Column:
        inner = brackets.substr(lit(2), length(brackets) - 2)
        return brackets.startswith("[") & brackets.endswith("]") & _is_balanced(inner)

    return let(
        btrim(regexp_replace(text, _BETWEEN_BRACKETS, ""), lit(" \t\r\n")),
        is_balanced_list,
    )


def count_items(text: Column) -> Column:
    """Count the items without parsing their fields. The text must satisfy ``is_unbroken``."""
    return size(_extract_objects(text, _PADDED_LIST))


def read_items(text: Column) -> Column:
    """Parse the items into an array of ``RAW_ITEM``. The text must satisfy ``is_unbroken``."""
    return coalesce(_parse_items_single_pass(text), _parse_items_by_level(text))


def _parse_items_single_pass(text: Column) -> Column:
    """Parse items in one pass. Return null unless the text has only fields, objects and lists where expected."""
    escaped = btrim(btrim(to_json(array(text)), lit("[]")), lit('"'))
    rewritten = regexp_replace(
        regexp_replace(escaped, _FIELD_AT_ANY_LEVEL, '$1"$2":"$3"'),
        _MISSING_VALUE,
        ":null",
    )
    for key, bracket in _NESTING_KEYS.items():
        rewritten = regexp_replace(rewritten, f'"{key}":""(?=\\{bracket})', f'"{key}":')
    document = concat(lit('{"items":'), rewritten, lit("}"))
    schema = build_schema(items=ArrayType(RAW_ITEM), malformed=STRING)
    parsed = from_json(document, schema, {"columnNameOfCorruptRecord": "malformed"})
    items = let(
        parsed, lambda record: when(record["malformed"].isNull(), record["items"])
    )
    return when(
        ~text.rlike(_NULL_OR_EMPTY_ELEMENT), transform(items, _fill_nested_defaults)
    )


def _fill_nested_defaults(item: Column) -> Column:
    """Default missing ``item_params`` to an empty array, and missing parameter values to a struct of nulls."""
    default_value = struct(
        *(lit(None).cast(STRING).alias(name) for name in PARAM_VALUE_FIELDS.names)
    )
    params = transform(
        item["item_params"],
        lambda param: param.withField("value", coalesce(param["value"], default_value)),
    )
    return item.withField("item_params", coalesce(params, array()))


def _parse_items_by_level(text: Column) -> Column:
    items = _parse_records(_extract_objects(text, _PADDED_LIST), texts(*RAW_ITEM.names))
    return transform(
        items,
        lambda item: item.withField("item_params", _parse_params(item["item_params"])),
    )


def _parse_params(text: Column) -> Column:
    def parse_value(value: Column) -> Column:
        return from_json(
            _object_to_json(_extract_bracket_contents(value, _OBJECT)),
            PARAM_VALUE_FIELDS,
        )

    params = _parse_records(_extract_objects(text, _LIST), texts(*RAW_PARAM.names))
    return transform(
        params, lambda param: param.withField("value", parse_value(param["value"]))
    )


def _parse_records(objects: Column, schema: StructType) -> Column:
    elements = array_join(transform(objects, _object_to_json), ",")
    return from_json(concat(lit("["), elements, lit("]")), ArrayType(schema))


def _extract_objects(text: Column, list_pattern: str) -> Column:
    """Extract the JSON-escaped contents of each object in a list. Nested lists are matched only to skip them."""
    return array_remove(
        regexp_extract_all(
            _extract_bracket_contents(text, list_pattern), lit(f"{_OBJECT}|{_LIST}"), 1
        ),
        "",
    )


def _object_to_json(contents: Column) -> Column:
    fields = regexp_replace(
        regexp_replace(contents, _FIELD, ',"$1":"$2"'), _MISSING_VALUE, ":null"
    )
    return concat(lit("{"), ltrim(fields, lit(",")), lit("}"))


def _extract_bracket_contents(text: Column, pattern: str) -> Column:
    """Return the JSON-escaped text inside the outer brackets, or an empty string if ``pattern`` doesn't match."""

    def extract(escaped: Column) -> Column:
        return regexp_extract(escaped, rf'^\["{pattern}"\]\z', 1)

    escaped = to_json(array(text))
    fallback = extract(_escape_deep_brackets(escaped))
    return let(
        extract(escaped),
        lambda contents: when(contents == "", fallback).otherwise(contents),
    )


def _escape_deep_brackets(text: Column) -> Column:
    """Replace brackets nested deeper than ``_MAX_PATTERN_DEPTH`` with JSON escapes, which ``from_json`` decodes."""

    def consume_token(acc: Column, token: Column) -> Column:
        is_opening = token.isin("[", "{")
        is_closing = token.isin("]", "}")
        depth = acc["depth"] + is_opening.cast("int")
        is_too_deep = (is_opening | is_closing) & (depth > _MAX_PATTERN_DEPTH)
        output = when(is_too_deep, concat(lit("\\u00"), F.hex(token))).otherwise(token)
        return struct(
            (depth - is_closing.cast("int")).alias("depth"),
            concat(acc["text"], output).alias("text"),
        )

    tokens = regexp_extract_all(text, lit(r"[^\[\]{}]++|."), 0)
    return aggregate(
        tokens, expr("named_struct('depth', 0, 'text', '')"), consume_token
    )["text"]


def _is_balanced(brackets: Column) -> Column:
    def update_stack(stack: Column, bracket: Column) -> Column:
        matches_top = concat(right(stack, lit(1)), bracket).isin("[]", "{}")
        return when(matches_top, left(stack, length(stack) - 1)).otherwise(
            concat(stack, bracket)
        )

    # Removing a typical item's bracket pairs, innermost first, usually leaves nothing for the stack-based scan.
    for pair in ("{}", "{}", "[]", "{}"):
        brackets = replace(brackets, lit(pair))
    return aggregate(split(brackets, ""), lit(""), update_stack) == ""
