"""Simple, unoptimized reference parsers for the message formats, used to verify the Spark expressions."""

import json
import re

from shoptrail.schemas import ITEM_FIELDS, PARAM_VALUE_FIELDS

MALFORMED = object()
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def load_json(text):
    """Parse JSON, preserving numbers as their original strings. Return ``MALFORMED`` for invalid input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return MALFORMED


def inside(text, opening_bracket):
    """Strip the outer brackets from ``text``, or return None if it is not a single balanced bracket group."""
    if not text or text[0] != opening_bracket:
        return None
    bracket_stack = []
    for position, char in enumerate(text):
        if char in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[char])
        elif char in "]}" and bracket_stack.pop() != char:
            return None
        if not bracket_stack:
            return text[1:-1] if position == len(text) - 1 else None
    return None


def extract_objects(text):
    objects, depth, start = [], 0, 0
    contents = inside(text, "[") or ""
    for position, char in enumerate(contents):
        if char in "[{":
            start = position if depth == 0 else start
            depth += 1
        elif char in "]}":
            depth -= 1
            if depth == 0 and char == "}" and contents[start + 1 : position].strip(" "):
                objects.append(parse_fields(contents[start + 1 : position]))
    return objects


def parse_fields(contents):
    raw_fields, depth = [""], 0
    for position, char in enumerate(contents):
        depth += (char in "[{") - (char in "]}")
        if (
            char == ","
            and depth == 0
            and re.match(r" *\w+=", contents[position + 1 :], re.ASCII)
        ):
            raw_fields.append("")
        else:
            raw_fields[-1] += char
    pairs = (field.lstrip(" ").split("=", 1) for field in raw_fields if "=" in field)
    return {
        key: None if value.strip(" ") in ("null", "(not set)") else value.strip(" ")
        for key, value in pairs
    }


def parse_text_items(text):
    """Parse an unquoted payload into nested items, or return None if it is malformed."""

    def parse_param_value(value):
        fields = parse_fields(inside(value, "{") or "")
        return {name: fields.get(name) for name in PARAM_VALUE_FIELDS.names}

    def build_item(fields):
        raw_params = fields.get("item_params")
        params = [
            {"key": param.get("key"), "value": parse_param_value(param.get("value"))}
            for param in extract_objects(raw_params)
        ]
        return {name: fields.get(name) for name in ITEM_FIELDS.names} | {
            "item_params": params
        }

    text = text.strip(" \t\r\n")
    return (
        None
        if inside(text, "[") is None
        else [build_item(fields) for fields in extract_objects(text)]
    )
