"""Decode and validate queue deliveries and bronze files.

A body is *valid* if it is a JSON object whose ``user_id``, ``event_name`` and ``platform`` are not null and
whose ``event_timestamp`` is 1 to 17 digits, quoted or not. Unknown names, empty strings and any state of
``items`` are accepted: dropping an event is more costly than keeping an anomalous one.

Building the large expressions here takes thousands of JVM calls. They are cached so that a stream builds
them once rather than for every micro-batch.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    json_array_length,
    lit,
    nullif,
    struct,
    substr,
    to_json,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from shoptrail.functions import items_text, json_text
from shoptrail.functions.binding import let, with_pushdown_barrier
from shoptrail.functions.numbers import digits
from shoptrail.functions.times import from_iso_8601
from shoptrail.schemas import PARAM_VALUE_FIELDS, RAW_ITEM, STRING, build_schema, texts

REQUIRED_STRING_FIELDS = ("user_id", "event_name", "platform")

_EVENT_SCHEMA = texts("event_timestamp", *REQUIRED_STRING_FIELDS, "replay_timestamp")
_EVENT_WITH_ITEMS_SCHEMA = build_schema(
    _EVENT_SCHEMA, texts("items", json_text.TYPE_MARKER_FIELD)
)
_FILE_HEADER_SCHEMA = texts("message_id", "receipt_handle")


def decode_deliveries(deliveries: DataFrame, *, with_items: bool = True) -> DataFrame:
    """Add ``event`` (the parsed body, null if not a JSON object) and ``reasons`` (null if valid).

    Items make up most of a body, so ``with_items=False`` is faster.
    """
    return with_pushdown_barrier(
        deliveries, "event", _parse_body_event(with_items)
    ).withColumn("reasons", _delivery_rejection_reasons())


def decode_files(files: DataFrame, *, with_items: bool = True) -> DataFrame:
    """Add ``is_readable``, ``message_id``, ``receipt_handle``, ``event`` and ``reasons`` to landed files.

    A file is readable if it is a single well-formed JSON object, and valid if it also has a message id and a
    valid body.
    """
    decoded = _with_document(files, _parse_file_document(with_items)).withColumnRenamed(
        "body", "event"
    )
    return decoded.withColumn("reasons", _file_rejection_reasons())


def to_message_files(deliveries: DataFrame) -> DataFrame:
    """Convert landed deliveries to single-message files, nesting JSON bodies and storing others as strings."""
    file_name = concat_ws(
        "_", unix_micros("received_at"), "message_id", "receipt_handle", "load_id"
    )
    path = concat(
        translate(col("ingest_date").cast(STRING), "-", "/"),
        lit("/"),
        file_name,
        lit(".json"),
    )
    is_nested = col("body").isNotNull() & ~col("parse_error")
    text_body = when(~is_nested, col("body")).alias("body")
    envelope = struct(
        "message_id",
        "receipt_handle",
        "attributes",
        "message_attributes",
        "parse_error",
        text_body,
    )
    envelope_json = to_json(envelope, {"ignoreNullFields": "true"})
    nested_json = concat(
        lit('{"body":'), "body", lit(","), substr(envelope_json, lit(2))
    )
    return deliveries.select(
        path.alias("file_path"),
        when(is_nested, nested_json).otherwise(envelope_json).alias("file_content"),
    )


def decode_file_headers(files: DataFrame) -> DataFrame:
    """Add only ``is_readable``, ``message_id`` and ``receipt_handle`` to landed files."""
    return _with_document(files, _parse_file_header())


def is_valid() -> Column:
    """Return whether a decoded delivery or file passed validation."""
    return col("reasons").isNull()


@cache
def is_parse_error() -> Column:
    """Return whether a delivery's body fails to parse as a single well-formed JSON value."""
    return ~json_text.is_well_formed(col("body"))


@cache
def sent_epoch() -> Column:
    """Parse a decoded event's ``event_timestamp`` as a number; null unless it is 1 to 17 digits."""
    return digits(col("event.event_timestamp"), 17)


@cache
def replay_time() -> Column:
    """Parse a decoded event's ``replay_timestamp``; null unless it is ISO 8601."""
    return from_iso_8601(col("event.replay_timestamp"))


@cache
def items_encoding() -> Column:
    """Return the encoding of a decoded event's items: ``array``, ``text``, ``none`` or ``other``."""
    payload = col("event.items")
    # The type marker is missing only when the JSON key itself contains escape sequences.
    inferred_marker = when(json_array_length(payload).isNull(), "").otherwise("[")
    type_marker = coalesce(col("event")[json_text.TYPE_MARKER_FIELD], inferred_marker)
    return (
        when(payload.isNull(), "none")
        .when(type_marker == "[", "array")
        .when(type_marker == "", "text")
        .otherwise("other")
    )


@cache
def item_count() -> Column:
    """Count a decoded event's items; null if the payload is missing or malformed."""
    payload = col("event.items")
    return _select_by_encoding(
        json_array_length(payload), items_text.count_items(payload)
    )


@cache
def sent_items() -> Column:
    """Parse a decoded event's items from either encoding into one nested schema; null if missing or malformed."""
    payload = col("event.items")
    return _select_by_encoding(
        json_text.parse_json_array(payload, RAW_ITEM), items_text.read_items(payload)
    )


def param_value(param: Column) -> Column:
    """Return a parameter's first non-null value field, unparsed."""
    return coalesce(*(param["value"][field] for field in PARAM_VALUE_FIELDS.names))


def _select_by_encoding(from_array: Column, from_text: Column) -> Column:
    encoding = items_encoding()
    is_parsable_text = (encoding == "text") & items_text.is_unbroken(col("event.items"))
    return when(encoding == "array", from_array).when(is_parsable_text, from_text)


@cache
def _parse_body_event(with_items: bool) -> Column:
    return json_text.parse_json_object(*_text_and_event_schema("body", with_items))


@cache
def _parse_file_header() -> Column:
    return json_text.parse_json_object(col("file_content"), _FILE_HEADER_SCHEMA)


@cache
def _parse_file_document(with_items: bool) -> Column:
    text, event_schema = _text_and_event_schema("file_content", with_items)
    # A non-object body fails the nested schema, but the file still counts as readable.
    header_only = let(
        _parse_file_header(),
        lambda header: header.withField("body", lit(None).cast(event_schema)),
    )
    return coalesce(
        json_text.parse_json_object(
            text, build_schema(_FILE_HEADER_SCHEMA, body=event_schema)
        ),
        header_only,
    )


def _text_and_event_schema(column: str, with_items: bool) -> tuple[Column, StructType]:
    if with_items:
        return json_text.add_type_marker(col(column), "items"), _EVENT_WITH_ITEMS_SCHEMA
    return col(column), _EVENT_SCHEMA


def _with_document(files: DataFrame, document: Column) -> DataFrame:
    parsed = with_pushdown_barrier(files, "document", document)
    return parsed.select(
        *files.columns, col("document").isNotNull().alias("is_readable"), "document.*"
    )


@cache
def _delivery_rejection_reasons() -> Column:
    return _validation_errors(
        if_no_object=when(is_parse_error(), "not_json").otherwise("not_object")
    )


@cache
def _file_rejection_reasons() -> Column:
    return when(
        col("is_readable"), _validation_errors(if_no_object=lit("not_object"))
    ).otherwise("unreadable")


def _validation_errors(if_no_object: Column) -> Column:
    """Return a message's validation errors as a comma-separated string; null if there are none."""
    missing_fields = (
        when(col("event")[name].isNull(), name) for name in REQUIRED_STRING_FIELDS
    )
    invalid_fields = array(
        when(sent_epoch().isNull(), "event_timestamp"), *missing_fields
    )
    body_errors = when(col("event").isNull(), array(if_no_object)).otherwise(
        invalid_fields
    )
    return nullif(
        concat_ws(",", when(col("message_id").isNull(), "message_id"), body_errors),
        lit(""),
    )
