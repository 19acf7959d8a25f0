"""Parsing and profiling of queue deliveries: envelopes, item payloads and item parameters."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    timestamp_millis,
    when,
    zeroifnull,
)

from shoptrail.functions import items_text
from shoptrail.functions.binding import with_pushdown_barrier
from shoptrail.functions.measures import sum_counts
from shoptrail.functions.numbers import digits, exact_integer, parse_as
from shoptrail.models import messages
from shoptrail.operators.groups import first_per_key
from shoptrail.runtime import new_work_dir
from shoptrail.schemas import ITEM_FIELDS, STRING
from shoptrail.sources.dataset import read_deliveries
from shoptrail.sources.tables import Table


def parse_envelopes(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery's body and queue attributes into typed columns.

    An invalid value becomes null without affecting other fields.
    """
    parse_error = col("event").isNull() & messages.is_parse_error()
    attributes = col("attributes")
    return messages.decode_deliveries(deliveries, with_items=False).select(
        "message_id",
        "receipt_handle",
        parse_error.alias("parse_error"),
        when(parse_error, col("body")).alias("raw_body"),
        messages.sent_epoch().alias("event_timestamp_micros"),
        *(f"event.{name}" for name in messages.REQUIRED_STRING_FIELDS),
        messages.replay_time().alias("replay_timestamp"),
        timestamp_millis(digits(attributes["SentTimestamp"], 14)).alias("sent_at"),
        digits(attributes["ApproximateReceiveCount"], 9)
        .cast("int")
        .alias("receive_count"),
        _app_build(),
    )


def payloads(deliveries: DataFrame) -> DataFrame:
    """Return the normalized ``items`` array and parse status of each delivery whose body is a JSON object.

    An unparseable payload is flagged and yields an empty array. Malformed text payloads are kept in ``kept_text``.
    """
    decoded = messages.decode_deliveries(deliveries).filter(col("event").isNotNull())
    with_counts = with_pushdown_barrier(
        decoded, "count", messages.item_count()
    ).withColumn("encoding", messages.items_encoding())
    parse_failed = col("count").isNull() & (col("encoding") != "none")
    return with_counts.select(
        "message_id",
        "receipt_handle",
        "encoding",
        zeroifnull("count").alias("item_count"),
        parse_failed.alias("errors_parsing_items"),
        when(parse_failed & (col("encoding") == "text"), col("event.items")).alias(
            "kept_text"
        ),
        coalesce(messages.sent_items(), array()).alias("items"),
    )


def extract_text_items(deliveries: DataFrame) -> DataFrame:
    """Return one row per item, with raw field values, for messages that encode their items as unquoted text."""
    items = items_text.read_items(col("event.items"))
    well_formed_items = when(items_text.is_unbroken(col("event.items")), items)
    exploded = _explode_first_delivery_items(
        deliveries, messages.items_encoding() == "text", well_formed_items
    )
    fields = (f"item.{name}" for name in ITEM_FIELDS.names)
    return exploded.select(
        "message_id", "ordinal", *fields, size("item.item_params").alias("param_count")
    )


def extract_item_parameters(deliveries: DataFrame) -> DataFrame:
    """Return one row per item parameter of each message, in either encoding, including those that silver drops."""
    return (
        _explode_first_delivery_items(
            deliveries, col("event").isNotNull(), messages.sent_items()
        )
        .select(
            "message_id",
            "ordinal",
            posexplode("item.item_params").alias("index", "param"),
        )
        .select(
            "message_id",
            col("ordinal").alias("item_ordinal"),
            (col("index") + 1).alias("param_ordinal"),
            col("param.key").alias("param_key"),
            messages.param_value(col("param")).alias("param_value"),
            exact_integer(col("param.value.int_value")).alias("param_int_value"),
        )
    )


def rejections_by_build(deliveries: DataFrame) -> DataFrame:
    """Count rejected deliveries, and messages with no valid delivery, per app build and rejection reason."""
    delivery_counts = (
        messages.decode_deliveries(deliveries, with_items=False)
        .groupBy("message_id", _app_build(), "reasons")
        .agg(count("*").alias("copies"), F.max("received_at").alias("received_at"))
    )
    has_no_valid_delivery = ~bool_or(messages.is_valid()).over(
        Window.partitionBy("message_id")
    )
    return (
        delivery_counts.withColumn("is_lost", has_no_valid_delivery)
        .withColumn("reason", explode(split("reasons", ",")))
        .groupBy("app_build", "reason")
        .agg(
            F.sum("copies").alias("deliveries"),
            count_distinct(when(col("is_lost"), col("message_id"))).alias(
                "lost_messages"
            ),
            F.max("received_at").alias("last_received_at"),
        )
    )


def count_unparseable_numbers(deliveries: DataFrame) -> DataFrame:
    """Count the non-null values per numeric item field in valid messages, and how many silver can't parse."""
    numeric_fields = [field for field in ITEM_FIELDS if field.dataType != STRING]
    parse_results = (
        struct(
            lit(field.name).alias("field"),
            col("item")[field.name].alias("sent"),
            parse_as(col("item")[field.name], field.dataType).isNull().alias("is_lost"),
        )
        for field in numeric_fields
    )
    return (
        _explode_first_delivery_items(
            deliveries, messages.is_valid(), messages.sent_items()
        )
        .select(inline(array(*parse_results)))
        .filter(col("sent").isNotNull())
        .groupBy("field", when(col("is_lost"), col("sent")).alias("lost_value"))
        .count()
        .groupBy("field")
        .agg(
            F.sum("count").alias("sent_values"),
            sum_counts(when(col("lost_value").isNotNull(), col("count"))).alias(
                "unreadable"
            ),
            F.min("lost_value").alias("example"),
        )
    )


def _app_build() -> Column:
    return col("message_attributes")["app_build"]["StringValue"].alias("app_build")


def _explode_first_delivery_items(
    deliveries: DataFrame, condition: Column, items: Column
) -> DataFrame:
    """Explode ``items`` into ``ordinal`` and ``item`` for each message's earliest delivery matching ``condition``."""
    candidates = (
        messages.decode_deliveries(deliveries)
        .filter(condition)
        .select("message_id", "received_at", "body", "event")
    )
    first_deliveries = first_per_key(
        candidates, ["message_id"], ["received_at", "body"]
    )
    exploded = first_deliveries.select(
        "message_id", posexplode(items).alias("index", "item")
    )
    return exploded.select("message_id", (col("index") + 1).alias("ordinal"), "item")


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every delivery in the queue, keeping the raw body of those that aren't valid JSON."""
    return parse_envelopes(read_deliveries(spark, data_dir))


def normalize_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the queue's item payloads as a nested table; return the encoding, item count and parse status of each.

    The table is written to ``output``, which must not exist yet, or by default to the shared working directory.
    """
    normalized = payloads(read_deliveries(spark, data_dir))
    output_dir = output or new_work_dir(spark, "payloads")
    normalized.write.parquet(output_dir)
    return Table(spark, output_dir, normalized.schema).read().drop("items")


def parse_items_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the items in the queue that are encoded as unquoted text."""
    return extract_text_items(read_deliveries(spark, data_dir))


def explode_item_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item parameter in the queue, in long format."""
    return extract_item_parameters(read_deliveries(spark, data_dir))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which app builds send invalid bodies, and how many events are permanently lost as a result."""
    return rejections_by_build(read_deliveries(spark, data_dir))


def unreadable_item_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable prices, quantities and positions in the queue, which a load would silently drop."""
    return count_unparseable_numbers(read_deliveries(spark, data_dir))
