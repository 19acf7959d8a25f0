"""Silver layer: one typed row per message and one flattened row per item."""

from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    posexplode,
    struct,
    substring_index,
    transform,
    when,
)

from shoptrail.functions.binding import with_pushdown_barrier
from shoptrail.functions.keys import surrogate_key
from shoptrail.functions.measures import line_amount, sum_amounts
from shoptrail.functions.numbers import nearest_integer, parse_as
from shoptrail.functions.times import from_epoch, utc_date
from shoptrail.models import messages
from shoptrail.operators.groups import top_per_group
from shoptrail.schemas import ITEM_FIELDS, SILVER_ITEMS, STRING, TIMESTAMP
from shoptrail.settings import DEFAULT_SETTINGS

# The parameter keys that map to each silver column, spelled as clients send them.
PARAM_KEYS = {
    "discounts": ("discounts",),
    "discount_amount": ("discountt", "discount", "discount_amount"),
    "total_price": ("totalPrice",),
    "number_of_installments": ("number_of_installments",),
    "installment_price": ("installment_price",),
}


def deliveries_to_records(
    deliveries: DataFrame, epoch_unit: str = DEFAULT_SETTINGS.epoch_unit
) -> DataFrame:
    """Convert deliveries with a ``load_id`` to *bronze records*, the common input schema for silver."""
    records = messages.decode_deliveries(deliveries).select(
        concat_ws("/", "load_id", "receipt_handle").alias("source"),
        "message_id",
        "receipt_handle",
        col("body").alias("raw"),
        "reasons",
        "event",
        lit(True).alias("is_delivery"),
        lit(None).cast(STRING).alias("file_path"),
        "received_at",
    )
    return _with_event_time(records, epoch_unit)


def files_to_records(
    files: DataFrame, epoch_unit: str = DEFAULT_SETTINGS.epoch_unit
) -> DataFrame:
    """Convert single-message files to bronze records.

    The upstream writer already converted parsable item text to an array, so only array payloads are kept.
    """
    array_items = when(messages.items_encoding() == "array", col("event.items"))
    records = messages.decode_files(files).select(
        col("file_path").alias("source"),
        "message_id",
        "receipt_handle",
        col("file_content").alias("raw"),
        "reasons",
        col("event").withField("items", array_items).alias("event"),
        lit(False).alias("is_delivery"),
        "file_path",
        lit(None).cast(TIMESTAMP).alias("received_at"),
    )
    # Paths uniquely identify files, so raw content is needed only for quarantined records.
    return _with_event_time(records, epoch_unit).withColumn(
        "raw", when(~messages.is_valid(), col("raw"))
    )


def deduplicate_valid_records(records: DataFrame) -> DataFrame:
    """Keep one record per message: its first valid file, or else its earliest valid delivery."""
    priority_cols = ["is_delivery", "file_path", "received_at", "raw"]
    payload_cols = ["event", "event_timestamp"]
    candidates = records.filter(messages.is_valid()).select(
        "message_id", *priority_cols, *payload_cols
    )
    # Ranking only sorts these wide rows. An aggregate would sort them too, and copy each into and out of its buffer.
    deduplicated = top_per_group(
        candidates, ["message_id"], [*priority_cols, *payload_cols], 1, "copy_number"
    )
    return deduplicated.select("message_id", *payload_cols)


def silver_events(records: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build one silver event per message from the output of ``deduplicate_valid_records``."""
    return records.select(
        surrogate_key("message_id").alias("event_id"),
        "message_id",
        "event_timestamp",
        messages.sent_epoch().alias("event_timestamp_micros"),
        *(f"event.{name}" for name in messages.REQUIRED_STRING_FIELDS),
        messages.replay_time().alias("replay_timestamp"),
        lit(loaded_at).alias("received_at"),
    )


def silver_items(records: DataFrame) -> DataFrame:
    """Build silver items from the output of ``deduplicate_valid_records`` with an ``event_id`` added.

    An item's key is ``<event_id>-<ordinal>``. Parameters are pivoted to columns within each row, so no
    shuffle is needed.
    """
    exploded = records.select(
        "event_id", posexplode(messages.sent_items()).alias("index", "item")
    )
    return with_pushdown_barrier(exploded, "params", _pivoted_params()).select(
        *_item_columns()
    )


def item_ordinal() -> Column:
    """Return the 1-based position of a ``silver_items`` row within its message."""
    return substring_index("item_record_id", "-", -1).cast("int")


def item_rows(events: DataFrame, items: DataFrame) -> DataFrame:
    """Join silver items to their events, dropping items with no matching event."""
    return items.join(events, "event_id")


def item_rows_with_list(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``item_rows`` with a non-null ``item_list_name``."""
    return item_rows(events, items.filter(col("item_list_name").isNotNull()))


def item_rows_with_product(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``item_rows`` with a non-null ``item_id``."""
    return item_rows(events, items.filter(col("item_id").isNotNull()))


def with_item_totals(events: DataFrame, items: DataFrame) -> DataFrame:
    """Add each event's item count (``item_rows``) and total ``amount``; both are 0 if it has no items."""
    totals = items.groupBy("event_id").agg(
        count("*").alias("item_rows"), sum_amounts(line_amount()).alias("amount")
    )
    return events.join(totals, "event_id", "left").fillna(0, ["item_rows", "amount"])


def event_dates(events: DataFrame) -> list[date]:
    """Return the distinct UTC event dates."""
    return [
        day
        for (day,) in events.select(utc_date("event_timestamp")).distinct().collect()
    ]


def last_load_date(events: DataFrame) -> date:
    """Return the UTC date of the latest ``received_at``, or today if there are no events."""
    return (
        events.agg(utc_date(F.max("received_at"))).first()[0]
        or datetime.now(UTC).date()
    )


def _with_event_time(records: DataFrame, epoch_unit: str) -> DataFrame:
    """Add ``event_timestamp``, marking the record invalid if its epoch value is too large for the unit."""
    event_time = from_epoch(messages.sent_epoch(), epoch_unit)
    reasons = coalesce("reasons", when(event_time.isNull(), "event_timestamp"))
    return records.withColumns({"event_timestamp": event_time, "reasons": reasons})


@cache
def _item_columns() -> tuple[Column, ...]:
    """Build the silver item columns from ``event_id``, ``index``, ``item`` and ``params``."""
    source_paths = {name: f"item.{name}" for name in ITEM_FIELDS.names} | {
        name: f"params.{name}" for name in PARAM_KEYS
    }
    columns = {
        name: parse_as(col(path), SILVER_ITEMS[name].dataType)
        for name, path in source_paths.items()
    }
    ordinal = col("index") + 1
    columns |= {
        "item_record_id": concat_ws("-", "event_id", ordinal),
        "event_id": col("event_id"),
        "quantity": coalesce(columns["quantity"], lit(1)),
        "item_list_index": coalesce(columns["item_list_index"], ordinal),
        "in_stock": col("params.in_stock"),
    }
    return tuple(columns[name].alias(name) for name in SILVER_ITEMS.names)


@cache
def _pivoted_params() -> Column:
    """Pivot an item's parameters into a struct. Duplicates resolve to the lexicographic maximum: '9' > '10'."""

    def max_param_value(
        keys: tuple[str, ...], extract_value: Callable[[Column], Column]
    ) -> Column:
        values = transform(
            "item.item_params",
            lambda param: when(param["key"].isin(*keys), extract_value(param)),
        )
        return array_max(values)

    return struct(
        max_param_value(
            ("in_stock",), lambda param: nearest_integer(param["value"]["int_value"])
        ).alias("in_stock"),
        *(
            max_param_value(keys, messages.param_value).alias(name)
            for name, keys in PARAM_KEYS.items()
        ),
    )
