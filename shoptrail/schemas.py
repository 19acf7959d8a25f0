"""Schemas of the inputs and stored tables, and constants for the app's events."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 4)
MONEY_TOTAL = DecimalType(38, 4)

# Event names sent by the app, in funnel order, and the supported platforms.
LIST_VIEW = "view_item_list"
PRODUCT_VIEW = "view_item"
CHECKOUT = "begin_checkout"
PURCHASE = "purchase"
FUNNEL = (LIST_VIEW, PRODUCT_VIEW, CHECKOUT, PURCHASE)
PLATFORMS = ("IOS", "ANDROID")

# Device timestamps are not unique, so the IDs act as tiebreakers.
EVENT_ORDER = ("event_timestamp", "message_id", "event_id")
ITEM_ROW_ORDER = (*EVENT_ORDER, "item_record_id")

CATEGORY_LEVELS = (
    "item_category",
    "item_category2",
    "item_category3",
    "item_category4",
    "item_category5",
)
PRODUCT_ATTRIBUTES = ("item_name", "item_brand", *CATEGORY_LEVELS)


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema with the fields of ``bases`` followed by ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def texts(*names: str) -> StructType:
    """Build a schema with a string field for each name."""
    return build_schema(**dict.fromkeys(names, STRING))


DELIVERY = build_schema(
    message_id=STRING,
    receipt_handle=STRING,
    body=STRING,
    attributes=MapType(STRING, STRING),
    message_attributes=MapType(STRING, texts("StringValue", "DataType")),
    received_at=TIMESTAMP,
)

LANDED_DELIVERY = build_schema(
    DELIVERY, parse_error=BOOLEAN, ingest_date=DATE, load_id=STRING
)

MESSAGE_FILE = texts("file_path", "file_content")

QUARANTINE = texts("source", "message_id", "receipt_handle", "raw", "reasons")

# Supported item fields and their data types in the silver layer.
ITEM_FIELDS = build_schema(
    texts("item_id", "item_name", "item_brand", "item_variant", *CATEGORY_LEVELS),
    price_in_usd=MONEY,
    price=MONEY,
    quantity=INT,
    item_revenue_in_usd=MONEY,
    item_revenue=MONEY,
    item_refund_in_usd=MONEY,
    item_refund=MONEY,
    coupon=STRING,
    affiliation=STRING,
    location_id=STRING,
    item_list_id=STRING,
    item_list_name=STRING,
    item_list_index=INT,
    promotion_id=STRING,
    promotion_name=STRING,
    creative_name=STRING,
    creative_slot=STRING,
)

# Raw item payload. All leaf fields are strings, because clients send quoted or invalid values in numeric fields.
PARAM_VALUE_FIELDS = texts("string_value", "int_value", "float_value", "double_value")
RAW_PARAM = build_schema(key=STRING, value=PARAM_VALUE_FIELDS)
RAW_ITEM = build_schema(texts(*ITEM_FIELDS.names), item_params=ArrayType(RAW_PARAM))

SILVER_EVENTS = build_schema(
    event_id=STRING,
    message_id=STRING,
    event_timestamp=TIMESTAMP,
    event_timestamp_micros=LONG,
    user_id=STRING,
    event_name=STRING,
    platform=STRING,
    replay_timestamp=TIMESTAMP,
    received_at=TIMESTAMP,
)

SILVER_ITEMS = build_schema(
    texts("item_record_id", "event_id"),
    ITEM_FIELDS,
    in_stock=INT,
    discounts=STRING,
    discount_amount=MONEY,
    total_price=MONEY,
    number_of_installments=INT,
    installment_price=STRING,
)

FACT_EVENTS = build_schema(
    event_id=STRING,
    event_timestamp=TIMESTAMP,
    user_id=STRING,
    event_name=STRING,
    platform=STRING,
    session_id=STRING,
    event_date=STRING,
    event_hour=INT,
    raw_message_id=STRING,
    processed_at=TIMESTAMP,
)

FACT_EVENT_ITEMS = build_schema(
    event_item_id=STRING,
    event_id=STRING,
    item_id=STRING,
    item_name=STRING,
    item_list_name=STRING,
    item_list_id=STRING,
    item_category=STRING,
    item_brand=STRING,
    price=MONEY,
    total_price=MONEY,
    quantity=INT,
    position_in_list=INT,
    has_discount=BOOLEAN,
    discount_amount=MONEY,
    in_stock=BOOLEAN,
)

DIM_ITEMS = build_schema(
    texts("item_sk", "item_id", *PRODUCT_ATTRIBUTES),
    first_seen_at=TIMESTAMP,
    last_seen_at=TIMESTAMP,
    is_current=BOOLEAN,
)

DIM_USERS = build_schema(
    texts("user_sk", "user_id", "first_platform", "last_platform"),
    first_seen_at=TIMESTAMP,
    last_seen_at=TIMESTAMP,
    total_sessions=INT,
    is_current=BOOLEAN,
)

LOAD_LOG = build_schema(
    load_id=STRING, loaded_at=TIMESTAMP, table_name=STRING, rows_added=LONG
)

REPAIR_LOG = build_schema(
    table_name=STRING,
    fact_id=STRING,
    row_key=LONG,
    action=STRING,
    changed_columns=STRING,
    session_id=STRING,
    event_date=STRING,
)

TABLES = {
    "queue_messages": DELIVERY,
    "bronze_files": MESSAGE_FILE,
    "silver_events": SILVER_EVENTS,
    "silver_items": SILVER_ITEMS,
    "fact_events": FACT_EVENTS,
    "fact_event_items": FACT_EVENT_ITEMS,
    "dim_items": DIM_ITEMS,
    "dim_users": DIM_USERS,
    "old_fact_events": build_schema(FACT_EVENTS, row_key=LONG),
    "old_fact_event_items": build_schema(FACT_EVENT_ITEMS, row_key=LONG),
}

LAYER_TABLES = {
    "silver": ("silver_events", "silver_items"),
    "gold": ("fact_events", "fact_event_items", "dim_items", "dim_users"),
}
