"""Bronze layer audits to run before a load or replay."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    isnotnull,
    map_keys,
    octet_length,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from shoptrail.functions import json_text
from shoptrail.functions.binding import with_pushdown_barrier
from shoptrail.functions.times import folder_date
from shoptrail.models import messages
from shoptrail.operators.ordered import with_row_number
from shoptrail.plans.bronze import land_deliveries
from shoptrail.runtime import checkpointed
from shoptrail.schemas import STRING, build_schema, texts
from shoptrail.sources.dataset import (
    read_bronze_files,
    read_deliveries,
    create_working_store,
)
from shoptrail.sources.inbox import filter_by_arrival_date
from shoptrail.sources.store import Load, Store, is_store

REPLAY_START = date(2024, 2, 28)
REPLAY_END = date(2024, 3, 1)
AUDIT_START = date(2024, 3, 2)
AUDIT_END = date(2024, 3, 5)

_JSON_OBJECT_SCHEMA = MapType(STRING, STRING)


def readability_by_day(files: DataFrame) -> DataFrame:
    """Count total, readable and valid files per folder date. Undated paths are grouped under null."""
    return (
        messages.decode_files(files, with_items=False)
        .groupBy(folder_date("file_path").alias("folder_date"))
        .agg(
            count("*").alias("files"),
            count_if("is_readable").alias("readable"),
            count_if(~col("is_readable")).alias("unreadable"),
            count_if(messages.is_valid()).alias("valid_files"),
            count_distinct("message_id").alias("messages"),
            F.sum(octet_length("file_content")).alias("content_bytes"),
        )
    )


def audit_bronze(
    store: Store, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Count total, readable, valid and in-range bronze records per ``origin`` and ``arrival_date``."""

    def union_sources(
        deliveries: DataFrame, files: DataFrame, *columns: str
    ) -> DataFrame:
        delivery_records = deliveries.selectExpr(
            "'delivery' AS origin", "ingest_date AS arrival_date", *columns
        )
        return delivery_records.union(
            files.selectExpr("'file'", "folder_date", *columns)
        )

    deliveries, files = store.bronze_between(None, None)
    decoded = messages.decode_deliveries(deliveries, with_items=False).withColumn(
        "is_readable", isnotnull("event")
    )
    audit_columns = ("is_readable", "reasons", "message_id")
    records = union_sources(
        decoded, messages.decode_files(files, with_items=False), *audit_columns
    )
    selected_records = union_sources(
        *store.bronze_between(start, end), "true AS is_selected"
    )
    return (
        records.unionByName(selected_records, allowMissingColumns=True)
        .groupBy("origin", "arrival_date")
        .agg(
            count("is_readable").alias("records"),
            count_if("is_readable").alias("readable"),
            count_if(~col("is_readable")).alias("unreadable"),
            count_if(col("is_readable") & messages.is_valid()).alias("valid"),
            count_distinct(when(col("is_readable"), col("message_id"))).alias(
                "messages"
            ),
            count("is_selected").alias("selected"),
        )
    )


def build_replay_manifest(
    files: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """List the files in an arrival date range with their message IDs, numbered by path (arrival order)."""
    manifest = messages.decode_file_headers(
        filter_by_arrival_date(files, start, end)
    ).select("file_path", "folder_date", "message_id")
    # Row numbering samples its input first, so checkpoint to avoid parsing every file twice.
    return with_row_number(checkpointed(manifest), [], ["file_path"], "file_number")


def count_payload_keys(files: DataFrame) -> DataFrame:
    """Count occurrences of each key in payload bodies, items and item parameters, including undeclared keys."""
    marked_json = json_text.add_type_marker(col("file_content"), "items")
    parsed = with_pushdown_barrier(
        files,
        "sent",
        json_text.parse_json_object(
            marked_json, build_schema(body=_JSON_OBJECT_SCHEMA)
        )["body"],
    )
    items = when(col("sent")[json_text.TYPE_MARKER_FIELD] == "[", col("sent")["items"])

    def flatten_non_null(arrays: Column) -> Column:
        return flatten(array_compact(arrays))

    def get_payload_keys(fields: Column) -> Column:
        return array_remove(map_keys(fields), json_text.TYPE_MARKER_FIELD)

    params = json_text.parse_json_array(
        items, build_schema(item_params=ArrayType(texts("key")))
    )["item_params"]
    keys_by_level = {
        "body": get_payload_keys(col("sent")),
        "item": flatten_non_null(
            transform(
                json_text.parse_json_array(items, _JSON_OBJECT_SCHEMA), get_payload_keys
            )
        ),
        "param": array_compact(flatten_non_null(params)["key"]),
    }
    return (
        parsed.withColumns(keys_by_level)
        .unpivot("file_path", list(keys_by_level), "level", "keys")
        .select("file_path", "level", explode("keys").alias("key_name"))
        .groupBy("level", "key_name", "file_path")
        .count()
        .groupBy("level", "key_name")
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("files"),
            F.min("file_path").alias("first_file"),
        )
    )


def bronze_readable_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of readable bronze files per day."""
    return readability_by_day(read_bronze_files(spark, data_dir))


def bronze_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = REPLAY_START,
    end: date | None = REPLAY_END,
) -> DataFrame:
    """List the bronze files to replay for an arrival date range. ``None`` leaves a bound open."""
    return build_replay_manifest(read_bronze_files(spark, data_dir), start, end)


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed payload schema, including keys that are dropped during the load."""
    return count_payload_keys(read_bronze_files(spark, data_dir))


def store_bronze_audit(
    spark: SparkSession,
    data_dir: str,
    start: date | None = AUDIT_START,
    end: date | None = AUDIT_END,
) -> DataFrame:
    """Audit a store's bronze layer. For a plain data directory, first build a store from its files and queue."""
    if is_store(spark, data_dir):
        return audit_bronze(Store(spark, data_dir), start, end)
    store = create_working_store(spark, data_dir, "bronze_files")
    land_deliveries(store, read_deliveries(spark, data_dir), Load())
    return audit_bronze(store, start, end)
