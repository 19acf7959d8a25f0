"""Bronze jobs: land and validate deliveries, and compact single-message files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, size, when

from shoptrail.functions.times import folder_date, utc_date
from shoptrail.models import messages
from shoptrail.operators.ordered import with_row_number
from shoptrail.runtime import cached, new_work_dir
from shoptrail.schemas import DATE, DELIVERY, MESSAGE_FILE, build_schema, texts
from shoptrail.sources.dataset import (
    read_bronze_files,
    read_deliveries,
    create_working_store,
)
from shoptrail.sources.store import Load, Store
from shoptrail.sources.tables import Table

VALIDATED_DELIVERY = build_schema(DELIVERY, texts("reasons", "verdict"))
COMPACTED_FILE = build_schema(
    MESSAGE_FILE, texts("message_id", "receipt_handle"), folder_date=DATE
)


def land_deliveries(
    store: Store, deliveries: DataFrame, load: Load, landed_at: datetime | None = None
) -> int:
    """Write raw deliveries to bronze and return the row count.

    Rows are partitioned by their UTC arrival date, or that of ``landed_at`` if given. Bodies are stored as strings,
    so a malformed one can't fail the batch. Each load has its own partition within a date: later loads don't touch
    it, and a retry overwrites only its own earlier attempt.
    """
    bronze_rows = deliveries.withColumns(
        {
            "parse_error": messages.is_parse_error(),
            "ingest_date": utc_date(
                lit(landed_at) if landed_at else coalesce("received_at", lit(load.time))
            ),
            "load_id": lit(load.id),
        }
    )
    store.mark("started", load.id)
    row_count = store.bronze.replace_partitions(bronze_rows)
    load.on_written("bronze")
    return row_count


def validate_deliveries(deliveries: DataFrame, output_dir: str) -> Table:
    """Write valid deliveries to ``verdict=valid`` and the rest, with all failure reasons, to ``verdict=quarantine``."""
    validated_table = Table(
        deliveries.sparkSession,
        output_dir,
        VALIDATED_DELIVERY,
        partition_by=("verdict",),
        rebalance=False,
    )
    verdict = when(messages.is_valid(), "valid").otherwise("quarantine")
    validated_table.append(
        messages.decode_deliveries(deliveries, with_items=False).withColumn(
            "verdict", verdict
        )
    )
    return validated_table


def compact_files(store: Store, files: DataFrame) -> Table:
    """Compact readable single-message files into large files per date, and quarantine the rest.

    Each record keeps its source file's path and full content. Undated files get their own partition, and files
    that were already compacted are skipped.
    """
    compacted_table = Table(
        store.spark,
        f"{store.root}/bronze/packed",
        COMPACTED_FILE,
        partition_by=("folder_date",),
    )
    with cached(messages.decode_file_headers(files)) as decoded:
        readable = decoded.filter("is_readable").withColumn(
            "folder_date", folder_date("file_path")
        )
        compacted_table.append_missing(readable, "file_path")
        unreadable = decoded.filter("NOT is_readable").withColumn(
            "reasons", lit("unreadable")
        )
        rejected = unreadable.withColumnsRenamed(
            {"file_path": "source", "file_content": "raw"}
        )
        store.quarantine.append_missing(rejected, "source")
    return compacted_table


def bronze_landing(
    spark: SparkSession, data_dir: str, landed_at: datetime | None = None
) -> DataFrame:
    """Land the queued deliveries in a new store, and return every row as read back from bronze."""
    store = create_working_store(spark, data_dir)
    land_deliveries(store, read_deliveries(spark, data_dir), Load(), landed_at)
    num_attributes, num_message_attributes = (
        greatest(size(name), lit(0)) for name in ("attributes", "message_attributes")
    )
    return store.bronze.read().select(
        "ingest_date",
        "message_id",
        "receipt_handle",
        "received_at",
        "body",
        "parse_error",
        (num_attributes + num_message_attributes).alias("attribute_count"),
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the queued deliveries, and return the stored validation result for each."""
    validated_table = validate_deliveries(
        read_deliveries(spark, data_dir), new_work_dir(spark, "screened")
    )
    return validated_table.read().select(
        "message_id", "receipt_handle", messages.is_valid().alias("is_valid"), "reasons"
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files, and return the records with each message's deliveries numbered in path order."""
    compacted_table = compact_files(
        create_working_store(spark, data_dir), read_bronze_files(spark, data_dir)
    )
    records = compacted_table.read().select(
        "file_path", "folder_date", "message_id", "receipt_handle"
    )
    numbered = with_row_number(
        records, ["message_id"], ["file_path"], "delivery_number"
    )
    delivery_number = when(
        col("message_id").isNotNull(), col("delivery_number").cast("int")
    )
    return numbered.withColumn("delivery_number", delivery_number)
