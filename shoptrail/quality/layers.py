"""Cross-layer reconciliation: row counts, backlogs, and missing or duplicated records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    json_array_length,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from shoptrail.functions.measures import sum_counts
from shoptrail.models import messages
from shoptrail.operators.groups import row_counts
from shoptrail.schemas import LAYER_TABLES
from shoptrail.sources.dataset import (
    read_bronze_files,
    read_events,
    read_optional_table,
    read_silver,
    read_table,
)
from shoptrail.sources.store import is_store


def compute_backlog(
    deliveries: DataFrame, files: DataFrame, events: DataFrame
) -> DataFrame:
    """Count messages, pending messages (not yet in any downstream stage) and their copies in the queue and bronze."""
    stages = {
        "queue": deliveries,
        "bronze": messages.decode_file_headers(files),
        "silver": events,
    }
    queue, bronze, silver = (
        df.select("message_id", lit(name).alias("stage")) for name, df in stages.items()
    )
    copy_counts = (
        queue.union(bronze)
        .union(silver)
        .filter(col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(*(count_if(col("stage") == name).alias(name) for name in stages))
    )

    def summarize_stage(stage: str, downstream_count: Column) -> Column:
        is_in_stage = col(stage) > 0
        return struct(
            lit(stage).alias("stage"),
            count_if(is_in_stage).alias("messages"),
            count_if(is_in_stage & (downstream_count == 0)).alias("pending"),
            sum_counts(when(downstream_count == 0, col(stage))).alias("pending_copies"),
        )

    summaries = array(
        summarize_stage("queue", col("bronze") + col("silver")),
        summarize_stage("bronze", col("silver")),
    )
    return copy_counts.agg(summaries.alias("stages")).select(inline("stages"))


def reconcile(
    files: DataFrame,
    events: DataFrame,
    items: DataFrame,
    *,
    with_item_texts: bool = False
) -> DataFrame:
    """Compare bronze and silver counts for each message with a valid file, and assign a reconciliation status.

    String-encoded items are loaded from deliveries but not from files, and count only if ``with_item_texts`` is set.
    """
    array_item_count = when(
        messages.items_encoding() == "array", json_array_length("event.items")
    )
    item_count = zeroifnull(
        messages.item_count() if with_item_texts else array_item_count
    )
    bronze_counts = (
        messages.decode_files(files)
        .filter(messages.is_valid())
        .select("message_id", "file_path", item_count.cast("long").alias("items"))
        .groupBy("message_id")
        .agg(
            count("*").alias("bronze_copies"),
            min_by("items", "file_path").alias("bronze_items"),
        )
    )
    silver_counts = (
        events.join(items.groupBy("event_id").count(), "event_id", "left")
        .groupBy("message_id")
        .agg(
            count("*").alias("loaded_events"), sum_counts("count").alias("loaded_items")
        )
    )
    status = (
        when(col("loaded_events") == 0, "not_loaded")
        .when(col("loaded_events") > 1, "doubled")
        .when(col("loaded_items") != col("bronze_items"), "items_differ")
        .otherwise("ok")
    )
    return (
        bronze_counts.join(silver_counts, "message_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of messages waiting to be landed or loaded."""
    deliveries = read_table(spark, data_dir, "queue_messages")
    return compute_backlog(
        deliveries, read_bronze_files(spark, data_dir), read_events(spark, data_dir)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze against silver for each message."""
    files = read_bronze_files(spark, data_dir)
    return reconcile(
        files, *read_silver(spark, data_dir), with_item_texts=is_store(spark, data_dir)
    )


def layer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count of every silver and gold table, or 0 if the table doesn't exist yet."""

    def count_layer_rows(layer: str) -> DataFrame:
        tables = {
            name: read_optional_table(spark, data_dir, name)
            for name in LAYER_TABLES[layer]
        }
        return row_counts(tables).select(lit(layer).alias("layer"), "*")

    return count_layer_rows("silver").union(count_layer_rows("gold"))
