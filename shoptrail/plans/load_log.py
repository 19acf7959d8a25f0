"""Load audit log: row counts recorded at load time, or derived afterwards from the deliveries."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    struct,
    when,
)

from shoptrail.functions.measures import sum_counts
from shoptrail.functions.times import utc_hour_start
from shoptrail.models import messages
from shoptrail.operators.groups import row_counts
from shoptrail.operators.incremental import find_new_rows
from shoptrail.runtime import new_work_dir
from shoptrail.sources.dataset import read_deliveries, read_events
from shoptrail.sources.store import Load, Store
from shoptrail.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)


class TableGrowth(NamedTuple):
    """The number of rows a load added to a table, and the table's current row count."""

    added: int
    total: int


def record_load(
    store: Store,
    load: Load,
    rows_added: Mapping[str, int],
    *,
    after_failure: bool = False,
) -> None:
    """Append a completed load's per-table row counts to the store's load log.

    A failed attempt leaves unlogged rows behind. With ``after_failure``, the Parquet tables are counted instead,
    which reads only their footers, and any unlogged rows are attributed to this load.
    """
    if after_failure:
        logged_counts = logged_totals(store)
        unlogged_counts = {
            name: store.own_rows(name) - logged_counts.get(name, 0)
            for name in rows_added
            if name != "bronze"
        }
        entries = _build_log_entries(store, load, unlogged_counts).unionByName(
            _find_unlogged_landings(store)
        )
    else:
        entries = _build_log_entries(store, load, rows_added)
    store.load_log.append(entries.withColumn("loaded_at", lit(load.time)))
    logger.info("Load %s added %s", load.id, dict(rows_added))


def _build_log_entries(
    store: Store, load: Load, rows_added: Mapping[str, int]
) -> DataFrame:
    table_names = lit(list(rows_added)).cast("array<string>")
    counts = lit(list(rows_added.values())).cast("array<bigint>")
    return store.spark.range(1, numPartitions=1).select(
        lit(load.id).alias("load_id"),
        explode(map_from_arrays(table_names, counts)).alias("table_name", "rows_added"),
    )


def _find_unlogged_landings(store: Store) -> DataFrame:
    """Return log entries for unlogged bronze loads. Counting JSON requires a full scan, so other loads are skipped."""
    bronze_rows = store.bronze.read_partitions(load_id=store.unfinished("logged"))
    entries = bronze_rows.groupBy("load_id").agg(
        lit("bronze").alias("table_name"), F.count("*").alias("rows_added")
    )
    return find_new_rows(store.load_log.read(), entries, ["load_id", "table_name"])


def logged_totals(store: Store) -> dict[str, int]:
    """Return the total rows added per table across all logged loads."""
    return dict(
        store.load_log.read().groupBy("table_name").agg(F.sum("rows_added")).collect()
    )


def report_totals(
    store: Store, rows_added: Mapping[str, int]
) -> dict[str, TableGrowth]:
    """Log and return added and total rows per table. Parquet totals come from footers, and bronze from the load log."""
    totals = logged_totals(store) if "bronze" in rows_added else {}
    if tables := {name: store.read(name) for name in rows_added if name != "bronze"}:
        totals |= dict(row_counts(tables).collect())
    report = {
        name: TableGrowth(count, totals[name]) for name, count in rows_added.items()
    }
    for name, growth in report.items():
        logger.info("%s: %d rows added, %d in total", name, *growth)
    return report


def summarize_hourly_batches(
    deliveries: DataFrame, existing_events: DataFrame
) -> DataFrame:
    """Compute batch statistics and running totals for loading deliveries hourly on top of ``existing_events``."""
    valid_delivery = when(
        messages.is_valid(),
        struct("received_at", "body", messages.item_count().alias("items")),
    )
    hourly_messages = (
        messages.decode_deliveries(deliveries)
        .select(
            "message_id",
            utc_hour_start("received_at").alias("batch_start"),
            valid_delivery.alias("copy"),
        )
        .groupBy("message_id", "batch_start")
        .agg(
            F.count("*").alias("received"),
            F.count("copy").alias("valid"),
            F.min("copy")["items"].alias("items"),
        )
        .join(
            existing_events.groupBy("message_id").agg(F.count("*").alias("stored")),
            "message_id",
            "left",
        )
    )
    first_valid_hour = F.min(when(col("valid") > 0, col("batch_start"))).over(
        Window.partitionBy("message_id")
    )
    batches = (
        hourly_messages.withColumn(
            "is_added", isnull("stored") & (col("batch_start") == first_valid_hour)
        )
        .groupBy("batch_start")
        .agg(
            F.sum("received").alias("messages_received"),
            F.sum("valid").alias("valid"),
            count_if("is_added").alias("events_added"),
            sum_counts(when(col("is_added"), col("items"))).alias("items_added"),
        )
    )
    # There is one row per hour, so the unpartitioned window stays small regardless of message volume.
    batch_window = Window.orderBy("batch_start")
    return batches.select(
        "batch_start",
        row_number().over(batch_window).alias("batch_number"),
        "messages_received",
        (col("messages_received") - col("valid")).alias("invalid"),
        (col("valid") - col("events_added")).alias("duplicates"),
        "events_added",
        "items_added",
        F.sum("messages_received").over(batch_window).alias("total_received"),
        F.sum("events_added").over(batch_window).alias("total_events"),
    )


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the batch log for the queued deliveries, treating each UTC hour as a batch."""
    batches = summarize_hourly_batches(
        read_deliveries(spark, data_dir), read_events(spark, data_dir)
    )
    batch_log = SnapshotTable(spark, new_work_dir(spark, "batch_log"), batches.schema)
    batch_log.write(batches)
    return batch_log.read()
