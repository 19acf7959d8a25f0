"""The main pipeline: load queue deliveries through bronze and silver into the star schema."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from shoptrail.functions.times import utc_date
from shoptrail.models import silver
from shoptrail.operators.skew import salted_join
from shoptrail.plans.bronze import land_deliveries
from shoptrail.plans.exports import LayerExport
from shoptrail.plans.gold import load_gold
from shoptrail.plans.load_log import record_load, report_totals
from shoptrail.plans.silver import load_silver
from shoptrail.runtime import staged
from shoptrail.settings import DEFAULT_SETTINGS, Settings
from shoptrail.sources.dataset import (
    read_deliveries,
    read_events,
    split_by_arrival,
    create_working_store,
)
from shoptrail.sources.store import Load, Store
from shoptrail.sources.tables import INHERITED

# Default arrival-time cutoffs that split the queue into three batches.
CATCH_UP_CUTOFFS = (datetime(2024, 3, 6, tzinfo=UTC), datetime(2024, 3, 8, tzinfo=UTC))


def run_batch(
    store: Store, deliveries: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, int]:
    """Load deliveries up to the target layer, export the changes, and return the number of rows added per table.

    Also processes data that earlier runs left in a lower layer, whether they targeted that layer or failed.
    Completed loads are not read again.
    """
    store.create_tables(settings.target_layer)
    rows_added = run_layers(store, deliveries, Load(), settings)
    if settings.export and settings.reaches("silver"):
        LayerExport(store.spark, f"{store.root}/export", settings.compression).follow(
            store, settings.target_layer
        )
    return rows_added


def run_layers(
    store: Store, deliveries: DataFrame, load: Load, settings: Settings
) -> dict[str, int]:
    """Run one load through the layers and log it. Rerunning the same load creates no duplicates."""
    failed_load_ids = (
        []
        if load.scope
        else [load_id for load_id in store.unfinished("logged") if load_id != INHERITED]
    )
    is_retry = store.has_reached("started", load.id)
    rows_added = {"bronze": land_deliveries(store, deliveries, load)}
    if settings.reaches("silver"):
        scoped_load = replace(load, scope=load.scope or store.unfinished("silver"))
        rows_added |= load_silver(
            store,
            _read_bronze_records(store, scoped_load, settings.epoch_unit),
            scoped_load,
        )
        store.mark("silver", *scoped_load.scope)
    if settings.reaches("gold"):
        scoped_load = replace(load, scope=load.scope or store.unfinished("gold"))
        events = store.silver_events.read(scoped_load.scope)
        items = store.silver_items.read(scoped_load.scope)
        already_attempted = any(
            store.has_reached("entered_gold", load_id) for load_id in scoped_load.scope
        )
        store.mark("entered_gold", *scoped_load.scope)
        are_new = not already_attempted and "silver_items" not in store.inherited
        rows_added |= load_gold(
            store, events, items, scoped_load, settings.session_gap, are_new=are_new
        )
        store.mark("gold", *scoped_load.scope)
    record_load(
        store, load, rows_added, after_failure=is_retry or bool(failed_load_ids)
    )
    store.mark("logged", load.id, *failed_load_ids)
    return rows_added


def _read_bronze_records(store: Store, load: Load, epoch_unit: str) -> DataFrame:
    """Read records from the deliveries in the load's scope and from any single-message files in the store."""
    records = silver.deliveries_to_records(
        store.bronze.read_partitions(load_id=load.scope), epoch_unit
    )
    if store.bronze_files is not None:
        records = records.unionByName(
            silver.files_to_records(store.bronze_files, epoch_unit)
        )
    return records


def _enrich_event_facts(store: Store) -> DataFrame:
    """Return each gold event with its ``item_rows`` count and its user's ``total_sessions``."""
    users = store.dim_users.read().select("user_id", "total_sessions")
    return (
        salted_join(
            store.fact_events.read(), users, ["user_id"], "left", spread_by="event_id"
        )
        .join(
            store.fact_event_items.read().groupBy("event_id").count(),
            "event_id",
            "left",
        )
        .select(
            "raw_message_id",
            "event_timestamp",
            "user_id",
            "event_name",
            "platform",
            "session_id",
            "event_date",
            "event_hour",
            zeroifnull("count").alias("item_rows"),
            "total_sessions",
        )
    )


def medallion_batch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the queue into a new store; return each gold event with its item count and its user's session count."""
    store = create_working_store(spark, data_dir)
    run_batch(store, read_deliveries(spark, data_dir), settings)
    return _enrich_event_facts(store)


def store_catch_up(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = CATCH_UP_CUTOFFS
) -> DataFrame:
    """Load the queue in three batches targeting bronze, silver and gold; return each message's final state."""
    store = create_working_store(spark, data_dir)
    first_batch, remaining = split_by_arrival(
        read_deliveries(spark, data_dir), cutoffs[0]
    )
    second_batch, third_batch = split_by_arrival(remaining, cutoffs[1])

    def load_to_layer(deliveries: DataFrame, layer: str) -> None:
        report_totals(
            store,
            run_batch(store, deliveries, Settings(target_layer=layer, export=False)),
        )

    def count_by_message(table_name: str, count_column: str) -> DataFrame:
        return (
            store.read(table_name)
            .groupBy("message_id")
            .agg(count("*").alias(count_column))
        )

    load_to_layer(first_batch, "bronze")
    load_to_layer(second_batch, "silver")
    second_run_events = staged(
        store.silver_events.read().select("message_id", lit(2).alias("silver_run"))
    )
    load_to_layer(third_batch, "gold")
    facts = _enrich_event_facts(store).withColumnRenamed("raw_message_id", "message_id")
    loaded_events = facts.join(second_run_events, "message_id", "left").fillna(
        {"silver_run": 3}
    )
    columns = (
        "silver_run",
        "user_id",
        "event_timestamp",
        "session_id",
        "item_rows",
        "total_sessions",
    )
    counts = (
        count_by_message("bronze", "landed")
        .join(count_by_message("quarantine", "quarantined"), "message_id", "left")
        .fillna(0)
    )
    return counts.join(
        loaded_events.select("message_id", *columns), "message_id", "left"
    )


def queue_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the queue and the landed files into a working copy of silver; report the events added per event date."""
    store = create_working_store(
        spark, data_dir, "bronze_files", "silver_events", "silver_items"
    )
    run_batch(store, read_deliveries(spark, data_dir), Settings(target_layer="silver"))

    event_date = utc_date("event_timestamp").alias("event_date")
    counts_before = (
        read_events(spark, data_dir)
        .groupBy(event_date)
        .agg(count("*").alias("events_before"))
    )
    return (
        store.silver_events.read()
        .groupBy(event_date)
        .agg(
            count("*").alias("events_after"),
            count_distinct("user_id").alias("users_after"),
        )
        .join(counts_before, "event_date", "left")
        .fillna({"events_before": 0})
        .withColumn("events_added", col("events_after") - col("events_before"))
        .select(
            "event_date", "events_before", "events_added", "events_after", "users_after"
        )
    )
