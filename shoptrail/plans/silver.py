"""The silver load: transform bronze records into typed events and flattened items, deduplicated by message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.models import messages, silver
from shoptrail.operators.incremental import find_new_rows, filter_by_batch_keys
from shoptrail.plans.load_log import TableGrowth, report_totals
from shoptrail.runtime import cached, staged
from shoptrail.schemas import SILVER_ITEMS
from shoptrail.settings import DEFAULT_SETTINGS
from shoptrail.sources.dataset import read_bronze_files, create_working_store
from shoptrail.sources.store import Load, Store


def load_silver(
    store: Store, records: DataFrame, load: Load, *, with_items: bool = True
) -> dict[str, int]:
    """Quarantine invalid bronze records, and append new events and items to silver.

    Returns the number of rows added per table. Each step skips existing rows, so the load is idempotent and a
    rerun completes a load that was interrupted between table writes.
    """
    with cached(records), cached(
        silver.deduplicate_valid_records(records)
    ) as deduplicated:
        # Write events first, since their shuffle populates the cache on all cores in parallel. The quarantine write
        # starts by fetching a few keys, which would parse one partition, then a few more, and only then the rest.
        event_count = _append_events(store, deduplicated, load)
        rejected_count = store.quarantine.append_missing(
            records.filter(~messages.is_valid()), "source"
        )
        rows_added = {"quarantine": rejected_count, "silver_events": event_count}
        load.on_written("silver_events")
        if with_items:
            rows_added["silver_items"] = _append_items(store, deduplicated, load)
            load.on_written("silver_items")
    return rows_added


def load_files(
    store: Store,
    files: DataFrame,
    load: Load,
    epoch_unit: str = DEFAULT_SETTINGS.epoch_unit,
    *,
    with_items: bool = True
) -> dict[str, TableGrowth]:
    """Load single-message files into silver, and report the added and total row counts per table."""
    return report_totals(
        store,
        load_silver(
            store,
            silver.files_to_records(files, epoch_unit),
            load,
            with_items=with_items,
        ),
    )


def filter_events_by_message(message_ids: DataFrame, events: DataFrame) -> DataFrame:
    """Return the silver events whose ``message_id`` appears in ``message_ids``."""
    return filter_by_batch_keys(
        message_ids, events, ["message_id"], spread_by="event_id"
    )


def _append_events(store: Store, records: DataFrame, load: Load) -> int:
    events = silver.silver_events(records, load.time)
    if not store.silver_events.is_new():
        events = find_new_rows(
            filter_events_by_message(records, store.silver_events.read()),
            events,
            ["message_id"],
        )
    return store.silver_events.append(load.id, events)


def _append_items(store: Store, records: DataFrame, load: Load) -> int:
    """Flatten and append items for messages in the load's scope that have no stored items under any event."""
    events = store.silver_events.read(load.scope)
    if not store.silver_items.is_new(load.scope):
        events = staged(
            filter_events_by_message(records, events).select("message_id", "event_id")
        )
        events = find_new_rows(
            silver.item_rows(events, store.silver_items.read(load.scope)),
            events,
            ["message_id"],
        )
    parent_events = events.select("message_id", "event_id")
    # Only events written outside this load can share a message_id.
    if load.scope != (load.id,):
        parent_events = parent_events.groupBy("message_id").agg(
            F.min("event_id").alias("event_id")
        )
    return store.silver_items.append(
        load.id, silver.silver_items(records.join(parent_events, "message_id"))
    )


def silver_events_load(
    spark: SparkSession, data_dir: str, epoch_unit: str = DEFAULT_SETTINGS.epoch_unit
) -> DataFrame:
    """Load events from the landed files into a working copy of silver, and return the new events."""
    store = create_working_store(spark, data_dir, "silver_events")
    load = Load()
    load_files(
        store, read_bronze_files(spark, data_dir), load, epoch_unit, with_items=False
    )
    return store.silver_events.read([load.id])


def silver_items_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into a working copy of silver, and return the new items.

    This includes items backfilled for existing events that were loaded without them.
    """
    store = create_working_store(spark, data_dir, "silver_events", "silver_items")
    load = Load()
    load_files(store, read_bronze_files(spark, data_dir), load)
    new_items = silver.item_rows(
        store.silver_events.read(), store.silver_items.read([load.id])
    )
    return new_items.select(
        "message_id", silver.item_ordinal().alias("ordinal"), *SILVER_ITEMS.names
    )
