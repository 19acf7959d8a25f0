"""Gold load: writes event facts, then item facts, then the product and user dimensions."""

from collections.abc import Collection
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from shoptrail.functions.measures import sum_counts
from shoptrail.models import dimensions
from shoptrail.models.facts import to_item_facts, build_event_facts, build_item_facts
from shoptrail.operators.groups import row_counts
from shoptrail.operators.incremental import BatchKeys, find_new_wide_rows
from shoptrail.plans.drills import PlannedStop, stop_after
from shoptrail.plans.event_facts import merge_event_facts
from shoptrail.runtime import checkpointed, checkpoint_with_metrics
from shoptrail.schemas import LAYER_TABLES
from shoptrail.sources.dataset import (
    CUTOFF,
    read_events,
    read_silver,
    session_gap,
    split_by_arrival,
    create_working_store,
)
from shoptrail.sources.store import Load, Store
from shoptrail.sources.tables import KeyedTable, LoadTable


def load_gold(
    store: Store,
    events: DataFrame,
    items: DataFrame,
    load: Load,
    gap: timedelta | None = None,
    *,
    are_new: bool = False,
) -> dict[str, int]:
    """Load silver events and their items into the star schema, and return the number of rows added per table.

    Each table processes all of ``events``, not just those that were new to the previous table, so a rerun can
    complete a load that failed between two tables.

    Args:
        gap: The session gap. Defaults to the store's.
        are_new: The caller guarantees that no load has attempted these events before, that no load was left
            incomplete, and that ``items`` holds only their items. The load then reads only the dimension rows for
            its own users and products, and reads stored facts only for late events.
    """
    gap = store.adopt_gap(gap)
    restate = store.has_whole_history
    rows_added = {}
    if not restate:
        store.note_partial_history()

    def record_write(table_name: str, row_count: int) -> None:
        rows_added[table_name] = row_count
        load.on_written(table_name)

    def record_affected_dates(dates: Collection[str]) -> None:
        store.announce_dates(load.id, dates)

    users, existing_user_count = _get_matching_dimension_rows(store.dim_users, events)
    tails = users if are_new and store.has_sound_tails else None
    merge_result = merge_event_facts(
        store.fact_events, events, load, gap, tails, record_affected_dates
    )
    record_write("fact_events", merge_result.added)
    if are_new:
        record_write(
            "fact_event_items",
            store.fact_event_items.append(load.id, to_item_facts(items)),
        )
    else:
        # Every event has a fact by now, so use the events in place of the fact table to avoid scanning it.
        record_write(
            "fact_event_items",
            append_item_facts(store.fact_event_items, items, events, load),
        )

    products, existing_product_count = _get_matching_dimension_rows(
        store.dim_items, items
    )
    products = dimensions.merge_products(
        products,
        dimensions.aggregate_product_observations(events, items),
        restate=restate,
    )
    record_write("dim_items", store.dim_items.update(products) - existing_product_count)
    users = dimensions.merge_users(users, merge_result.visits, restate=restate)
    record_write("dim_users", store.dim_users.update(users) - existing_user_count)
    return rows_added


def append_item_facts(
    table: LoadTable, items: DataFrame, event_facts: DataFrame, load: Load
) -> int:
    """Append the missing item facts for the events in ``event_facts``, and return the number of rows added."""
    item_facts = build_item_facts(items, event_facts)
    if not table.is_new(load.scope):
        item_facts = find_new_wide_rows(
            table.read(load.scope), item_facts, "event_item_id"
        )
    return table.append(load.id, item_facts)


def _get_matching_dimension_rows(
    dimension: KeyedTable, batch: DataFrame
) -> tuple[DataFrame, int]:
    """Return the dimension rows whose keys appear in ``batch``, and their count."""
    if dimension.is_new():
        return dimension.read(), 0
    matched_rows, metrics = checkpoint_with_metrics(
        dimension.read(narrow=BatchKeys(batch, [dimension.key]).narrow), size=count("*")
    )
    return matched_rows, metrics["size"]


def fact_event_items_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write item facts for all silver items with a matching event, and return the stored table."""
    events, items = read_silver(spark, data_dir)
    table = create_working_store(spark, data_dir).fact_event_items
    load = Load()
    append_item_facts(table, items, build_event_facts(events, load.time), load)
    return table.read()


def dim_items_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver products into a working copy of the product dimension, and return the full table."""
    table = create_working_store(spark, data_dir, "dim_items").dim_items
    table.write(
        dimensions.merge_products(
            table.read(),
            dimensions.aggregate_product_observations(*read_silver(spark, data_dir)),
        )
    )
    return _with_stored_key(table, "item_sk")


def dim_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver users into a working copy of the user dimension, and return the full table."""
    table = create_working_store(spark, data_dir, "dim_users").dim_users
    sessions = dimensions.user_sessions(
        read_events(spark, data_dir), session_gap(spark, data_dir)
    )
    table.write(dimensions.merge_users(table.read(), sessions))
    return _with_stored_key(table, "user_sk")


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from silver twice, and report the rows inserted per table on each run."""
    events, items = read_silver(spark, data_dir)
    store = create_working_store(spark, data_dir, "dim_items", "dim_users")
    store.create_tables()

    def count_rows_by_table(count_col: str) -> DataFrame:
        return row_counts(
            {name: store.read(name) for name in LAYER_TABLES["gold"]}
        ).toDF("table_name", count_col)

    counts_before = count_rows_by_table("rows_before")
    load_gold(store, events, items, Load())
    counts_after = checkpointed(count_rows_by_table("rows_after"))
    load_gold(store, events, items, Load())
    return (
        counts_before.join(counts_after, "table_name")
        .join(count_rows_by_table("rows_after_rerun"), "table_name")
        .select(
            "table_name",
            "rows_before",
            (col("rows_after") - col("rows_before")).alias("rows_inserted"),
            "rows_after",
            (col("rows_after_rerun") - col("rows_after")).alias("rerun_inserted"),
        )
    )


def gold_load_recovery(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Simulate a crash in the second of two loads after its event facts are written, then retry it.

    Returns per-user metrics from the user dimension and both fact tables for reconciliation.
    """
    events, items = read_silver(spark, data_dir)
    initial_batch, incremental_batch = split_by_arrival(events, cutoff)
    store = create_working_store(spark, data_dir)
    load_gold(store, initial_batch, items, Load())
    with suppress(PlannedStop):
        batch_items = items.join(incremental_batch, "event_id", "left_semi")
        load_gold(
            store,
            incremental_batch,
            batch_items,
            Load(on_written=stop_after("fact_events")),
            are_new=True,
        )
    load_gold(store, incremental_batch, items, Load())

    fact_metrics = (
        store.fact_events.read()
        .join(
            store.fact_event_items.read().groupBy("event_id").count(),
            "event_id",
            "left",
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            count_distinct("session_id").alias("fact_sessions"),
            sum_counts("count").alias("item_rows"),
        )
    )
    dimension_metrics = store.dim_users.read().select(
        "user_id", "last_seen_at", "total_sessions"
    )
    return dimension_metrics.join(fact_metrics, "user_id", "left")


def _with_stored_key(table: KeyedTable, surrogate_key: str) -> DataFrame:
    """Return the dimension with ``stored_sk``: the surrogate key for inherited rows, and null for new ones."""
    inherited_keys = table.inherited.select(
        surrogate_key, col(surrogate_key).alias("stored_sk")
    )
    return (
        table.read()
        .join(inherited_keys, surrogate_key, "left")
        .select(surrogate_key, "stored_sk", *table.schema.names[1:])
    )
