"""Maintenance jobs for previously loaded data: backfill, gold repair, and store restore."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from shoptrail.functions.times import utc_date
from shoptrail.models import dimensions
from shoptrail.models.facts import (
    compare_facts,
    compare_item_facts,
    build_event_facts,
    build_item_facts,
)
from shoptrail.models.messages import decode_file_headers
from shoptrail.models.silver import (
    deliveries_to_records,
    files_to_records,
    last_load_date,
)
from shoptrail.operators.incremental import filter_by_batch_keys
from shoptrail.operators.skew import salted_join
from shoptrail.plans.bronze import land_deliveries
from shoptrail.plans.exports import LayerExport
from shoptrail.plans.gold import load_gold
from shoptrail.plans.load_log import TableGrowth, record_load, report_totals
from shoptrail.plans.silver import filter_events_by_message, load_silver
from shoptrail.runtime import DENSE_CODEC, new_work_dir, staged, stage_with_metrics
from shoptrail.schemas import LAYER_TABLES, LONG, STRING
from shoptrail.settings import DEFAULT_SETTINGS, Settings
from shoptrail.sources.dataset import (
    read_deliveries,
    read_layers,
    read_stored_facts,
    create_working_store,
)
from shoptrail.sources.store import Load, Store, is_store

_ALL_TABLES = (*LAYER_TABLES["silver"], *LAYER_TABLES["gold"])
_RESTORED = "restored"


def backfill(
    store: Store,
    start: date | None = None,
    end: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """Reprocess bronze for arrival dates from ``start`` to ``end``, and load any rows missing downstream.

    Regular loads read each delivery once. Use this after valid deliveries were rejected, for example because of a
    wrong epoch unit. Existing events and quarantine records are left unchanged.
    """
    with _full_check_load(store) as (load, rows_added):
        deliveries, files = store.bronze_between(start, end)
        records = deliveries_to_records(deliveries, settings.epoch_unit).unionByName(
            files_to_records(files, settings.epoch_unit)
        )
        rows_added |= load_silver(store, records, load)
        if settings.reaches("gold"):
            message_ids = staged(
                deliveries.select("message_id").union(
                    decode_file_headers(files).select("message_id")
                )
            )
            events = staged(
                filter_events_by_message(message_ids, store.silver_events.read())
            )
            items = filter_by_batch_keys(
                events, store.silver_items.read(), ["event_id"]
            )
            rows_added |= load_gold(store, events, items, load, settings.session_gap)
    return rows_added


def repair_gold(
    store: Store,
    gap: timedelta | None = None,
    *,
    recount: bool = False,
    found: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Reconcile the facts with all of silver, merge silver into the dimensions, and return the stored repair log.

    If any fact is missing, duplicated or incorrect, both fact tables are written as a new edition, which the store
    switches to in a single final step. An interrupted repair leaves the facts unchanged, and repairs are idempotent.

    Args:
        gap: The session gap to use from now on. Defaults to the store's current gap.
        recount: Recompute each user's session count even if the dimension was built externally. Only correct if
            silver holds the full history. A dimension built by the store itself is always recounted.
        found: The existing event facts and item facts, each with a ``row_key``. Defaults to the store's facts.
    """
    with _full_check_load(store) as (load, rows_added):
        store.begin_repair()
        store.fact_events.recover()
        gap, restate = gap or store.session_gap, recount or store.has_whole_history
        events = store.silver_events.read()
        items = store.silver_items.read()
        old_events, old_items = found or store.keyed_facts()
        action = col("action")
        metric_exprs = {
            "wrong": count_if(action != "kept"),
            "inserted": count_if(action == "inserted"),
        }
        expected_events = build_event_facts(events, load.time, gap)
        expected_items = build_item_facts(items, events)
        event_diff, event_metrics = stage_with_metrics(
            compare_facts(old_events, expected_events), DENSE_CODEC, **metric_exprs
        )
        item_diff = compare_item_facts(old_items, expected_items)
        item_metrics = item_diff.agg(
            *(expr.alias(name) for name, expr in metric_exprs.items())
        ).first()
        rows_added |= {
            "fact_events": event_metrics["inserted"],
            "fact_event_items": item_metrics["inserted"],
        }

        edition = store.edition
        if found or event_metrics["wrong"] or item_metrics["wrong"]:
            new_events, new_items = store.facts_of(edition := load.id)
            new_events.append(event_diff.filter("action != 'deleted'").select("fact.*"))
            new_items.append(load.id, expected_items)
        for name, merge, updates in (
            (
                "dim_items",
                dimensions.merge_products,
                dimensions.aggregate_product_observations(events, items),
            ),
            (
                "dim_users",
                dimensions.merge_users,
                dimensions.user_sessions(events, gap),
            ),
        ):
            existing = store.read(name)
            rows_added[name] = (
                getattr(store, name).write(merge(existing, updates, restate=restate))
                - existing.count()
            )
        store.repair_log.append(load.id, _build_repair_log(event_diff, item_diff))
        store.end_repair(edition, gap)
    return store.repair_log.read([load.id])


def restore(store: Store, export: LayerExport) -> None:
    """Copy the six tables of an export into a new store, unchanged. A rerun skips tables already restored."""
    if not store.loads_at(_RESTORED) and store.loads_at("started") - {_RESTORED}:
        raise ValueError(f"{store.root} is in use; restore into a new store")
    store.create_tables()
    store.note_partial_history()
    for stage in ("started", "entered_gold"):
        store.mark(stage, _RESTORED)
    for name in (
        name for name in _ALL_TABLES if not store.has_reached(_RESTORED, name)
    ):
        table = getattr(store, name)
        df = export.read(name)
        if name == "fact_events":
            # The export is already partitioned by date, so skip the rebalance.
            replace(table, rebalance=False).replace_partitions(df)
        elif name.startswith("dim_"):
            table.write(df)
        else:
            table.replace(_RESTORED, df)
        store.mark(_RESTORED, name)


def catch_up(
    store: Store, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, TableGrowth]:
    """Load missing rows from bronze into silver, then from silver into gold, and report each table's growth."""
    silver_rows_added = backfill(
        store, settings=replace(settings, target_layer="silver")
    )
    with _full_check_load(store) as (load, rows_added):
        rows_added |= load_gold(
            store,
            store.silver_events.read(),
            store.silver_items.read(),
            load,
            settings.session_gap,
        )
    return report_totals(store, silver_rows_added | rows_added)


@contextmanager
def _full_check_load(store: Store) -> Iterator[tuple[Load, dict[str, int]]]:
    """Yield a load that checks against all stored rows, and a dict of row counts to log on success.

    The load may write rows that belong to an interrupted load. Marking it complete is therefore left to the next
    regular load, which then detects those rows instead of duplicating them.
    """
    if not is_store(store.spark, store.root):
        raise FileNotFoundError(f"no store at {store.root}")
    if not store.has_whole_history:
        store.note_partial_history()
    load, rows_added = Load(), {}
    for stage in ("entered_gold", "started"):
        store.mark(stage, load.id)
    yield load, rows_added
    record_load(store, load, rows_added, after_failure=True)
    store.mark("logged", load.id)


def _build_repair_log(event_diff: DataFrame, item_diff: DataFrame) -> DataFrame:
    """Return the repair action for each stored or missing fact, with its event's resulting session and date."""

    def to_log_entries(table_name: str, diff: DataFrame) -> DataFrame:
        retained_event_id = when(col("action") != "deleted", col("fact.event_id"))
        return diff.withColumns(
            {"table_name": lit(table_name), "event_id": retained_event_id}
        ).drop("fact")

    log_entries = to_log_entries("fact_events", event_diff).union(
        to_log_entries("fact_event_items", item_diff)
    )
    event_sessions = event_diff.filter("action != 'deleted'").select(
        "fact.event_id", "fact.session_id", "fact.event_date"
    )
    return salted_join(
        log_entries, event_sessions, ["event_id"], "left", spread_by="fact_id"
    )


def gold_repair(
    spark: SparkSession, data_dir: str, gap: timedelta | None = None
) -> DataFrame:
    """Repair a working copy of the stored gold layer from silver, and return the repair action for every fact."""
    store = create_working_store(
        spark, data_dir, *LAYER_TABLES["silver"], "dim_items", "dim_users"
    )
    store.create_tables()
    return repair_gold(store, gap, found=read_stored_facts(spark, data_dir))


def store_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a store from an export and the landed files, and count the rows from each per table and date."""
    export = LayerExport(spark, new_work_dir(spark, "export"))
    export.write(read_layers(spark, data_dir))
    store = create_working_store(spark, data_dir, "bronze_files")

    def count_table(name: str) -> DataFrame:
        df = store.read(name)
        row_count = count("*").alias("rows")
        session_count = (
            count_distinct("user_id", "session_id")
            if name == "fact_events"
            else lit(None).cast(LONG)
        )
        if "event_timestamp" in df.columns:
            counts = df.groupBy(utc_date("event_timestamp").cast(STRING)).agg(
                row_count, session_count
            )
        else:
            counts = df.agg(lit(None).cast(STRING), row_count, session_count)
        return counts.toDF("event_date", "rows", "sessions").select(
            lit(name).alias("table_name"), "*"
        )

    def count_all_tables(count_column: str) -> DataFrame:
        return reduce(DataFrame.union, map(count_table, _ALL_TABLES)).withColumnRenamed(
            "rows", count_column
        )

    restore(store, export)
    restored_counts = staged(count_all_tables("before").drop("sessions"))
    catch_up(store)
    rows_before, rows_after = (zeroifnull(F.sum(name)) for name in ("before", "after"))
    return (
        restored_counts.unionByName(count_all_tables("after"), allowMissingColumns=True)
        .groupBy("table_name", "event_date")
        .agg(rows_before, rows_after - rows_before, rows_after, F.max("sessions"))
        .toDF(
            "table_name",
            "event_date",
            "rows_restored",
            "rows_added",
            "rows_after",
            "sessions",
        )
    )


def bronze_backfill(
    spark: SparkSession, data_dir: str, recent_days: int = 3
) -> DataFrame:
    """Ingest the queue into bronze, then backfill silver for recent arrival dates first and older ones second.

    Returns one row per loaded event, flagged if it was loaded by the first backfill.
    """
    store = create_working_store(spark, data_dir)
    deliveries = read_deliveries(spark, data_dir)
    land_deliveries(store, deliveries, Load())
    cutoff_date = last_load_date(deliveries) - timedelta(days=recent_days)
    silver_settings = Settings(target_layer="silver")

    backfill(store, start=cutoff_date + timedelta(days=1), settings=silver_settings)
    recent_events = staged(
        store.silver_events.read().select(
            "event_id", lit(True).alias("in_first_backfill")
        )
    )
    backfill(store, end=cutoff_date, settings=silver_settings)
    events = (
        store.silver_events.read()
        .join(recent_events, "event_id", "left")
        .fillna({"in_first_backfill": False})
    )
    return events.select(
        "message_id",
        "event_timestamp",
        "user_id",
        "event_name",
        "platform",
        "in_first_backfill",
    )
