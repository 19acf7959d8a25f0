"""Test batch job output and its consistency across incremental loads, reruns and failure recovery."""

from datetime import timedelta
from itertools import chain
from pathlib import Path

import pytest

from shoptrail.models import dimensions, silver
from shoptrail.plans import bronze, history
from shoptrail.plans.drills import PlannedStop, stop_after
from shoptrail.plans.event_facts import merge_event_facts
from shoptrail.plans.load_log import logged_totals
from shoptrail.plans.maintenance import backfill, repair_gold
from shoptrail.plans.medallion import run_batch, run_layers
from shoptrail.plans.metrics import MetricsLayer
from shoptrail.plans.silver import load_silver
from shoptrail.reports.lists import list_ctr
from shoptrail.settings import Settings
from shoptrail.sources.store import Load, Store
from shoptrail.sources.tables import SnapshotTable
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    body,
    delivery,
    event,
    make_df,
    item,
    make_bronze_file,
    collect_sorted_tuples,
)
from tests.odd_shop import generate_edge_case_tables
from tests.story import BATCHES, collect_store_tables

NO_EXPORT = Settings(export=False)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def queue(spark):
    return lambda *batches: make_df(spark, "queue_messages", list(chain(*batches)))


def files(directory, pattern="*.parquet"):
    return set(Path(directory).rglob(pattern))


def test_incremental_loads_match_full_load(spark, store, queue, loaded_at_once):
    run_batch(store, queue(BATCHES[0]), NO_EXPORT)
    rows_added = run_batch(store, queue(BATCHES[1]), NO_EXPORT)
    assert rows_added == {
        "bronze": 6,
        "quarantine": 2,
        "silver_events": 3,
        "silver_items": 2,
        "fact_events": 3,
        "fact_event_items": 2,
        "dim_items": 0,
        "dim_users": 0,
    }
    assert collect_sorted_tuples(store.read("quarantine"), "message_id", "reasons") == [
        ("m7", "not_json"),
        ("m8", "user_id"),
    ]
    sessions = dict(
        collect_sorted_tuples(
            store.read("fact_events").filter("user_id = 'u1'"),
            "raw_message_id",
            "session_id",
        )
    )
    assert sessions == dict.fromkeys(("m1", "m2", "m4", "m5"), "bbdd57fdf531e59d") | {
        "m6": "5f6550f434af372a"
    }

    run_batch(store, queue(BATCHES[2]), NO_EXPORT)
    users = collect_sorted_tuples(
        store.read("dim_users"),
        "user_id",
        "first_platform",
        "last_platform",
        "total_sessions",
    )
    assert users == [("u1", "IOS", "ANDROID", 1), ("u2", "IOS", "ANDROID", 2)]
    assert collect_sorted_tuples(list_ctr(spark, store.root)) == [
        ("Deals", 1, 0, 0.0),
        ("Trending", 2, 1, 0.5),
    ]
    assert collect_store_tables(store) == loaded_at_once
    assert logged_totals(store)["fact_events"] == 8


def test_rerun_adds_no_silver_or_gold_rows(store, queue, loaded_at_once):
    run_batch(store, queue(*BATCHES), NO_EXPORT)
    rows_added = run_batch(store, queue(*BATCHES), NO_EXPORT)
    assert not any(rows_added[name] for name in loaded_at_once)
    assert collect_store_tables(store) == loaded_at_once


@pytest.mark.parametrize(
    "table", ["bronze", "silver_events", "silver_items", "fact_events"]
)
def test_next_run_recovers_interrupted_load(store, queue, loaded_at_once, table):
    with pytest.raises(PlannedStop):
        run_layers(
            store, queue(*BATCHES[:2]), Load(on_written=stop_after(table)), NO_EXPORT
        )
    run_batch(store, queue(BATCHES[2]), NO_EXPORT)
    assert collect_store_tables(store) == loaded_at_once
    assert store.read("quarantine").count() == 2
    assert all(
        total == store.read(name).count()
        for name, total in logged_totals(store).items()
    )


def test_load_stops_at_target_layer_and_later_run_catches_up(
    store, queue, loaded_at_once, tmp_path
):
    run_batch(store, queue(BATCHES[0]), Settings(target_layer="bronze"))
    assert not (tmp_path / "silver").exists()
    run_batch(store, queue(BATCHES[1]), Settings(target_layer="silver"))
    assert not (tmp_path / "gold").exists()
    assert sorted(path.name for path in tmp_path.glob("export/*/[!_]*/*")) == [
        "silver_events",
        "silver_items",
    ]
    run_batch(store, queue(BATCHES[2]), NO_EXPORT)
    assert collect_store_tables(store) == loaded_at_once


def test_repair_restores_missing_partition_and_applies_new_session_gap(
    store, queue, loaded_at_once, tmp_path
):
    run_batch(
        store,
        queue(*BATCHES[:2]),
        Settings(session_gap=timedelta(seconds=1), export=False),
    )
    run_batch(store, queue(BATCHES[2]), Settings(target_layer="silver", export=False))
    for path in files(tmp_path / "gold/fact_events/event_date=2024-02-10"):
        path.unlink()
    repair_gold(store, timedelta(minutes=30))
    assert collect_store_tables(store) == loaded_at_once
    run_batch(store, queue(), NO_EXPORT)
    assert collect_store_tables(store) == loaded_at_once


@pytest.mark.parametrize("job", [repair_gold, backfill])
def test_maintenance_between_failed_load_and_next_run_creates_no_duplicates(
    store, queue, loaded_at_once, job
):
    with pytest.raises(PlannedStop):
        run_layers(
            store,
            queue(*BATCHES[:2]),
            Load(on_written=stop_after("silver_items")),
            NO_EXPORT,
        )
    job(store)
    run_batch(store, queue(BATCHES[2]), NO_EXPORT)
    assert collect_store_tables(store) == loaded_at_once
    assert all(
        total == store.read(name).count()
        for name, total in logged_totals(store).items()
    )


def test_backfill_recovers_deliveries_rejected_under_wrong_epoch_unit(
    store, queue, loaded_at_once
):
    assert (
        run_batch(store, queue(*BATCHES), Settings(epoch_unit="seconds", export=False))[
            "silver_events"
        ]
        == 0
    )
    assert backfill(store, end=at(0).date())["fact_events"] == 3
    assert backfill(store, start=at(SECONDS_PER_DAY).date())["fact_events"] == 5
    assert collect_store_tables(store) == loaded_at_once


def test_epoch_unit_and_session_gap_are_configurable(store, queue):
    millis_deliveries = [
        delivery(
            f"m{n}", body("u", 0) | {"event_timestamp": 1707559200000 + n * 61_000}
        )
        for n in range(2)
    ]
    settings = Settings(
        session_gap=timedelta(minutes=1), epoch_unit="milliseconds", export=False
    )
    run_batch(
        store, queue(millis_deliveries, [delivery("in micros", body("u", 0))]), settings
    )
    assert collect_sorted_tuples(
        store.read("dim_users"), "first_seen_at", "last_seen_at", "total_sessions"
    ) == [(at(0), at(61), 2)]
    assert collect_sorted_tuples(store.read("quarantine"), "message_id", "reasons") == [
        ("in micros", "event_timestamp")
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"target_layer": "platinum"},
        {"epoch_unit": "days"},
        {"session_gap": timedelta(0)},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


def test_landing_with_explicit_timestamp_preserves_existing_files(store, queue):
    bronze.land_deliveries(store, queue(BATCHES[0]), Load())
    existing_files = files(store.bronze.path, "*.json")
    bronze.land_deliveries(store, queue(BATCHES[1]), Load(), landed_at=at(0))
    assert existing_files < files(store.bronze.path, "*.json")
    assert collect_sorted_tuples(
        store.bronze.read().groupBy("ingest_date").count()
    ) == [(at(0).date(), 10)]


def test_compaction_is_lossless_and_idempotent(spark, store):
    bronze_files = make_df(
        spark, "bronze_files", generate_edge_case_tables()["bronze_files"]
    )
    bronze.compact_files(store, bronze_files)
    compacted = (
        bronze.compact_files(store, bronze_files)
        .read()
        .select("file_path", "file_content")
    )
    assert collect_sorted_tuples(
        compacted.union(store.quarantine.read().select("source", "raw"))
    ) == collect_sorted_tuples(bronze_files)


def test_items_are_backfilled_for_existing_events_without_items(spark, tmp_path):
    itemless_event, duplicate_event, complete_event = (
        event("u", 0, message_id=name) for name in ("bare", "done", "done")
    )
    existing_tables = {
        "silver_events": make_df(
            spark, "silver_events", [itemless_event, duplicate_event, complete_event]
        ),
        "silver_items": make_df(spark, "silver_items", [item(complete_event, "old")]),
    }
    store = Store(spark, str(tmp_path), existing_tables)
    bronze_files = [
        make_bronze_file(name, name, body("u", 0, items=[{"item_id": name}]))
        for name in ("bare", "done")
    ]
    records = silver.files_to_records(make_df(spark, "bronze_files", bronze_files))
    assert [load_silver(store, records, Load())["silver_items"] for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_sorted_tuples(store.read("silver_items"), "item_id", "event_id") == [
        ("bare", itemless_event["event_id"]),
        ("old", complete_event["event_id"]),
    ]


def test_only_partitions_with_changed_sessions_are_rewritten(spark, store):
    def merge(*events):
        merge_event_facts(
            store.fact_events, make_df(spark, "silver_events", events), Load()
        )
        return files(store.fact_events.path)

    initial_files = merge(event("a", 0), event("b", SECONDS_PER_DAY))
    assert initial_files < merge(event("a", 60), event("b", SECONDS_PER_DAY + 7200))
    unchanged_files = initial_files & merge(event("b", -SECONDS_PER_DAY))
    assert [path.parent.name for path in unchanged_files] == ["event_date=2024-02-10"]


def test_expired_user_is_reinserted_with_new_surrogate_key(spark):
    sessions = dimensions.user_sessions(
        make_df(spark, "silver_events", [event("u", 0)])
    )
    initial_users = dimensions.merge_users(make_df(spark, "dim_users", []), sessions)
    merged_users = dimensions.merge_users(
        initial_users.replace(True, False, "is_current"), sessions
    )
    assert merged_users.select("user_sk").distinct().count() == 2


def test_dimension_merges_are_idempotent(spark):
    tables = {
        name: make_df(spark, name, rows)
        for name, rows in generate_edge_case_tables().items()
    }
    events = tables["silver_events"]
    items = tables["silver_items"]
    for merge, target, updates in (
        (dimensions.merge_users, tables["dim_users"], dimensions.user_sessions(events)),
        (
            dimensions.merge_products,
            tables["dim_items"],
            dimensions.aggregate_product_observations(events, items),
        ),
    ):
        merged = merge(target, updates)
        assert collect_sorted_tuples(
            merge(spark.createDataFrame(merged.toArrow()), updates)
        ) == collect_sorted_tuples(merged)


def test_late_event_splits_closed_scd2_version(spark, tmp_path):
    initial = [
        event("u", 0),
        event("u", 20),
        event("u", 30, platform="WEB"),
        event("v", 0),
    ]
    late = [event("u", 10, platform="WEB")]
    table = SnapshotTable(spark, str(tmp_path), history.PLATFORM_HISTORY)
    for loaded, batch in (
        (initial, initial),
        (initial + late, late),
        (initial + late, late),
    ):
        history.merge_platform_history(
            table,
            make_df(spark, "silver_events", loaded),
            make_df(spark, "silver_events", batch),
        )
    assert collect_sorted_tuples(
        table.read(), "user_id", "version", "platform", "valid_to"
    ) == [
        ("u", 1, "IOS", at(10)),
        ("u", 2, "WEB", at(20)),
        ("u", 3, "IOS", at(30)),
        ("u", 4, "WEB", None),
        ("v", 1, "IOS", None),
    ]


def test_metrics_refresh_overwrites_instead_of_appending(spark, tmp_path):
    old = event("u", 0)
    new = event("v", 2 * SECONDS_PER_DAY)
    events = make_df(spark, "silver_events", [old, new])
    items = make_df(
        spark,
        "silver_items",
        [item(old, "A", item_list_name="L"), item(new, "B", item_list_name="L")],
    )
    layer = MetricsLayer(spark, str(tmp_path))
    for received_from in (None, at(SECONDS_PER_DAY), at(SECONDS_PER_DAY)):
        layer.refresh_lists(events, items, received_from)
    assert collect_sorted_tuples(layer.lists.read(), "event_date", "views") == [
        (at(0).date(), 1),
        (at(2 * SECONDS_PER_DAY).date(), 1),
    ]

    layer.refresh_products(events, items, as_of=at(0).date())
    layer.refresh_products(events, items)
    layer.refresh_products(events, items, lookback_days=2)
    assert collect_sorted_tuples(layer.products.read(), "as_of", "item_id") == [
        (at(0).date(), "A"),
        (at(2 * SECONDS_PER_DAY).date(), "B"),
    ]
