"""Tests for the store: incremental load cost, crash recovery and query results."""

import random
from contextlib import contextmanager
from datetime import timedelta
from itertools import chain
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, md5, sequence

from shoptrail.models.facts import build_event_facts
from shoptrail.operators.incremental import filter_by_batch_keys
from shoptrail.plans.drills import PlannedStop
from shoptrail.plans.exports import LayerExport
from shoptrail.plans.gold import dim_items_upsert, dim_users_upsert, load_gold
from shoptrail.plans.maintenance import catch_up, repair_gold, restore
from shoptrail.plans.medallion import run_batch
from shoptrail.plans.metrics import MetricsLayer
from shoptrail.plans.silver import load_files
from shoptrail.quality.deliveries import normalize_items
from shoptrail.quality.landed_files import bronze_readable_count, store_bronze_audit
from shoptrail.quality.layers import layer_reconciliation
from shoptrail.reports.analyst import list_items_engagement
from shoptrail.reports.stored_gold import stored_gold_report
from shoptrail.reports.visits import session_summary
from shoptrail.schemas import TABLES
from shoptrail.settings import Settings
from shoptrail.sources.store import Load, Store
from shoptrail.sources.tables import Table
from shoptrail.streaming.sessions import LiveSessionsJob, UserDimensionJob
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    body,
    delivery,
    event,
    make_df,
    item,
    make_bronze_file,
    records,
    collect_sorted_tuples,
    write_data_dir,
)
from tests.story import BATCHES, collect_store_tables

NO_EXPORT = Settings(export=False)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def queue(spark):
    return lambda *batches: make_df(spark, "queue_messages", list(chain(*batches)))


@contextmanager
def unreadable(*tables):
    """Temporarily corrupt the given tables' Parquet files so that any attempt to read them fails."""
    original_contents = {
        path: path.read_bytes()
        for table in tables
        for path in Path(table.path).rglob("*.parquet")
    }
    for path, content in original_contents.items():
        path.write_bytes(b"x" * len(content))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@contextmanager
def crash_in_the_swap():
    """Simulate a crash after a revision deletes the old partitions but before it swaps in the new ones."""

    def delete_partitions_and_crash(table, staging_table, _):
        for partition in Path(staging_table.path).glob("*=*"):
            for path in Path(table.path, partition.name).glob("*"):
                path.unlink()
        raise PlannedStop

    with pytest.MonkeyPatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(Table, "_apply", delete_partitions_and_crash)
        yield


@pytest.mark.parametrize("key_suffix", ["", " from elsewhere"])
def test_dimension_upsert_never_rewinds_timestamps_regardless_of_surrogate_keys(
    spark, tmp_path_factory, key_suffix
):
    stored_dimensions = {"dim_users": [], "dim_items": []}

    def upsert_dimensions(*events):
        items = [
            item(source_event, "A", item_name=source_event["platform"])
            for source_event in events
        ]
        data_dir = write_data_dir(
            tmp_path_factory.mktemp("step"),
            silver_events=list(events),
            silver_items=items,
            **stored_dimensions,
        )
        (user,), (product,) = (
            records(query(spark, data_dir))
            for query in (dim_users_upsert, dim_items_upsert)
        )
        stored_dimensions["dim_users"] = [
            user | {"user_sk": user["user_sk"] + key_suffix}
        ]
        stored_dimensions["dim_items"] = [
            product | {"item_sk": product["item_sk"] + key_suffix}
        ]
        assert (user["first_platform"], product["item_name"]) == ("IOS", "IOS")
        assert user["first_seen_at"] == product["first_seen_at"] == at(0)
        assert user["last_seen_at"] == product["last_seen_at"]
        return user["last_platform"], user["last_seen_at"], user["total_sessions"]

    assert upsert_dimensions(event("u", 0), event("u", 4000)) == ("IOS", at(4000), 2)
    assert upsert_dimensions(event("u", SECONDS_PER_DAY, platform="WEB")) == (
        "WEB",
        at(SECONDS_PER_DAY),
        3,
    )
    assert upsert_dimensions(event("u", -SECONDS_PER_DAY, platform="TV")) == (
        "TV",
        at(SECONDS_PER_DAY),
        3,
    )


def test_in_order_batch_reads_no_stored_facts_and_writes_only_affected_users(
    spark, store, queue
):
    run_batch(store, queue(BATCHES[0]), NO_EXPORT)
    with unreadable(store.fact_events, store.fact_event_items, store.silver_items):
        assert run_batch(store, queue(BATCHES[1]), NO_EXPORT)["fact_events"] == 3
    (update_path,) = Path(store.dim_users.path).glob("updates/*/*")
    assert collect_sorted_tuples(
        spark.read.parquet(str(update_path)), "user_id", "total_sessions"
    ) == [("u1", 2)]


def test_batch_key_lookup_skips_loads_without_matching_messages(spark, store):
    template_df = make_df(spark, "silver_events", [event("u", 0)])

    def make_messages(start, count):
        numbered_df = template_df.withColumn(
            "number", explode(sequence(lit(start), lit(start + count - 1)))
        )
        return numbered_df.withColumn("message_id", md5(col("number").cast("string")))

    for load_index in range(4):
        store.silver_events.append(
            str(load_index), make_messages(load_index * 5_000, 5_000)
        )
    matched_df = filter_by_batch_keys(
        make_messages(19_990, 400), store.silver_events.read(), ["message_id"]
    )
    assert len(matched_df.collect()) == 10
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 5_000


def test_incremental_loads_match_full_load_with_out_of_order_events(
    spark, store, tmp_path
):
    rng = random.Random(3)
    time_offsets = [
        rng.randrange(-30, 60) * 900 + rng.choice([0, 0, 0, 0.000001, SECONDS_PER_DAY])
        for _ in range(120)
    ]
    events = [
        event(rng.choice("abc"), seconds, platform=rng.choice(["IOS", "WEB", "TV"]))
        for seconds in time_offsets
    ]
    events.sort(
        key=lambda row: row["event_timestamp_micros"]
        + rng.choice([0, 0, 0, 3e9, 5e10]) * (row["user_id"] > "a")
    )
    empty_items_df = make_df(spark, "silver_items", [])
    streaming_job = UserDimensionJob(spark, str(tmp_path / "streamed"))
    for batch_id in range(4):
        batch_df = make_df(spark, "silver_events", events[30 * batch_id :][:30])
        load_gold(store, batch_df, empty_items_df, Load(), are_new=True)
        streaming_job.update(batch_df, batch_id)
    full_load_store = Store(spark, str(tmp_path / "at_once"))
    load_gold(
        full_load_store, make_df(spark, "silver_events", events), empty_items_df, Load()
    )
    assert collect_store_tables(store) == collect_store_tables(full_load_store)
    assert (
        collect_sorted_tuples(streaming_job.read())
        == collect_store_tables(full_load_store)["dim_users"]
    )


def test_gold_tables_are_written_in_order(spark, store):
    table_names = ["fact_events", "fact_event_items", "dim_items", "dim_users"]
    write_history = []
    source_event = event("u", 0)
    load = Load(
        on_written=lambda _: write_history.append(
            [name for name in table_names if not getattr(store, name).is_new()]
        )
    )
    load_gold(
        store,
        make_df(spark, "silver_events", [source_event]),
        make_df(spark, "silver_items", [item(source_event, "A")]),
        load,
    )
    assert write_history == [
        table_names[:1],
        table_names[:2],
        table_names[:3],
        table_names,
    ]


def test_silver_load_reports_added_and_total_row_counts(spark, tmp_path):
    store = Store(
        spark,
        str(tmp_path),
        {
            "silver_events": make_df(
                spark, "silver_events", [event("u", 0), event("v", 0)]
            )
        },
    )
    files_df = make_df(
        spark,
        "bronze_files",
        [make_bronze_file("a", "new", body("u", 0, items=[{"item_id": "A"}]))],
    )
    assert load_files(store, files_df, Load()) == {
        "quarantine": (0, 0),
        "silver_events": (1, 3),
        "silver_items": (1, 1),
    }


def test_normalizes_both_item_encodings_into_one_nested_table(spark, tmp_path):
    items_by_message = {
        "array": [{"item_id": "A"}],
        "text": "[{item_id=B}]",
        "torn": "[{item_id=C",
    }
    data_dir = write_data_dir(
        tmp_path,
        queue_messages=[
            delivery(message_id, body("u", 0, items=items_by_message[message_id]))
            for message_id in items_by_message
        ],
    )
    normalize_items(spark, data_dir, output_path := str(tmp_path / "nested"))
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "message_id", "items.item_id"
    ) == [("array", ["A"]), ("text", ["B"]), ("torn", [])]


def test_rerun_restores_facts_after_partition_swap_crash(store, queue, loaded_at_once):
    run_batch(store, queue(*BATCHES[:2]), NO_EXPORT)
    with crash_in_the_swap():
        run_batch(store, queue(BATCHES[2]), NO_EXPORT)
    assert store.read("fact_events").count() == 0
    run_batch(store, queue(BATCHES[2]), NO_EXPORT)
    assert collect_store_tables(store) == loaded_at_once


def test_rerun_restores_metrics_after_partition_swap_crash(spark, tmp_path):
    old_event = event("u", 0)
    new_event = event("v", 0, received=SECONDS_PER_DAY)
    events_df = make_df(spark, "silver_events", [old_event, new_event])
    items_df = make_df(
        spark,
        "silver_items",
        [
            item(old_event, "A", item_list_name="old"),
            item(new_event, "A", item_list_name="new"),
        ],
    )
    layer = MetricsLayer(spark, str(tmp_path))
    layer.refresh_lists(events_df.filter("user_id = 'u'"), items_df)
    with crash_in_the_swap():
        layer.refresh_lists(events_df, items_df, at(SECONDS_PER_DAY))
    layer.refresh_lists(events_df, items_df, at(SECONDS_PER_DAY))
    assert collect_sorted_tuples(layer.lists.read(), "item_list_name", "views") == [
        ("new", 1),
        ("old", 1),
    ]


@pytest.mark.parametrize(
    ("job_type", "column", "expected"),
    [(LiveSessionsJob, "events", [2, 1]), (UserDimensionJob, "total_sessions", [2])],
)
def test_rerun_restores_streaming_table_after_partition_swap_crash(
    spark, tmp_path, job_type, column, expected
):
    batches = [
        make_df(spark, "silver_events", [event("u", seconds)])
        for seconds in (0, 9000, 60)
    ]
    job = job_type(spark, str(tmp_path))
    job.update(batches[0], 0)
    with crash_in_the_swap():
        job.update(batches[1], 1)
    for batch_id in (1, 2):
        job.update(batches[batch_id], batch_id)
    assert (
        sorted((row[column] for row in records(job.read())), reverse=True) == expected
    )


def test_store_queries_use_stored_session_gap_and_bronze_table(spark, store, queue):
    run_batch(
        store,
        queue(BATCHES[0]),
        Settings(session_gap=timedelta(minutes=1), export=False),
    )
    run_batch(store, queue(BATCHES[1]), NO_EXPORT)
    sessions = collect_sorted_tuples(
        store.read("fact_events").select("user_id", "session_id").distinct()
    )
    assert (
        len(sessions) == 5
        and collect_sorted_tuples(
            session_summary(spark, store.root), "user_id", "session_id"
        )
        == sessions
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    list_items_engagement(spark, store.root), "user_id", "session_id"
                )
            )
            & set(sessions)
        )
        == 3
    )
    assert collect_sorted_tuples(
        stored_gold_report(spark, store.root).filter("kind = 'all'")
    ) == [("all", None, 6, 3, 1, 1, 1 / 3, 5, 0.8, 0.2)]

    dates = at(0).date(), at(SECONDS_PER_DAY).date()
    assert collect_sorted_tuples(
        bronze_readable_count(spark, store.root), "folder_date", "files", "valid_files"
    ) == [(dates[0], 4, 4), (dates[1], 6, 4)]
    assert collect_sorted_tuples(
        store_bronze_audit(spark, store.root, dates[1], None)
    ) == [
        ("delivery", dates[0], 4, 4, 0, 4, 3, 0),
        ("delivery", dates[1], 6, 5, 1, 4, 5, 6),
    ]
    assert (
        collect_sorted_tuples(layer_reconciliation(spark, store.root), "status")
        == [("ok",)] * 6
    )
    with pytest.raises(ValueError, match="only a repair"):
        store.adopt_gap(timedelta(minutes=30))


def test_export_syncs_incrementally_and_can_restore_store(
    spark, store, queue, loaded_at_once, tmp_path, monkeypatch
):
    export = LayerExport(spark, f"{store.root}/export")
    run_batch(store, queue(*BATCHES[:2]))
    existing_item_files = set(Path(export.root).glob("*/*/*_items/load_id=*/*.parquet"))
    run_batch(store, queue(BATCHES[2]), NO_EXPORT)

    def fail_after_partial_export(_, jobs):
        jobs["silver_items"]()
        raise PlannedStop

    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr("shoptrail.plans.exports.run_together", fail_after_partial_export)
        export.follow(store)
    export.follow(store)
    assert existing_item_files and all(path.exists() for path in existing_item_files)
    assert all(
        collect_sorted_tuples(export.read(name), *TABLES[name].names)
        == collect_sorted_tuples(store.read(name))
        for name in loaded_at_once
    )

    restored_store = Store(spark, str(tmp_path / "rebuilt"))
    for _ in range(2):
        restore(restored_store, export)
    assert not any(row_counts.added for row_counts in catch_up(restored_store).values())
    assert collect_store_tables(restored_store) == loaded_at_once


def test_gold_repair_logs_each_action_and_is_idempotent(spark, store):
    valid, duplicated, mismatched, missing, orphaned = (
        event(user_id, 0) for user_id in "abcde"
    )
    store.create_tables()
    store.silver_events.append(
        "load",
        make_df(spark, "silver_events", [valid, duplicated, mismatched, missing]),
    )
    corrupted_rows = [
        valid,
        duplicated,
        duplicated,
        mismatched | {"platform": None, "event_timestamp": at(-SECONDS_PER_DAY)},
        orphaned,
    ]
    store.fact_events.append(
        build_event_facts(make_df(spark, "silver_events", corrupted_rows), at(0))
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            repair_gold(store), "fact_id", "action", "changed_columns"
        )
    ] == [
        ("kept", None),
        ("deleted", None),
        ("kept", None),
        ("updated", "event_timestamp,platform,event_date"),
        ("inserted", None),
        ("deleted", None),
    ]
    version_after_repair = store.edition
    assert collect_sorted_tuples(repair_gold(store), "action") == [("kept",)] * 4
    assert (store.edition, store.fact_events.partitions()) == (
        version_after_repair,
        ["2024-02-10"],
    )
