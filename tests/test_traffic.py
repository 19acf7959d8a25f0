"""Tests for shuffle volume and output compression. Long random strings reveal which columns are shuffled."""

import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif

from shoptrail.models import dimensions
from shoptrail.models.facts import to_item_facts, compare_facts, compare_item_facts
from shoptrail.operators import incremental, sieve
from shoptrail.plans.event_facts import merge_event_facts
from shoptrail.plans.gold import append_item_facts
from shoptrail.sources.store import Load, Store
from shoptrail.streaming.engagement import ViewAttributionJob
from tests.builders import at, event, make_df, item, collect_sorted_tuples

WIDE_VALUE_LENGTH = 4_000


def random_hex_string(seed):
    return random.Random(seed).randbytes(WIDE_VALUE_LENGTH // 2).hex()


@pytest.fixture
def shuffling_under(spark, configured, monkeypatch):
    """Return a context manager that forces large-table plans and asserts shuffle writes stay below a byte limit."""
    monkeypatch.setattr(incremental, "MAX_LISTED_KEYS", 2)
    spark_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    @contextmanager
    def assert_shuffle_below(max_bytes):
        bytes_before = get_shuffle_write_bytes()
        with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield
        assert 0 < get_shuffle_write_bytes() - bytes_before < max_bytes

    return assert_shuffle_below


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_appends_missing_item_facts_without_shuffling_wide_rows(
    spark, tmp_path, shuffling_under, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", broadcast_bytes)
    parent_event = event("u", 0)
    table = Store(spark, str(tmp_path)).fact_event_items
    events_df = make_df(spark, "silver_events", [parent_event])
    items = [
        item(parent_event, "A", item_name=random_hex_string(i)) for i in range(200)
    ]
    append_item_facts(
        table, make_df(spark, "silver_items", items[:120]), events_df, Load()
    )
    with shuffling_under(20 * WIDE_VALUE_LENGTH):
        assert (
            append_item_facts(
                table, make_df(spark, "silver_items", items), events_df, Load()
            )
            == 80
        )
    assert collect_sorted_tuples(table.read(), "item_name") == sorted(
        (row["item_name"],) for row in items
    )


@pytest.mark.parametrize("words", [1, 8, 1 << 20])
def test_find_new_wide_rows_is_exact_at_any_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    batch_df = spark.range(600).select(
        nullif(col("id") % 300, lit(0)).alias("key"), "id"
    )
    history_df = batch_df.filter("id < 150")
    assert collect_sorted_tuples(
        incremental.find_new_wide_rows(history_df, batch_df, "key")
    ) == collect_sorted_tuples(batch_df.filter("key IS NULL OR key >= 150"))


def test_product_aggregation_shuffles_attributes_only_for_latest_rows(
    spark, shuffling_under
):
    events = [event("u", min(i, 198)) for i in range(200)] + [
        event("u", 0, event_timestamp=None)
    ]
    items = [
        item(parent_event, "A", item_name=random_hex_string(i))
        for i, parent_event in enumerate(events)
    ]
    items.append(item(events[-1], "B", item_name="undated"))
    with shuffling_under(30 * WIDE_VALUE_LENGTH):
        observations_df = dimensions.aggregate_product_observations(
            make_df(spark, "silver_events", events),
            make_df(spark, "silver_items", items),
        )
        actual = collect_sorted_tuples(
            observations_df, "item_id", "first_seen_at", "last_seen_at", "item_name"
        )
    assert actual == [
        ("A", at(0), at(198), random_hex_string(199)),
        ("B", None, None, "undated"),
    ]


def test_tables_are_written_with_zstd_compression(spark, tmp_path):
    Store(spark, str(tmp_path)).silver_events.append(
        "load", make_df(spark, "silver_events", [event("u", 0)])
    )
    file_metadata = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_late_event_merge_shuffles_only_renumbered_facts(
    spark, tmp_path, shuffling_under, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", 0)
    stored_events = [event(str(i), 9_000, random_hex_string(i)) for i in range(200)]
    late_events = [event("7", 0)]
    incremental_table, full_load_table = (
        Store(spark, str(tmp_path / name)).fact_events for name in ("merged", "at_once")
    )
    merge_event_facts(
        full_load_table,
        make_df(spark, "silver_events", stored_events + late_events),
        Load(time=at(0)),
    )
    merge_event_facts(
        incremental_table,
        make_df(spark, "silver_events", stored_events),
        Load(time=at(0)),
    )
    with shuffling_under(20 * WIDE_VALUE_LENGTH):
        merge_event_facts(
            incremental_table,
            make_df(spark, "silver_events", late_events),
            Load(time=at(0)),
        )
    assert collect_sorted_tuples(incremental_table.read()) == collect_sorted_tuples(
        full_load_table.read()
    )


def test_drops_many_orphans_without_shuffling_wide_rows(
    spark, shuffling_under, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", 0)
    events = [event("u", i) for i in range(200)]
    items_df = make_df(
        spark,
        "silver_items",
        [
            item(parent_event, "A", item_name=random_hex_string(i))
            for i, parent_event in enumerate(events)
        ],
    )
    parents_df = make_df(spark, "silver_events", events[:120] * 2)
    expected = sorted((random_hex_string(i),) for i in range(120))
    with shuffling_under(20 * WIDE_VALUE_LENGTH):
        assert (
            collect_sorted_tuples(
                incremental.drop_orphans(items_df, parents_df, "event_id"), "item_name"
            )
            == expected
        )
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 4)
    assert (
        collect_sorted_tuples(
            incremental.drop_orphans(items_df, parents_df, "event_id"), "item_name"
        )
        == expected
    )


def test_compare_facts_shuffles_stored_facts_once(spark, shuffling_under):
    rows = [(str(i), random_hex_string(i), i) for i in range(200)]
    extra_rows = [("0", "later copy", 200), (None, "no id", 201), (None, "no id", 202)]
    stored_df = spark.createDataFrame(
        extra_rows + rows, "id string, name string, row_key long"
    )
    expected_df = spark.createDataFrame(
        [row[:2] for row in rows], "id string, name string"
    )
    with shuffling_under(500 * WIDE_VALUE_LENGTH):
        actual = collect_sorted_tuples(
            compare_facts(stored_df, expected_df), "row_key", "action"
        )
    assert actual == [(i, "kept" if i < 200 else "deleted") for i in range(203)]


def test_compare_item_facts_shuffles_full_rows_only_when_changed(
    spark, shuffling_under
):
    items = [
        item(event("u", 0), "A", item_name=random_hex_string(i), item_list_index=i)
        for i in range(200)
    ]
    corrupted_items = [
        items[0] | {"event_id": "other", "item_brand": ""},
        items[1] | {"item_name": None},
        *items[2:199],
    ]
    stored_df = to_item_facts(
        make_df(spark, "silver_items", corrupted_items)
    ).withColumn("row_key", col("position_in_list"))
    with shuffling_under(40 * WIDE_VALUE_LENGTH):
        diff_df = compare_item_facts(
            stored_df, to_item_facts(make_df(spark, "silver_items", items))
        )
    assert collect_sorted_tuples(diff_df, "row_key", "action", "changed_columns") == [
        (0, "updated", "event_id,item_brand"),
        (1, "updated", "item_name"),
        *((i, "kept", None) for i in range(2, 199)),
        (None, "inserted", None),
    ]


def test_user_aggregation_shuffles_ids_only_for_first_and_last_events(
    spark, shuffling_under
):
    middle_events = [
        event("u", i * 4_000, message_id=random_hex_string(i)) for i in range(1, 200)
    ]
    tied_events = [
        event("u", seconds, platform=platform)
        for seconds in (0, 800_000)
        for platform in ("TV", "WEB", "ANDROID", "IOS")
    ]
    with shuffling_under(20 * WIDE_VALUE_LENGTH):
        sessions_df = dimensions.user_sessions(
            make_df(spark, "silver_events", middle_events + tied_events)
        )
        users_df = dimensions.merge_users(make_df(spark, "dim_users", []), sessions_df)
        assert collect_sorted_tuples(
            users_df, "first_platform", "last_platform", "total_sessions"
        ) == [("TV", "IOS", 201)]


def test_view_attribution_shuffles_unviewed_product_impressions_only_on_write(
    spark, tmp_path, shuffling_under, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", 0)
    impression_event = event("u", 0, "view_item_list")
    view_event = event("u", 60)
    items = [
        item(impression_event, str(i), item_list_name=random_hex_string(i))
        for i in range(200)
    ] + [item(view_event, "7")]
    job = ViewAttributionJob(str(tmp_path), make_df(spark, "silver_items", items))
    with shuffling_under(500 * WIDE_VALUE_LENGTH):
        job.update(make_df(spark, "silver_events", [impression_event, view_event]), 0)
    assert collect_sorted_tuples(job.read(), "item_id", "item_list_name") == [
        ("7", random_hex_string(7))
    ]
