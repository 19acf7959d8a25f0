"""Tests for streaming jobs: restarts, replayed micro-batches and late events."""

import json
from datetime import timedelta
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.plans.drills import stop_after
from shoptrail.plans.load_log import logged_totals
from shoptrail.plans.medallion import run_batch
from shoptrail.settings import Settings
from shoptrail.sources.inbox import stream_inbox
from shoptrail.sources.store import Store
from shoptrail.streaming.closed_sessions import ClosedSessionsJob
from shoptrail.streaming.deliveries import DeliveryDeduplicationJob, QueueHealthJob
from shoptrail.streaming.engagement import HourlyListMetricsJob, ViewAttributionJob
from shoptrail.streaming.medallion import LayerStream
from shoptrail.streaming.running import replay_in_batches, stop_after_batch
from shoptrail.streaming.sessions import LiveSessionsJob, UserDimensionJob
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    body,
    delivery,
    event,
    make_df,
    item,
    collect_sorted_tuples,
)
from tests.story import BATCHES, collect_store_tables

SECONDS_TO_MIDNIGHT = 14 * 3600


def write_and_stream_inbox(spark, inbox_dir, rows):
    make_df(spark, "queue_messages", rows).write.parquet(str(inbox_dir), mode="append")
    return stream_inbox(spark, str(inbox_dir))


def process_batches_twice(spark, job, *batches, table="silver_events"):
    """Process each micro-batch twice to simulate Spark replaying it after a failure."""
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            job.update(make_df(spark, table, rows), batch_id)


@pytest.mark.parametrize("table", ["bronze", "silver_events", "dim_users"])
def test_restarted_stream_matches_full_load(spark, tmp_path, loaded_at_once, table):
    store = Store(spark, str(tmp_path / "store"))
    for batch_id, rows in enumerate(BATCHES):
        stream_df = write_and_stream_inbox(spark, tmp_path / "inbox", rows)
        if batch_id == 1:
            with pytest.raises(StreamingQueryException, match="PlannedStop"):
                LayerStream(store, on_written=stop_after(table)).start(
                    stream_df, None
                ).awaitTermination()
        LayerStream(store).start(stream_df, None).awaitTermination()
    assert collect_store_tables(store) == loaded_at_once
    assert (store.read("bronze").count(), store.read("quarantine").count()) == (13, 2)
    assert all(
        total == store.read(name).count()
        for name, total in logged_totals(store).items()
    )


def test_micro_batch_completed_by_batch_run_is_not_duplicated(
    spark, tmp_path, loaded_at_once
):
    store = Store(spark, str(tmp_path / "store"))
    stream_df = write_and_stream_inbox(
        spark, tmp_path / "inbox", [row for rows in BATCHES for row in rows]
    )
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        LayerStream(store, on_written=stop_after("silver_events")).start(
            stream_df, None
        ).awaitTermination()
    run_batch(store, make_df(spark, "queue_messages", []), Settings(export=False))
    LayerStream(store).start(stream_df, None).awaitTermination()
    assert collect_store_tables(store) == loaded_at_once
    assert all(
        total == store.read(name).count()
        for name, total in logged_totals(store).items()
    )


def test_graceful_stop_waits_for_current_micro_batch(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    batch_started = Event()
    job = LayerStream(store, on_written=lambda table: batch_started.set())
    query = job.start(
        write_and_stream_inbox(spark, tmp_path / "inbox", BATCHES[0]),
        timedelta(seconds=1),
    )
    assert batch_started.wait(60)
    stop_after_batch(query)
    assert query.exception() is None
    assert job.totals["fact_events"] == logged_totals(store)["fact_events"] == 3


def test_malformed_envelopes_are_quarantined_without_failing_stream(spark, tmp_path):
    # Synthetic inbox lines: one deliberately truncated, one without a message ID, and one valid.
    valid_line = json.dumps(BATCHES[0][0], default=str)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/poll.json").write_text(
        "\n".join(['{"mess', valid_line.replace("message_id", "other"), valid_line])
    )
    store = Store(spark, str(tmp_path / "store"))
    LayerStream(store).start(
        stream_inbox(spark, str(tmp_path / "inbox"), "json"), None
    ).awaitTermination()
    assert collect_sorted_tuples(store.read("fact_events"), "raw_message_id") == [
        ("m1",)
    ]
    assert collect_sorted_tuples(store.read("quarantine"), "reasons", "raw") == [
        ("message_id", BATCHES[0][0]["body"]),
        ("message_id,not_json", '{"mess'),
    ]


def test_empty_micro_batch_is_skipped(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    LayerStream(store).start(
        write_and_stream_inbox(spark, tmp_path / "inbox", []), None
    ).awaitTermination()
    assert logged_totals(store) == {}


def test_live_sessions_update_with_each_store_load(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    job = LiveSessionsJob(spark, str(tmp_path / "sessions"))
    store.create_tables()
    for load_id, seconds in (("a", 0), ("b", 60)):
        store.silver_events.append(
            load_id, make_df(spark, "silver_events", [event("u", seconds)])
        )
        job.start(store.silver_events.read_stream(), interval=None).awaitTermination()
    assert collect_sorted_tuples(job.read()) == [("u", at(0), at(60), 2, 0)]


def test_deduplication_emits_each_message_once(spark, tmp_path):
    job = DeliveryDeduplicationJob(
        str(tmp_path), make_df(spark, "silver_events", [event("u", 0, message_id="m3")])
    )
    process_batches_twice(spark, job, *BATCHES[:2], table="queue_messages")
    assert collect_sorted_tuples(job.table.read(), "message_id") == [
        (f"m{i}",) for i in (1, 2, 4, 5, 6, 7, 8)
    ]


def test_late_event_merges_sessions_across_midnight(spark, tmp_path):
    job = LiveSessionsJob(spark, str(tmp_path))
    process_batches_twice(
        spark,
        job,
        [
            event("u", SECONDS_TO_MIDNIGHT - 1000),
            event("u", SECONDS_TO_MIDNIGHT + 1000, "purchase"),
        ],
        [event("u", SECONDS_TO_MIDNIGHT)],
    )
    assert collect_sorted_tuples(job.read()) == [
        ("u", at(SECONDS_TO_MIDNIGHT - 1000), at(SECONDS_TO_MIDNIGHT + 1000), 3, 1)
    ]


def test_late_events_update_user_and_preserve_surrogate_key(spark, tmp_path):
    job = UserDimensionJob(spark, str(tmp_path))
    process_batches_twice(spark, job, [event("u", 0), event("u", 3000)])
    ((user_sk, sessions_before),) = collect_sorted_tuples(
        job.read(), "user_sk", "total_sessions"
    )
    job.update(
        make_df(
            spark, "silver_events", [event("u", 1500), event("u", -5, platform="WEB")]
        ),
        1,
    )
    assert sessions_before == 2
    assert collect_sorted_tuples(job.read()) == [
        (user_sk, "u", "WEB", "IOS", at(-5), at(3000), 1, True)
    ]


def test_hourly_metrics_count_replayed_batch_once(spark, tmp_path):
    impression = event("u", 0, "view_item_list")
    view = event("u", 60)
    items_df = make_df(
        spark,
        "silver_items",
        [
            item(source_event, "A", item_list_name="L")
            for source_event in (impression, impression, view)
        ],
    )
    job = HourlyListMetricsJob(str(tmp_path), items_df)
    process_batches_twice(spark, job, [view], [impression])
    assert collect_sorted_tuples(job.read()) == [(at(0), "L", 3, 2, 1, 0.5, 0)]


def test_hourly_metrics_update_does_not_read_or_modify_other_dates(spark, tmp_path):
    first_view = event("u", 0)
    second_view = event("u", SECONDS_PER_DAY)
    items_df = make_df(
        spark,
        "silver_items",
        [item(view, "A", item_list_name="L") for view in (first_view, second_view)],
    )
    job = HourlyListMetricsJob(str(tmp_path), items_df)
    job.update(make_df(spark, "silver_events", [first_view]), 0)
    (first_day_file,) = tmp_path.rglob("*.parquet")
    original_content = first_day_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails.
    first_day_file.write_bytes(b"x" * len(original_content))
    job.update(make_df(spark, "silver_events", [second_view]), 1)
    first_day_file.write_bytes(original_content)
    assert collect_sorted_tuples(job.read(), "hour_start", "views") == [
        (at(0), 1),
        (at(SECONDS_PER_DAY), 1),
    ]


def test_view_is_reattributed_to_late_impression_across_midnight(spark, tmp_path):
    older_impression, newer_impression = (
        event("u", SECONDS_TO_MIDNIGHT - seconds, "view_item_list")
        for seconds in (900, 10)
    )
    view = event("u", SECONDS_TO_MIDNIGHT + 10)
    item_rows = [
        item(older_impression, "A", item_list_name="far"),
        item(newer_impression, "A", item_list_name="near"),
        item(view, "A"),
    ]
    job = ViewAttributionJob(str(tmp_path), make_df(spark, "silver_items", item_rows))
    process_batches_twice(spark, job, [older_impression, view], [newer_impression])
    assert collect_sorted_tuples(job.read(), "item_list_name", "delay_micros") == [
        ("near", 20_000_000)
    ]


def test_sessions_close_once_and_late_or_future_events_are_quarantined(spark, tmp_path):
    events = [
        event("u", 0),
        event("fast clock", 2 * SECONDS_PER_DAY, received=1),
        event("u", 3600),
        event("u", 1800, received=9000),
        event("v", SECONDS_PER_DAY),
        event("u", 3601, received=SECONDS_PER_DAY + 1),
        event("still open", 2 * SECONDS_PER_DAY),
    ]
    job = ClosedSessionsJob(spark, str(tmp_path))
    for stream_df in replay_in_batches(
        make_df(spark, "silver_events", events), str(tmp_path / "inbox"), batches=5
    ):
        for query in job.start(stream_df, interval=None):
            query.awaitTermination()
    assert collect_sorted_tuples(
        job.read(), "user_id", "started_at", "ended_at", "events"
    ) == [
        ("u", at(0), at(3600), 3),
        ("v", at(SECONDS_PER_DAY), at(SECONDS_PER_DAY), 1),
    ]
    assert collect_sorted_tuples(job.read_set_aside(), "user_id", "reason") == [
        ("fast clock", "clock_ahead"),
        ("u", "too_late"),
    ]
    state_counts_df = (
        job.account_for(make_df(spark, "silver_events", events))
        .groupBy("state")
        .sum("events")
    )
    assert collect_sorted_tuples(state_counts_df) == [
        ("clock_ahead", 1),
        ("closed", 4),
        ("too_late", 1),
        ("unreported", 1),
    ]


def test_queue_health_counts_all_out_of_order_deliveries(spark, tmp_path):
    redelivery_attrs = {"ApproximateReceiveCount": "2"}
    first_delivery_attrs = {"ApproximateReceiveCount": "01"}
    newest_batch = [delivery("c", "[]", received=9 * SECONDS_PER_DAY)]
    oldest_batch = [
        delivery("a", "é", attributes=first_delivery_attrs),
        delivery("b", body("u", 0), received=899.999999, attributes=redelivery_attrs),
    ]
    job = QueueHealthJob(spark, str(tmp_path / "health"))
    for rows in (newest_batch, oldest_batch, [delivery("d", "", received=900)]):
        job.start(
            write_and_stream_inbox(spark, tmp_path / "inbox", rows), interval=None
        ).awaitTermination()
    body_size = len(oldest_batch[1]["body"])
    assert collect_sorted_tuples(job.read()) == [
        (at(-2700), 2, 1, 1 / 2, 1, body_size),
        *(
            (at(window_start), 3, 2, 2 / 3, 1, body_size)
            for window_start in (-1800, -900, 0)
        ),
        (at(900), 1, 1, 1.0, 0, 0),
        *(
            (at(9 * SECONDS_PER_DAY + window_start), 1, 1, 1.0, 0, 2)
            for window_start in (-2700, -1800, -900, 0)
        ),
    ]
