"""Tests for report parameters and analyst tools, which the SQL definitions cover only with default values."""

import pytest

from shoptrail.models.facts import build_event_facts
from shoptrail.quality.constraints import gold_violations, violations
from shoptrail.quality.events import detect_outages
from shoptrail.reports import analyst, lists
from shoptrail.sources.inbox import filter_by_arrival_date
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    event,
    make_df,
    item,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("days", "expected"), [(1, [(2, 2), (1, 1), (1, 1)]), (3, [(2, 2), (3, 2), (2, 1)])]
)
def test_lookback_uses_calendar_days_and_counts_distinct_users(spark, days, expected):
    views = [
        event("a", 0),
        event("b", 0),
        event("a", 2 * SECONDS_PER_DAY),
        event("a", 3 * SECONDS_PER_DAY),
    ]
    items_df = make_df(
        spark, "silver_items", [item(view, "A", item_list_name="L") for view in views]
    )
    result_df = lists.trailing_click_through(
        make_df(spark, "silver_events", views), items_df, days
    )
    assert [
        row[1:] for row in collect_sorted_tuples(result_df, "as_of", "views", "users")
    ] == expected


@pytest.mark.parametrize(
    ("bounds", "days"),
    [
        ({}, ["09", "10", "11"]),
        ({"start": at(0).date()}, ["10", "11"]),
        ({"end": at(0).date()}, ["09", "10"]),
    ],
)
def test_arrival_date_bounds_are_optional(spark, bounds, days):
    paths = ["2024/02/09/a", "2024/02/10/a", "2024/02/11/a", "undated"]
    files_df = make_df(
        spark,
        "bronze_files",
        [{"file_path": path, "file_content": ""} for path in paths],
    )
    selected_paths = [
        path
        for (path,) in collect_sorted_tuples(
            filter_by_arrival_date(files_df, **bounds), "file_path"
        )
    ]
    assert selected_paths == [*(f"2024/02/{day}/a" for day in days), "undated"]


def test_reports_key_and_not_null_violations(spark):
    duplicate_event = event("u", 0)
    rows_by_table = {
        "silver_events": [duplicate_event, duplicate_event, event(None, 0)],
        "silver_items": [item({"event_id": None}, "A")],
        "dim_items": [],
        "dim_users": [{"user_sk": None, "user_id": "u", "is_current": True}] * 2,
    }
    violations_df = violations(
        {name: make_df(spark, name, rows) for name, rows in rows_by_table.items()}
    ).filter("violations > 0")
    assert collect_sorted_tuples(
        violations_df, "table_name", "check_name", "violations"
    ) == [
        ("dim_users", "not_null", 2),
        ("dim_users", "one_current_row", 1),
        ("dim_users", "primary_key", 1),
        ("silver_events", "not_null", 1),
        ("silver_events", "primary_key", 1),
        ("silver_events", "repeated_message", 1),
        ("silver_items", "foreign_key", 1),
        ("silver_items", "not_null", 1),
    ]


def test_gold_audit_detects_violations_from_skipped_late_event(spark):
    stored_event = event("u", SECONDS_PER_DAY)
    late_event = event("u", 0)
    known_user_event = event("known", 0)
    unknown_user_event = event("unknown", 0)
    rows_by_table = {
        "silver_events": [
            stored_event,
            late_event,
            known_user_event,
            unknown_user_event,
        ],
        "silver_items": [item(late_event, "A"), item({"event_id": "orphan"}, "A")],
        "fact_event_items": [
            {"event_item_id": "twice", "event_id": "gone", "item_id": "B"}
        ]
        * 2,
        "dim_items": [{"item_sk": "1", "item_id": "B", "is_current": False}],
        "dim_users": [
            {
                "user_sk": user_id,
                "user_id": user_id,
                "last_seen_at": at(0),
                "is_current": True,
            }
            for user_id in ("u", "known")
        ],
    }
    tables = {name: make_df(spark, name, rows) for name, rows in rows_by_table.items()}
    tables["fact_events"] = build_event_facts(
        make_df(
            spark, "silver_events", [stored_event, known_user_event, unknown_user_event]
        ),
        at(0),
    )
    assert collect_sorted_tuples(
        gold_violations(tables).filter("violations > 0"),
        "table_name",
        "check_name",
        "violations",
    ) == [
        ("dim_items", "missing", 1),
        ("dim_users", "missing", 1),
        ("dim_users", "out_of_date", 1),
        ("fact_event_items", "foreign_key", 2),
        ("fact_event_items", "missing", 1),
        ("fact_event_items", "primary_key", 1),
        ("fact_events", "missing", 1),
        ("fact_events", "out_of_date", 1),
    ]


def test_outage_detection_merges_adjacent_days_and_ignores_low_late_counts(spark):
    late_counts_by_day = {3: 30, 4: 30, 9: 2, 12: 30}
    events = [
        event(
            "u",
            day * SECONDS_PER_DAY,
            received=(day + 2 * (i < late_counts_by_day.get(day, 0))) * SECONDS_PER_DAY,
        )
        for day in range(20)
        for i in range(40)
    ]
    events_before_first_load = [
        event("u", -2 * SECONDS_PER_DAY, received=0) for _ in range(30)
    ]
    outages_df = detect_outages(
        make_df(spark, "silver_events", events + events_before_first_load)
    )
    midnight_offset = -10 * 3600
    assert collect_sorted_tuples(
        outages_df, "started_at", "ended_at", "late", "caught_up_at"
    ) == [
        (
            at(3 * SECONDS_PER_DAY + midnight_offset),
            at(5 * SECONDS_PER_DAY + midnight_offset),
            60,
            at(6 * SECONDS_PER_DAY),
        ),
        (
            at(12 * SECONDS_PER_DAY + midnight_offset),
            at(13 * SECONDS_PER_DAY + midnight_offset),
            30,
            at(14 * SECONDS_PER_DAY),
        ),
    ]


def test_engagement_view_can_be_queried_and_replaced(spark, odd_dir, data_root):
    for data_dir in (odd_dir, str(data_root / "sf0.001")):
        row_count = analyst.list_items_engagement(spark, data_dir).count()
        assert collect_sorted_tuples(
            spark.sql(f"SELECT count(*) FROM {analyst.ENGAGEMENT_VIEW}")
        ) == [(row_count,)]


def test_sql_parameters_are_bound_as_values(spark, odd_dir):
    statement = "SELECT count(*) > 0 FROM silver_events WHERE user_id = :user"
    # Simulated SQL injection attempt.
    assert collect_sorted_tuples(
        analyst.adhoc_sql(spark, odd_dir, statement, {"user": "x' OR '1'='1"})
    ) == [(False,)]
    assert collect_sorted_tuples(
        analyst.adhoc_sql(spark, odd_dir, statement, {"user": "guest"})
    ) == [(True,)]
    with pytest.raises(analyst.MissingParameter, match=":user"):
        analyst.adhoc_sql(spark, odd_dir, statement, {"other": 1})
