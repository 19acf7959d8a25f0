"""Test reports against hand-computed values, using sample data with ties, nulls and boundary cases."""

from decimal import Decimal

import pytest

from shoptrail.catalog import discover_queries
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    event,
    item,
    collect_sorted_tuples,
    write_data_dir,
)

MIDNIGHT = 14 * 3600
WEEK = 7 * SECONDS_PER_DAY
TICK = 0.000001
FIRST_DAY, SECOND_DAY, LAST_DAY = (
    at(seconds).date() for seconds in (0, SECONDS_PER_DAY, WEEK)
)

# Each row is (event ID, user, seconds, event name, platform, *items).
# Each item is (product, list name, position, price, quantity, stock).
SAMPLE_EVENTS = [
    # ann completes the funnel in one session, with an inactivity gap exactly equal to the session timeout.
    (
        "a1",
        "ann",
        0,
        "view_item_list",
        "IOS",
        ("A", "Deals", 1, 10, 1, 0),
        ("B", "Deals", 2, 4, 1, 1),
    ),
    ("a2", "ann", 1800, "view_item", "IOS", ("A", "Deals", 1, 10, 1, 0)),
    ("a3", "ann", 1810, "begin_checkout", "ANDROID", ("A", None, 1, 10, 2, 1)),
    (
        "a4",
        "ann",
        1810,
        "purchase",
        "ANDROID",
        ("A", None, 1, 10, 2, 2),
        ("B", None, 2, None, 1, None),
    ),
    # bob just exceeds the session timeout, and purchases exactly a week after checkout.
    (
        "b1",
        "bob",
        5,
        "view_item_list",
        "IOS",
        ("A", "déals ", 1, 10, 1, 0),
        (None, "Other", 1, 1, 1, 0),
    ),
    (
        "b2",
        "bob",
        1805 + TICK,
        "begin_checkout",
        "IOS",
        ("B", None, 1, 4, 3, 0),
        ("B", None, 2, None, 1, None),
    ),
    ("b3", "bob", 1805 + TICK + WEEK, "purchase", "IOS", ("B", None, 1, -4, 1, None)),
    # cy's session spans midnight, and di has two events with the same timestamp.
    ("c1", "cy", MIDNIGHT - 1, "purchase", "IOS"),
    ("c2", "cy", MIDNIGHT, "begin_checkout", "IOS"),
    ("d1", "di", 1810, "purchase", "IOS"),
    ("d2", "di", 1810, "purchase", "IOS", ("A", None, 1, 0, 5, None)),
]

EXPECTED = {
    "product_performance": [
        ("A", 2, 1, 1, 2, 2.0, 20, 1),
        ("B", 1, 0, 2, 2, None, -4, 2),
    ],
    "bounce_rate": [(FIRST_DAY, 5, 2, 0.4), (LAST_DAY, 1, 1, 1.0)],
    "conversion_funnel": [
        (1, "view_item_list", 2, 6, 2 / 6),
        (2, "view_item", 1, 6, 1 / 6),
        (3, "begin_checkout", 3, 6, 3 / 6),
        (4, "purchase", 4, 6, 4 / 6),
    ],
    "ordered_product_funnel": [("A", 2, 1, 1, 1), ("B", 1, 0, 0, 0)],
    "checkout_abandonment": [
        ("b2", "bob", at(1805 + TICK), 2, 12, at(1805 + TICK + WEEK)),
        ("c2", "cy", at(MIDNIGHT), 0, 0, None),
    ],
    "buyer_rfm": [
        ("ann", at(1810), 1, 20, 1, 1, 4),
        ("bob", at(1805 + TICK + WEEK), 1, -4, 4, 1, 1),
        ("cy", at(MIDNIGHT - 1), 1, 0, 3, 1, 2),
        ("di", at(1810), 2, 0, 1, 4, 2),
    ],
    "stockout_spells": [
        ("A", 1, at(0), at(1800), at(1810), 2, 2),
        ("B", 1, *[at(1805 + TICK)] * 2, None, 0, 1),
    ],
    "daily_kpis": [
        (FIRST_DAY, "ANDROID", 2, 1, 1, 1, 0, 0, None, 20, 20.0),
        (FIRST_DAY, "IOS", 7, 3, 4, 5, 4, 1, 0.25, 0, 0.0),
        (FIRST_DAY, None, 9, 4, 4, 5, 4, 1, 0.25, 20, 5.0),
        *(
            (SECOND_DAY, platform, 1, 0, 1, 1, 0, 0, None, 0, None)
            for platform in ("IOS", None)
        ),
        *(
            (LAST_DAY, platform, 1, 1, 1, 1, 0, 0, None, -4, -4.0)
            for platform in ("IOS", None)
        ),
    ],
    "event_summary": [
        ("begin_checkout", 3, 3, 3, at(1805 + TICK), at(MIDNIGHT)),
        ("purchase", 5, 4, 4, at(1810), at(1805 + TICK + WEEK)),
        ("view_item", 1, 1, 1, at(1800), at(1800)),
        ("view_item_list", 2, 2, 2, at(0), at(5)),
    ],
    "order_history": [
        ("a4", "ann", 1, at(1810), "ANDROID", 2, 20),
        ("b3", "bob", 1, at(1805 + TICK + WEEK), "IOS", 1, -4),
        ("c1", "cy", 1, at(MIDNIGHT - 1), "IOS", 0, 0),
        ("d1", "di", 1, at(1810), "IOS", 0, 0),
        ("d2", "di", 2, at(1810), "IOS", 1, 0),
    ],
    "list_name_variants": [("déals ", 1, "Deals")],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    events, items = [], []
    for event_id, user, seconds, event_name, platform, *event_items in SAMPLE_EVENTS:
        events.append(event(user, seconds, event_name, platform, event_id=event_id))
        for product, list_name, position, price, quantity, stock in event_items:
            item_fields = {
                "price": None if price is None else Decimal(price),
                "quantity": quantity,
                "in_stock": stock,
            }
            items.append(
                item(
                    events[-1],
                    product,
                    item_list_name=list_name,
                    item_list_index=position,
                    **item_fields
                )
            )
    return write_data_dir(
        tmp_path_factory.mktemp("shop"), silver_events=events, silver_items=items
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_values(spark, shop_dir, name):
    assert (
        collect_sorted_tuples(discover_queries()[name](spark, shop_dir))
        == EXPECTED[name]
    )


def test_click_lift_is_normalized_by_list_position(spark, shop_dir):
    lift_df = discover_queries()["list_click_lift"](spark, shop_dir)
    # One of the two impressions at position 1 was clicked, and none at position 2.
    assert [row[:5] for row in collect_sorted_tuples(lift_df)] == [
        ("Deals", 2, 1, 0.5, 2.0),
        ("déals ", 1, 0, 0.5, 0.0),
    ]
    assert all(
        lower_bound <= lift < upper_bound
        for *_, lift, lower_bound, upper_bound in collect_sorted_tuples(lift_df)
    )
