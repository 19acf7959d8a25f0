"""Generate a small e-commerce dataset that combines many edge cases.

All data is synthetic, and the malformed message bodies and files are intentional. Keys are skewed: one user and one
product account for over a third of the rows. Timestamps tie or fall exactly on the session timeout, IDs differ only
in case or whitespace, and every nullable column has at least one null.
"""

import json
import random
from decimal import Decimal

from shoptrail.schemas import FUNNEL
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    body,
    delivery,
    event,
    item,
    make_bronze_file,
)

USERS = ["guest"] * 4 + ["u1", "U1", "u1 ", "", "ü2", "u_3"]
PRODUCTS = ["hot"] * 5 + ["007", "7", "(not set)", "", "b", "c", "～", "🌙", None]
LISTS = ["Trending", "Trending", "trending", "", "(not set)", "Café", "Café", None]
EVENT_NAMES = [*FUNNEL, *FUNNEL[:2], *FUNNEL[:2], "View_Item", "purchase "]
EVENT_GAPS_SECONDS = [
    0,
    0,
    0.000001,
    5,
    60,
    300,
    1799.999999,
    1800,
    1800.000001,
    7200,
    SECONDS_PER_DAY,
    7 * SECONDS_PER_DAY,
]

PAYLOADS = [
    None,
    [],
    [{}],
    [
        {
            "item_id": 7,
            "price": "12.34565",
            "quantity": "2.5",
            "item_list_name": "(not set)",
        },
        {"item_id": "007"},
    ],
    [
        {
            "item_id": "b",
            "price": 1e9,
            "quantity": "many",
            "item_list_index": 3.5,
            "item_params": None,
        }
    ],
    [
        {
            "item_id": "hot",
            "surprise": None,
            "item_params": [
                {"key": "discount", "value": {"string_value": "9"}},
                {"key": "discountt", "value": {"int_value": 10}},
                {"key": "in_stock", "value": {"string_value": "1"}},
                {"key": "number_of_installments", "value": {"double_value": 3.0}},
                {"key": None, "value": None},
            ],
        }
    ],
    "[]",
    "[{}]",
    "",
    "junk",
    "[{item_id=1",
    "[{item_id=1]}",
    "[{item_id=1}][]",
    ' [{item_id=007, item_name=[Promo] TV, 27" a=b\\c {x, y=z} , coupon=(not set)}, {}, {item_id=a, item_id=hot}] ',
    "[{item_id=c, item_params=[{key=in_stock, value={int_value=0}}, {}, {key=totalPrice, value={double_value=1.50}}]}]",
    {"item_id": "not in a list"},
    5,
]
BAD_BODIES = [
    "",
    "relay check",
    '{"user_id": "u1", "event_na',
    "[]",
    '"ping"',
    "null",
    json.dumps(body("u1", 0)) + " {}",
    json.dumps([body("u1", 0)]),
    body(None, 0, platform=None),
    body("u1", 0) | {"event_timestamp": "2024-02-10T10:00:00"},
    body("u1", 0) | {"event_timestamp": 1707559200000000000},
    body("u1", 0) | {"event_timestamp": -5},
    {"Event_Timestamp": 1, "USER_ID": "u1"},
]
REPLAY_TIMESTAMPS = [
    None,
    "later",
    "",
    "2024-02-10T10:00:00Z",
    "2024-02-10T05:00:00.250000-05:00",
    "2024-02-10T10:00:00",
]


def generate_edge_case_tables(seed=7):
    """Return a mapping from each input table name to its list of rows."""
    pick = random.Random(seed).choice
    events = _generate_events(pick)
    items = [row for source in events for row in _generate_items(pick, source)] + [
        item({"event_id": "missing"}, "orphan")
    ]
    for original in events[:40:4]:
        duplicate = original | {
            "event_id": f"copy-{original['event_id']}",
            "message_id": pick([original["message_id"], "resent"]),
        }
        events.append(duplicate)
        original_items = [
            row for row in items if row["event_id"] == original["event_id"]
        ]
        items += [item(duplicate, row["item_id"]) for row in reversed(original_items)]
    loaded_ids = [row["message_id"] for row in events[:12]]
    return {
        "silver_events": events,
        "silver_items": items,
        "queue_messages": _generate_deliveries(pick, loaded_ids),
        "bronze_files": _generate_bronze_files(pick, loaded_ids),
        "dim_items": _generate_dimension(
            pick, "item", ["hot", "007", "b", "gone"], item_name=["Lamp", None]
        ),
        "dim_users": _generate_dimension(
            pick,
            "user",
            ["guest", "u1", "", "gone"],
            total_sessions=[4, None],
            last_platform=["WEB"],
        ),
        "old_fact_events": _generate_corrupted_facts(
            pick, events, _make_old_event_fact
        ),
        "old_fact_event_items": _generate_corrupted_facts(
            pick, items, _make_old_item_fact
        ),
    }


def _generate_events(pick):
    seconds_by_user = dict.fromkeys(USERS, -6 * SECONDS_PER_DAY)
    events = []
    for _ in range(260):
        user = pick(USERS)
        seconds_by_user[user] += pick(
            EVENT_GAPS_SECONDS[:-1] if user == "guest" else EVENT_GAPS_SECONDS
        )
        received_seconds = seconds_by_user[user] + pick(
            [1, 1, 1, 1800, 1801, 3 * SECONDS_PER_DAY, -SECONDS_PER_DAY]
        )
        events.append(
            event(
                user,
                seconds_by_user[user],
                pick(EVENT_NAMES),
                pick(["IOS", "IOS", "ANDROID", "ios"]),
                received=received_seconds,
            )
        )
    tied_events = [
        event("guest", 0, pick(EVENT_NAMES), message_id=pick(["a", "b"]))
        for _ in range(40)
    ]
    return [*events, *tied_events, event("u1", -1_705_851_640, "purchase", received=0)]


def _generate_items(pick, source):
    prices = [
        Decimal("10.5"),
        Decimal("99999999.9999"),
        Decimal("-1"),
        Decimal("0"),
        None,
    ]
    return [
        item(
            source,
            pick(PRODUCTS),
            item_name=pick(["Lamp", "Lamp", "Lamp", "lamp", None]),
            item_brand=pick(["Acme"] * 6 + [None]),
            item_category=pick(["Home"] * 5 + ["Toys", None]),
            item_category2=pick(["Light"] * 6 + [None]),
            price=pick(prices),
            total_price=pick(prices),
            item_refund=pick(prices),
            discount_amount=pick(prices),
            quantity=pick([1, 1, 2, 0, -1, 2_000_000_000]),
            item_list_name=pick(LISTS),
            item_list_index=pick([1, 1, 2, 3, 0, -1]),
            promotion_id=pick(["p1", "p2", None]),
            creative_name=pick(["banner", None]),
            coupon=pick(["SAVE", None]),
            in_stock=pick([1, 1, 0, 0, 2, None]),
            discounts=pick(["", "0", None, None]),
            number_of_installments=pick([3, 6, None]),
            installment_price=pick(["293.90", "7", "$1,317.58", "7.", "7\n", "", None]),
        )
        for _ in range(pick([0, 1, 1, 2, 4]))
    ]


def _generate_valid_body(pick):
    seconds = pick(range(0, 9000, 900)) + pick([0, 0, 0.000001, SECONDS_PER_DAY])
    content = body(
        pick([*USERS, 42]),
        seconds,
        pick(EVENT_NAMES),
        items=pick(PAYLOADS),
        replay_timestamp=pick(REPLAY_TIMESTAMPS),
    )
    timestamp = content["event_timestamp"]
    return content | {
        "event_timestamp": pick([timestamp] * 8 + [str(timestamp), timestamp // 1000])
    }


def _generate_deliveries(pick, loaded_ids):
    message_ids = (
        [f"q{i}" for i in range(60)] + ["again"] * 30 + loaded_ids + ["f1", "f2"]
    )
    receive_counts = ["1", "2", "02", "1234567890123", "x", None]
    rows = [
        delivery(
            pick(message_ids),
            content,
            received=pick(range(0, 2 * SECONDS_PER_DAY, 2700)) + pick([0, 0.123456]),
            attributes=pick(
                [
                    None,
                    {},
                    {
                        "SentTimestamp": pick(["1707559200000", "-1"]),
                        "ApproximateReceiveCount": pick(receive_counts),
                    },
                ]
            ),
            message_attributes=pick(
                [
                    None,
                    {"app_build": None},
                    {"app_build": {"StringValue": "7.9", "DataType": "String"}},
                ]
            ),
        )
        for content in [_generate_valid_body(pick) for _ in range(110)] + BAD_BODIES
    ]
    return rows + rows[::9]


def _generate_bronze_files(pick, loaded_ids):
    message_ids = [f"f{i}" for i in range(40)] + loaded_ids * 2 + [None]
    date_prefixes = [
        "2024/02/27/",
        "2024/02/28/",
        "2024/02/29/",
        "2024/03/01/",
        "2024/03/02/",
        "2024/02/30/",
        "old/2024/02/28/",
        "",
    ]
    contents = (
        [_generate_valid_body(pick) for _ in range(90)]
        + BAD_BODIES
        + [json.dumps(body("u1", 0))]
    )
    files = [
        make_bronze_file(f"{pick(date_prefixes)}{i}.json", pick(message_ids), content)
        for i, content in enumerate(contents)
    ]
    malformed_contents = [
        "",
        "write failed",
        files[0]["file_content"][:-3],
        files[0]["file_content"] + "}",
        "[]",
    ]
    return files + [
        {"file_path": f"{pick(date_prefixes)}bad{i}.json", "file_content": text}
        for i, text in enumerate(malformed_contents)
    ]


def _generate_dimension(pick, prefix, natural_keys, **column_choices):
    current_flags = [[True], [True, True, False], [False, None], [True]]
    return [
        {
            f"{prefix}_sk": f"{natural_key}-{version}",
            f"{prefix}_id": natural_key,
            "is_current": is_current,
        }
        | {
            "first_seen_at": pick([at(-90 * SECONDS_PER_DAY), None]),
            "last_seen_at": pick([at(0), at(400 * SECONDS_PER_DAY), None]),
        }
        | {name: pick(values) for name, values in column_choices.items()}
        for natural_key, flags in zip(natural_keys, current_flags, strict=True)
        for version, is_current in enumerate(flags)
    ]


def _generate_corrupted_facts(pick, source_rows, make_fact):
    """Generate intentionally corrupted fact rows: some missing, some duplicated, and most with an incorrect value."""
    resampled_rows = [
        source for source in source_rows for _ in range(pick([0, 1, 1, 1, 2]))
    ]
    return [
        make_fact(pick, source) | {"row_key": -i}
        for i, source in enumerate(resampled_rows)
    ]


def _make_old_event_fact(pick, source):
    timestamp = source["event_timestamp"]
    return source | {
        "event_id": pick([source["event_id"]] * 9 + ["gone"]),
        "session_id": pick([None, "shared", str(timestamp.date()), source["event_id"]]),
        "event_date": str(timestamp.date()),
        "event_hour": pick([timestamp.hour, 0]),
        "raw_message_id": pick([source["message_id"], None]),
    }


def _make_old_item_fact(pick, source):
    flags = {name: pick([True, False, None]) for name in ("in_stock", "has_discount")}
    return (
        source
        | flags
        | {
            "event_item_id": source["item_record_id"],
            "position_in_list": source["item_list_index"],
        }
    )
