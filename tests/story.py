"""Three synthetic batches of message deliveries and a helper to snapshot the resulting tables."""

from shoptrail.schemas import LAYER_TABLES
from tests.builders import SECONDS_PER_DAY, body, delivery, collect_sorted_tuples


def _make_impression_item(item_id, list_name, in_stock=1):
    params = [{"key": "in_stock", "value": {"int_value": in_stock}}]
    return {"item_id": item_id, "item_list_name": list_name, "item_params": params}


BATCHES = [
    [
        delivery(
            "m1",
            body(
                "u1",
                0,
                "view_item_list",
                items=[
                    _make_impression_item("A", "Trending"),
                    _make_impression_item("B", "Trending", 0),
                ],
            ),
        ),
        delivery("m2", body("u1", 600, items=[_make_impression_item("A", "Trending")])),
        delivery("m2", body("u1", 600, items=[_make_impression_item("A", "Trending")])),
        delivery(
            "m3",
            body(
                "u2",
                0,
                "view_item_list",
                "ANDROID",
                items="[{item_id=C, item_list_name=Deals}]",
            ),
        ),
    ],
    [
        delivery("m1", body("u1", 0, "view_item_list"), received=SECONDS_PER_DAY),
        delivery(
            "m4",
            body("u1", 2400, "begin_checkout", items=[{"item_id": "A"}]),
            received=SECONDS_PER_DAY,
        ),
        delivery(
            "m5",
            body("u1", 2460, "purchase", items=[{"item_id": "A"}]),
            received=SECONDS_PER_DAY,
        ),
        delivery(
            "m6",
            body("u1", 4260.000001, platform="ANDROID", items=[]),
            received=SECONDS_PER_DAY,
        ),
        delivery("m7", "{oops", received=SECONDS_PER_DAY),
        delivery("m8", body(None, 0), received=SECONDS_PER_DAY),
    ],
    [
        # Late-arriving events: m9 merges u1's two sessions; m10 predates all of u2's events and forces renumbering.
        delivery("m9", body("u1", 3300), received=2 * SECONDS_PER_DAY),
        delivery(
            "m10",
            body("u2", -3 * SECONDS_PER_DAY, items=[{"item_id": "B"}]),
            received=2 * SECONDS_PER_DAY,
        ),
        # A redelivery must not add items to an event that originally had none.
        delivery(
            "m6",
            body("u1", 4260.000001, items=[{"item_id": "never"}]),
            received=2 * SECONDS_PER_DAY,
        ),
    ],
]


def collect_store_tables(store):
    """Collect the sorted rows of every silver and gold table, excluding audit timestamps."""
    table_names = (*LAYER_TABLES["silver"], *LAYER_TABLES["gold"])
    return {
        name: collect_sorted_tuples(
            store.read(name).drop("received_at", "processed_at")
        )
        for name in table_names
    }
