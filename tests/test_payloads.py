import pytest

from shoptrail.quality.deliveries import (
    extract_item_parameters,
    payloads,
    count_unparseable_numbers,
)
from shoptrail.schemas import PARAM_VALUE_FIELDS
from shoptrail.sources.dataset import read_deliveries
from tests.builders import body, delivery, make_df, records, collect_sorted_tuples
from tests.odd_shop import generate_edge_case_tables
from tests.plain_parsers import load_json, parse_text_items


def expected_parameters(deliveries):
    items_by_message = {}
    for row in sorted(
        records(deliveries), key=lambda row: (row["received_at"], row["body"])
    ):
        if isinstance(document := load_json(row["body"]), dict):
            items_by_message.setdefault(row["message_id"], document.get("items"))
    for message_id, raw_items in items_by_message.items():
        items = parse_text_items(raw_items) if isinstance(raw_items, str) else raw_items
        for item_ordinal, item in enumerate(
            items if isinstance(items, list) else [], start=1
        ):
            for param_ordinal, param in enumerate(
                item.get("item_params") or [], start=1
            ):
                typed_values = [
                    (param["value"] or {}).get(name)
                    for name in PARAM_VALUE_FIELDS.names
                ]
                value = next(
                    (candidate for candidate in typed_values if candidate is not None),
                    None,
                )
                normalized = str(value).lower() if isinstance(value, bool) else value
                yield message_id, item_ordinal, param_ordinal, param[
                    "key"
                ], normalized, typed_values[1] and int(typed_values[1])


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_item_parameters_match_reference_parsers(spark, data_root, source):
    if source == "sample":
        deliveries = read_deliveries(spark, str(data_root / "sf0.01"))
    else:
        deliveries = make_df(
            spark, "queue_messages", generate_edge_case_tables()["queue_messages"]
        )
    assert collect_sorted_tuples(extract_item_parameters(deliveries)) == sorted(
        expected_parameters(deliveries)
    )


def test_array_and_text_encodings_parse_to_same_nested_items(spark):
    as_array = [
        {
            "item_id": "007",
            "price": 1.5,
            "item_params": [{"key": "in_stock", "value": {"int_value": 1}}],
        }
    ]
    as_text = "[{item_id=007, price=1.5, coupon=null, item_params=[{key=in_stock, value={int_value=1}}]}]"
    rows = [
        delivery("m", body("u", 0, items=items))
        for items in (as_array, as_text, "[{item_id=")
    ]
    from_array, from_text, malformed = records(
        payloads(make_df(spark, "queue_messages", rows))
    )
    assert from_array["items"] == from_text["items"] != []
    assert (
        malformed["items"],
        malformed["errors_parsing_items"],
        malformed["kept_text"],
    ) == ([], True, "[{item_id=")


def test_unparseable_numbers_are_counted_once_per_message(spark):
    raw_items = [
        {"price": "1,299.00", "quantity": "2.0"},
        {"price": 1e9},
        {"price": 5, "item_name": "no number"},
    ]
    rows = [delivery("a", body("u", 0, items=raw_items))] * 2
    rows += [
        delivery("b", body("u", 0, items="[{quantity=many, price=null}]")),
        delivery("c", body(None, 0, items=raw_items)),
    ]
    result = count_unparseable_numbers(make_df(spark, "queue_messages", rows))
    assert collect_sorted_tuples(result) == [
        ("price", 3, 2, "1,299.00"),
        ("quantity", 2, 1, "many"),
    ]
