"""Test how edge-case item values are transformed from the raw message to the silver and fact tables."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from shoptrail.models import silver
from shoptrail.models.facts import build_item_facts
from tests.builders import body, delivery, make_df, records


def params(*entries):
    return {
        "item_params": [
            {"key": key, "value": value_fields} for key, value_fields in entries
        ]
    }


def text(value):
    return {"string_value": value}


# Each case is (raw item, expected silver values, expected fact values). Only the listed columns are checked.
CASES = {
    "nothing sent": (
        {},
        {"quantity": 1, "item_list_index": 1},
        {"has_discount": False, "in_stock": None},
    ),
    "position defaults to the ordinal": (
        {"item_list_index": "(not set)"},
        {},
        {"position_in_list": 2},
    ),
    "junk numbers": (
        {"quantity": "abc", "price": "abc"},
        {"quantity": 1, "price": None},
        {},
    ),
    "zero and overflow": (
        {"quantity": 0, "price": 100_000_000},
        {"quantity": 0, "price": None},
        {},
    ),
    "halves": (
        {"quantity": 2.5, "price": "0.00005"},
        {"quantity": 2, "price": Decimal("0.0001")},
        {},
    ),
    "text as written": (
        {"item_id": 7, "coupon": "(not set)"},
        {"item_id": "7", "coupon": "(not set)"},
        {},
    ),
    "textually greatest discount": (
        params(("discount", text("9")), ("discountt", text("10"))),
        {"discount_amount": 9},
        {"has_discount": True},
    ),
    "first filled slot": (
        params(("discounts", {"int_value": 1, "string_value": "a"})),
        {"discounts": "a"},
        {},
    ),
    "a label is a discount": (
        params(("discounts", text("0"))),
        {},
        {"has_discount": True},
    ),
    "no amount is none": (
        params(("discount_amount", {"double_value": 0.0})),
        {},
        {"has_discount": False},
    ),
    "keys match exactly": (
        params(("totalprice", text("5"))),
        {"total_price": None},
        {},
    ),
    "installments": (
        params(("number_of_installments", text("2.7"))),
        {"number_of_installments": 3},
        {},
    ),
    "stock as text": (params(("in_stock", text("1"))), {"in_stock": None}, {}),
    "sold out": (params(("in_stock", {"int_value": 0})), {}, {"in_stock": False}),
    "greatest stock": (
        params(("in_stock", {"int_value": 10}), ("in_stock", {"int_value": 9})),
        {"in_stock": 10},
        {"in_stock": None},
    ),
}


@pytest.fixture(scope="module")
def loaded(spark):
    """Return each case's silver and fact rows. Cases share one message to catch parameters leaking between items."""
    message = delivery(
        "m", body("u", 0, items=[raw_item for raw_item, _, _ in CASES.values()])
    )
    deliveries_df = make_df(spark, "queue_messages", [message]).withColumn(
        "load_id", lit("only")
    )
    deduplicated_df = silver.deduplicate_valid_records(
        silver.deliveries_to_records(deliveries_df)
    ).withColumn("event_id", lit("e"))
    items_df = silver.silver_items(deduplicated_df)
    silver_rows = {row["item_record_id"]: row for row in records(items_df)}
    fact_rows = {
        row["event_item_id"]: row
        for row in records(build_item_facts(items_df, deduplicated_df))
    }
    return {
        name: (silver_rows[f"e-{ordinal}"], fact_rows[f"e-{ordinal}"])
        for ordinal, name in enumerate(CASES, start=1)
    }


@pytest.mark.parametrize("name", CASES)
def test_item_has_expected_silver_and_fact_values(loaded, name):
    for row, expected in zip(loaded[name], CASES[name][1:], strict=True):
        assert {column: row[column] for column in expected} == expected
