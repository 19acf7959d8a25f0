import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import when

from shoptrail.functions import items_text
from tests.builders import evaluate_expression
from tests.plain_parsers import parse_text_items

DEEPLY_NESTED_PAYLOAD = "[{" * 15 + "x, item_id=inner" + "}]" * 15

# Synthetic payloads mapped to the expected fields of each item.
VALID_PAYLOADS = {
    "[]": [],
    " [{}, { }]\n": [],
    "[{item_id=007}]": [{"item_id": "007"}],
    "[{item_brand=(not set), coupon=null}]": [{}],
    "[{item_name= null , item_id=}]": [{"item_id": ""}],
    "[{item_name=TV, black,price=1.50}]": [{"item_name": "TV, black", "price": "1.50"}],
    '[{item_name=a=b 27" c\\d $1}]': [{"item_name": 'a=b 27" c\\d $1'}],
    "[{item_name=[Promo] TV {x, item_id=y}}]": [
        {"item_name": "[Promo] TV {x, item_id=y}"}
    ],
    "[{item_id=1, colour=red, item_id=2}, [{item_id=3}], 4, {junk}]": [
        {"item_id": "2"},
        {},
    ],
    f"[{{item_name={DEEPLY_NESTED_PAYLOAD}, item_id=outer}}]": [
        {"item_id": "outer", "item_name": DEEPLY_NESTED_PAYLOAD}
    ],
}
MALFORMED_PAYLOADS = [
    "",
    "junk",
    "[",
    "[{item_id=1",
    "[{item_id=1]}",
    "[][]",
    "[{a=[}]}]",
    "{item_id=1}",
    "x[]",
]

_TOKENS = [
    "item_id=",
    ", item_name=",
    ", item_params=",
    "key=",
    ", value=",
    "int_value=",
    "null",
    "(not set)",
    *' ,="\\\né',
]
_NESTED = st.recursive(
    st.sampled_from(_TOKENS),
    lambda children: st.builds(
        str.format,
        st.sampled_from(["{}", "[{}]", "{{{}}}", "[{{{}}}]"]),
        st.lists(children).map("".join),
    ),
    max_leaves=20,
)
PAYLOADS = st.builds(
    "[{{{}}}{}{}]".format, _NESTED, st.sampled_from(["", "", ", ", "]", "{"]), _NESTED
)


def read(text):
    return when(items_text.is_unbroken(text), items_text.read_items(text))


def test_preserves_raw_field_values(spark):
    for (text, expected), items in zip(
        VALID_PAYLOADS.items(),
        evaluate_expression(spark, list(VALID_PAYLOADS), read),
        strict=True,
    ):
        populated_fields = [
            {name: value for name, value in item.items() if value not in (None, [])}
            for item in items
        ]
        assert populated_fields == expected, text


def test_counts_items_without_parsing(spark):
    assert evaluate_expression(spark, list(VALID_PAYLOADS), items_text.count_items) == [
        len(items) for items in VALID_PAYLOADS.values()
    ]


def test_detects_malformed_payloads(spark):
    assert evaluate_expression(spark, MALFORMED_PAYLOADS, items_text.is_unbroken) == [
        False
    ] * len(MALFORMED_PAYLOADS)


def test_parses_large_payload_without_truncation(spark):
    item_template = "{{item_id={0}, item_name={1}, item_params=[{{key=in_stock, value={{int_value={0}}}}}]}}"
    text = (
        "["
        + ", ".join(item_template.format(i, "a, b " * 400) for i in range(2000))
        + "]"
    )
    assert evaluate_expression(spark, [text], read) == [parse_text_items(text)]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(payloads=st.lists(PAYLOADS, min_size=20, max_size=20))
def test_matches_reference_parser_on_generated_payloads(spark, payloads):
    assert evaluate_expression(spark, payloads, read) == [
        parse_text_items(text) for text in payloads
    ]


def test_matches_reference_parser_on_mutated_payloads(spark):
    base_payload = "[|{|item_id=|7|, item_params=|[|{|key=|k|, value=|{|int_value=|1|}|}|]|, price=|2|}|, |{|coupon=|c|}|]"
    mutation_tokens = [
        *_TOKENS,
        "",
        "{}",
        "{ }",
        "[]",
        "[1]",
        ", null",
        ", true",
        ", {}",
        ", [{key=x}]",
        "{int_value=2}",
        DEEPLY_NESTED_PAYLOAD,
    ]
    rng, payloads = random.Random(5), []
    for _ in range(5_000):
        tokens = base_payload.split("|")
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(tokens) + 1)
            tokens[position : position + rng.choice([0, 0, 1, 4])] = [
                rng.choice(mutation_tokens)
            ]
        payloads.append("".join(tokens))
    for text, items in zip(
        payloads, evaluate_expression(spark, payloads, read), strict=True
    ):
        assert items == parse_text_items(text), text
