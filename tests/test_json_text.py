import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoptrail.functions import json_text
from shoptrail.schemas import RAW_ITEM, texts
from tests.builders import evaluate_expression
from tests.plain_parsers import MALFORMED, load_json

FIELDS = texts("a", "b")

# Synthetic JSON documents, most of them intentionally malformed.
EDGE_CASE_DOCUMENTS = [
    *(
        '{"a": 1} x',
        '{"a": 1} {"a": 2}',
        '{"a": 1}}',
        '{"a": 1},{"a": 2}',
        '{"a": 1,}',
        "{'a': 1}",
        "{1: 2}",
    ),
    *(
        '{"a": NaN}',
        '{"a": 007}',
        '{"a": 1.}',
        '{"a": "x\ty"}',
        '{"c": "\\q"}',
        '{"a": "cut',
        '{"a": [{"b": 1}',
    ),
    *(
        '{}],"values":[{}',
        "{}]}",
        '{"seal": "1", "malformed": "x"}',
        "",
        " ",
        "null",
        " null\n",
        "12 13",
        "12",
    ),
    *(
        '"ping"',
        "[]",
        '[{"a": 1}]',
        '{"A": 1}',
        '{"a": 1, "a": 2}',
        '{"a": 1, "a": null}',
        '{"\\u0061": "escaped"}',
    ),
    *(
        '{"a": 1.50, "b": 1e7}',
        '{"a": -0, "b": 12345678901234567890.10}',
        '{"a": "1 \\" 2", "b": 3.0E+2}',
        '{"a": ""}',
    ),
]

_VALUES = st.recursive(
    st.none()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("abc"), children),
    max_leaves=6,
)


@st.composite
def damaged_documents(draw):
    text = json.dumps(
        draw(st.dictionaries(st.sampled_from("abc"), _VALUES)), ensure_ascii=False
    )
    start = draw(st.integers(0, len(text)))
    return (
        text[:start]
        + draw(st.text('{}[]",:1 \\', max_size=2))
        + text[start + draw(st.integers(0, 1)) :]
    )


def assert_matches_python_parser(spark, documents):
    well_formed = evaluate_expression(spark, documents, json_text.is_well_formed)
    objects = evaluate_expression(
        spark, documents, lambda text: json_text.parse_json_object(text, FIELDS)
    )
    for text, is_well_formed, actual in zip(
        documents, well_formed, objects, strict=True
    ):
        expected = load_json(text)
        assert is_well_formed == (expected is not MALFORMED), text
        assert (actual is not None) == isinstance(expected, dict), text
        for name in actual or ():
            if not isinstance(expected.get(name), list | dict):
                assert actual[name] == expected.get(name), text


def test_matches_python_parser_on_edge_cases(spark):
    assert_matches_python_parser(spark, EDGE_CASE_DOCUMENTS)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(documents=st.lists(damaged_documents(), min_size=25, max_size=25))
def test_matches_python_parser_on_mutated_documents(spark, documents):
    assert_matches_python_parser(spark, documents)


def test_parses_10_mib_document_without_truncation(spark):
    document = json.dumps(
        {"c": [{"n": 1.5, "s": 'x"y' * 20}] * 100_000, "a": "last"}, indent=1
    )
    assert len(document) > 10 << 20
    assert evaluate_expression(
        spark, [document], lambda text: json_text.parse_json_object(text, FIELDS)["a"]
    ) == ["last"]


@pytest.mark.parametrize(
    ("array", "ids"),
    [
        (
            '[1, {"item_id": "a", "item_params": "junk"}, null, "{\\"item_id\\": 1}", [2]]',
            [None, "a", None, None, None],
        ),
        ('[{"item_id": "first", "item_id": "last"}, 3]', ["last", None]),
        ("[]", []),
    ],
)
def test_invalid_array_element_does_not_affect_other_elements(spark, array, ids):
    assert evaluate_expression(
        spark,
        [array],
        lambda text: json_text.parse_json_array(text, RAW_ITEM)["item_id"],
    ) == [ids]


def test_type_marker_distinguishes_array_from_stringified_array(spark):
    documents = [
        '{"a": []}',
        '{"a" : "[]"}',
        '{"a": 5}',
        '{"b": {"a": []}}',
        '{"b": "\\"a\\": ["}',
        '{"x\\"a": []}',
    ]

    def extract_type_marker(text):
        return json_text.parse_json_object(
            json_text.add_type_marker(text, "a"), texts(json_text.TYPE_MARKER_FIELD)
        )[json_text.TYPE_MARKER_FIELD]

    assert evaluate_expression(spark, documents, extract_type_marker) == [
        "[",
        "",
        "5",
        None,
        None,
        None,
    ]
