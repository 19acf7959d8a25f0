"""Tests for PII detection and masking. All addresses and numbers here are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    mask_personal_data,
    find_pii_spans,
)
from shoptrail.llm.queries import personal_data_spans
from tests.llm import plain
from tests.llm.corpus import make_df, write_data_dir

OBFUSCATED_PII = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann(at)example.org"),
    ("email", "ann dot lee at mail dot example dot org"),
    ("email", "ann AT example DOT org"),
    ("email", "ana arroba ejemplo punto es"),
    ("email", "ann @ example.org"),
    ("email", "аnn@еxаmple.оrg"),
    ("email", "ａｎｎ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "a​nn‍@exam­ple.org"),
    ("email", "аnn {аt} ex​ample dоt org"),
    ("email", "ann @ example . org"),
    ("email", "ann  [at]  example  [dot]  org"),
    ("email", "ann_at_example_dot_org"),
    ("email", "ann-at-example-dot-org"),
    ("email", "ann%40example%2Eorg"),
    ("email", "ann&commat;example&period;org"),
    ("email", "&#97;nn&#xFF20;example&#46;or&#103;"),
    ("ip", "192 . 0 . 2 . 17"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "١٩٢.٠.٢.١٧"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "𝟒𝟏𝟏𝟏 𝟏𝟏𝟏𝟏–𝟏𝟏𝟏𝟏 𝟏𝟏𝟏𝟏"),
    ("phone", "plus one (two zero two) five five five-0143"),
    ("phone", "plus one two oh two triple five oh one Double Four"),
    ("phone", "+49 DREI null fünf fünf fünf null eins vier drei"),
]
FRAGMENTS = [
    "a",
    "B",
    "_",
    "@",
    ".",
    "-",
    "+",
    " ",
    "(",
    ")",
    "0",
    "1",
    "25",
    "256",
    "4111 1111",
    "1111",
    "x.y",
    "é",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_plain_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in find_pii_spans(text) if span.is_plain
    ] == plain.plain_identifiers(text)


@pytest.mark.parametrize(("kind", "hidden"), OBFUSCATED_PII)
def test_obfuscated_pii_span_maps_to_original_offsets(kind, hidden):
    prefix = "😀 Ｗ​ide dot one two three, then: "
    assert (kind, len(prefix), len(prefix) + len(hidden), False) in find_pii_spans(
        f"{prefix}{hidden}, or not"
    )


def test_masks_obfuscated_pii_and_preserves_non_pii_texts(spark):
    non_pii = [
        None,
        "",
        "Meet at noon. One of two at example.org",
        "the dot com era",
        "1.2.3.400",
        "4111111111111112",
    ]
    non_pii += [
        "a stay-at-home polka-dot-dress",
        "oh oh oh, a double one",
        "Up 5%2e . then &#0; &#9999999; &#1;",
    ]
    texts = [*non_pii, *(f"Try {obfuscated}!" for _, obfuscated in OBFUSCATED_PII)]
    masked = sorted(
        mask_personal_data(make_df(spark, list(enumerate(texts)))).collect()
    )
    assert [row.text for row in masked] == [
        *non_pii,
        *(f"Try [{kind.upper()}]!" for kind, _ in OBFUSCATED_PII),
    ]


def test_masks_adjacent_and_overlapping_numbers(spark):
    texts = [
        "+1 (202) 555-0143 4111111111111111 5555555555554444.",
        "4111111111111111@192.0.2.1 ends",
    ]
    masked = sorted(
        mask_personal_data(make_df(spark, list(enumerate(texts)))).collect()
    )
    assert [row.text for row in masked] == ["[PHONE] [CARD] [CARD].", "[EMAIL] ends"]


def test_detects_pii_after_long_repetitive_prefix(spark):
    texts = [
        f"{fragment * 100_000}, ann@example.org"
        for fragment in ("a", "1", "1.", "a@", "one ", " at a", "-at-a", "%40")
    ]
    spans_df = find_personal_data(make_df(spark, list(enumerate(texts))))
    for row in spans_df.selectExpr("n_chars", "spans[0] as first").collect():
        assert tuple(row.first) == ("email", row.n_chars - 15, row.n_chars, True)


def test_masks_correct_rows_throughout_large_batch(spark):
    texts = [
        f"é{i} ann@example.org" if i % 2 else "filler " * 100_000 for i in range(30)
    ]
    masked = sorted(
        mask_personal_data(make_df(spark, list(enumerate(texts))).coalesce(1)).collect()
    )
    assert [row.text for row in masked] == [
        text.replace("ann@example.org", "[EMAIL]") for text in texts
    ]


def test_digest_covers_plain_spans_and_spans_column_includes_obfuscated(
    spark, tmp_path, rows
):
    texts = [*(text for _, text in rows), "é 192.0.2.1 a@b.c b [at] c.d"]
    actual = sorted(
        personal_data_spans(
            spark, write_data_dir(tmp_path, list(enumerate(texts)))
        ).collect()
    )
    for row, spans in zip(actual, map(plain.plain_identifiers, texts), strict=True):
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join("{}:{}:{}".format(*s) for s in spans).encode()
            ).hexdigest()
        )
    assert actual[-1].spans == "email:12:17,email:18:28,ip:2:11"
