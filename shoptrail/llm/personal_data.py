"""Detect and mask PII (email addresses, IP addresses, card numbers and phone numbers), including obfuscated forms.

Detection runs twice: on the raw text, and on the text normalized by the transducers in ``disguises``. Matches from
the second pass are mapped back to character offsets in the source text.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import null_unless
from shoptrail.llm.disguises import OBFUSCATION_HINT_PATTERN, NormalizedText
from shoptrail.llm.tasks import apply_text_udf

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Common formats, which still match when the loose patterns above greedily consume an adjacent number.
_STRICT_CARD = re.compile(
    r"(?<![\w.])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?!\w)"
)
_STRICT_PHONE = re.compile(
    r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, is_plain: boolean>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "is_plain": pa.bool_(),
}
# Large enough to amortize the cost of compiling the prefilter regex.
_CHUNK_BYTES = 4 << 20


class Span(NamedTuple):
    """A PII match at code points ``[start, end)``. Plain spans are loose-pattern matches on the raw text."""

    kind: str
    start: int
    end: int
    is_plain: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column of PII matches in the full ``text``, ordered by kind as in ``PII_KINDS``, then position.

    Spans may overlap. Null and empty texts have no spans. Rows are processed independently, so duplicate rows get
    identical results and empty input returns no rows.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        spans = [
            find_pii_spans(text) if text else [] for text in _prefilter_texts(texts)
        ]
        return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))

    return docs.withColumn(
        "spans",
        apply_text_udf(find_spans, _SPANS_SCHEMA, "text", chunk_bytes=_CHUNK_BYTES),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder like ``[EMAIL]``, merging overlaps and preserving nulls."""

    def mask_texts(texts: pa.Array) -> pa.Array:
        return pc.coalesce(
            pa.array(
                [text and _mask_text(text) for text in _prefilter_texts(texts)],
                texts.type,
            ),
            texts,
        )

    return docs.withColumn(
        "text", apply_text_udf(mask_texts, "string", "text", chunk_bytes=_CHUNK_BYTES)
    )


def find_pii_spans(text: str) -> list[Span]:
    """Return all plain spans, plus normalized-text matches not contained in a plain span of the same kind."""
    normalized, spans = NormalizedText(text), []
    for kind, (loose_detector, *strict_detectors) in _DETECTORS.items():
        plain_spans = list(loose_detector(text))
        candidates = {
            normalized.source_span(*span)
            for detect in (loose_detector, *strict_detectors)
            for span in detect(normalized.text)
        }
        extra_spans = [
            Span(kind, *span, False)
            for span in candidates
            if not _is_contained(span, plain_spans)
        ]
        spans += sorted(
            [*(Span(kind, *span, True) for span in plain_spans), *extra_spans]
        )
    return spans


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts as a list, replacing those that cannot contain PII (the common case) with None."""
    return null_unless(
        pc.match_substring_regex(texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}"), texts
    ).to_pylist()


def _mask_text(text: str) -> str:
    parts, cursor = [], 0
    for span in sorted(find_pii_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _is_contained(span: tuple[int, int], disjoint_spans: list[tuple[int, int]]) -> bool:
    index = bisect_right(disjoint_spans, span[0], key=lambda other: other[0])
    return index > 0 and span[1] <= disjoint_spans[index - 1][1]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email address spans. Scanning backwards from each ``@`` takes linear time, even in very long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _matches(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


def _is_ip(candidate: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in candidate.split("."))


def _is_card(candidate: str) -> bool:
    digits = [int(digit) for digit in reversed(candidate) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 9 <= sum(map(str.isdigit, candidate)) <= 15


_DETECTORS = {
    "email": [_find_emails],
    "ip": [_matches(_IP, _is_ip)],
    "card": [_matches(_CARD, _is_card), _matches(_STRICT_CARD, _is_card)],
    "phone": [_matches(_PHONE, _is_phone), _matches(_STRICT_PHONE, _is_phone)],
}
