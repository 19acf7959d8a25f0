"""Transducers that deobfuscate addresses and numbers while tracking each character's offset in the source text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

# Maps Cyrillic and Greek letters to their Latin lookalikes.
_HOMOGLYPHS = dict(
    zip(
        "аеіјорсѕухԁһАВЕІЈКМНОРСЅТХ" "αινορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "aeijopcsyxdhABEIJKMHOPCSTX" "aivopuABEZHIKMNOPTYX",
        strict=True,
    )
) | {"。": "."}

# The names of 0 to 9 in English, German, Spanish and French.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
_WORD_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_DIGIT_NAME = "|".join(sorted(_WORD_TO_DIGIT, key=len, reverse=True))
_REPEATS = {"double ": 2, "triple ": 3}
_REPEAT_NAME = "|".join(_REPEATS)
_SPOKEN_DIGITS = f"(?:{_REPEAT_NAME})?(?:{_DIGIT_NAME})"
_AT_NAME = "at|arroba|arobase"
_DOT_NAME = "dot|punkt|punto"


def _bracketed_pattern(alternatives: str) -> str:
    return rf"[\[({{<] ?(?:{alternatives}) ?[\])}}>]"


_DOT = rf" {{0,3}}{_bracketed_pattern(_DOT_NAME + '|point|[.]')} {{0,3}}| (?:{_DOT_NAME}) |_dot_|-dot-"
_NUMERAL = rf"(?:{_SPOKEN_DIGITS}|[0-9]++)\b"
_NUMBER = re.compile(
    rf"\b(?:plus )?{_NUMERAL}(?:(?:{_DOT}|[ ().-]{{1,3}}){_NUMERAL}){{2,}}",
    re.IGNORECASE,
)
_NUMBER_WORD = re.compile(
    rf"plus |\b({_REPEAT_NAME}|)({_DIGIT_NAME})\b(?:[ -](?={_SPOKEN_DIGITS}\b))?",
    re.IGNORECASE,
)
# A bare "at" is a common word, so treat it as "@" only in uppercase or before an obfuscated dot.
_SIGN = re.compile(
    rf"({_DOT}| \. (?-i:(?=[a-z0-9])))| {{0,3}}{_bracketed_pattern(_AT_NAME + '|@')} {{0,3}}| @ |(?-i: AT )"
    rf"| (?:{_AT_NAME}) (?=[a-z0-9.-]++(?:{_DOT}))|(?:_at_|-at-)(?=[a-z0-9.]++(?:{_DOT}))",
    re.IGNORECASE,
)
_NAMED_ENTITY = "&(?:commat|period|plus);"
_ESCAPE = re.compile(
    rf"&#[0-9]{{1,7}};|&#[xX][0-9a-fA-F]{{1,6}};|{_NAMED_ENTITY}|%40|%2[bBeE]"
)
_UNUSUAL_CHAR = r"[^\x00-\x7f\xc0-\xff]"

# Prefilter compatible with Arrow's RE2. Matches any text that could hide an identifier without using digits or "@".
OBFUSCATION_HINT_PATTERN = (
    rf"{_UNUSUAL_CHAR}|{_NAMED_ENTITY}| AT "
    rf"|(?i:{_DOT}|{_bracketed_pattern(_AT_NAME)}|(?:{_SPOKEN_DIGITS}[ ().-]+){{2}}{_SPOKEN_DIGITS})"
)


class Edit(NamedTuple):
    """A replacement of the span from ``start`` to ``end`` with ``output``. Text outside the span is unchanged."""

    start: int
    end: int
    output: str


Transducer = Callable[[str], Iterable[Edit]]


def escapes(text: str) -> Iterator[Edit]:
    """Yield edits that decode HTML character references such as ``&#64;`` and URL escapes such as ``%40``."""
    return (
        Edit(*escape.span(), html.unescape(unquote(escape[0])))
        for escape in _ESCAPE.finditer(text)
    )


def homoglyphs(text: str) -> Iterator[Edit]:
    """Yield edits that normalize full-width, styled and lookalike characters to ASCII and remove invisible ones."""
    for match in re.finditer(f"{_UNUSUAL_CHAR}+", text):
        normalized = "".join(map(_normalize_character, match[0]))
        if len(normalized) == len(match[0]):
            yield Edit(*match.span(), normalized)
        else:
            yield from (
                Edit(i, i + 1, _normalize_character(text[i]))
                for i in range(*match.span())
            )


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert number words to digits within sequences of three or more numerals."""
    for number in _NUMBER.finditer(text):
        for word in _NUMBER_WORD.finditer(text, *number.span()):
            if not word[2]:
                yield Edit(*word.span(), "+")
            elif digit := _WORD_TO_DIGIT.get(word[2].lower()):
                yield Edit(*word.span(), digit * _REPEATS.get(word[1].lower(), 1))


def spelled_signs(text: str) -> Iterator[Edit]:
    """Yield edits that replace forms such as ``[at]``, ``_at_``, ``(dot)`` and `` dot `` with ``@`` or ``.``."""
    return (
        Edit(*match.span(), "." if match[1] else "@") for match in _SIGN.finditer(text)
    )


TRANSDUCERS: tuple[Transducer, ...] = (
    escapes,
    homoglyphs,
    spelled_digits,
    spelled_signs,
)


class NormalizedText:
    """The ``text`` produced by a cascade of transducers, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Iterable[Transducer] = TRANSDUCERS):
        self.text = source
        # Per transducer, the output span and the input span of each edit that shifts offsets.
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            self._apply(transducer(self.text))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` to the corresponding span of the source."""
        for alignment in reversed(self._alignments):
            start = _get_source_span(alignment, start)[0]
            end = _get_source_span(alignment, end - 1)[1]
        return start, end

    def _apply(self, edits: Iterable[Edit]) -> None:
        parts = []
        alignment = [(0, 0, 0, 0)]
        input_offset = 0
        output_offset = 0
        for start, end, output in edits:
            parts += self.text[input_offset:start], output
            output_offset += start - input_offset + len(output)
            if len(output) != end - start:
                alignment.append(
                    (output_offset - len(output), output_offset, start, end)
                )
            input_offset = end
        self.text = "".join([*parts, self.text[input_offset:]])
        self._alignments.append(alignment)


def _get_source_span(
    alignment: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    _, output_end, start, end = alignment[
        bisect_right(alignment, position, key=lambda edit: edit[0]) - 1
    ]
    source_position = end + position - output_end
    return (
        (start, end)
        if position < output_end
        else (source_position, source_position + 1)
    )


@cache
def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Pd":
        return "-"
    if category == "Nd":
        return str(unicodedata.decimal(character))
    normalized = unicodedata.normalize("NFKC", character)
    return (
        normalized
        if len(normalized) == 1 and normalized.isascii()
        else _HOMOGLYPHS.get(character, character)
    )
