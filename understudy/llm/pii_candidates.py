"""Extract candidate PII spans. Strict matches are always accepted; loose ones need classification.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from understudy.llm.pii_names import Gazetteer

EMAIL, IP, CARD, PHONE = BASE_KINDS = ("email", "ip", "card", "phone")
IBAN, SECRET, NAME = "iban", "secret", "name"
KINDS = (*BASE_KINDS, IBAN, SECRET, NAME)

# The email and IP patterns also match a bare prefix, with group 1 unset, to avoid rescanning it.
_BASE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_BASE_IP = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_BASE_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_BASE_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_LOOSE_EMAIL = re.compile(rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++")
_NUMBER_START = r"(?<![\w+])(?<!\d[.,-])"
_NUMBER_END = r"(?!\w|[.,-]\d)"
_DOTTED_QUAD = r"\d{1,3}(?:\.\d{1,3}){3}"
_HEX_GROUP = r"[\da-fA-F]{1,4}"
_DIGIT_PATTERN_SOURCES = {
    IP: rf"(?<![\w:.])(?:{_DOTTED_QUAD}|{_HEX_GROUP}(?:::?{_HEX_GROUP}){{2,7}})(?![\w:])",
    CARD: rf"{_NUMBER_START}(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4,6}}){{2,3}}){_NUMBER_END}",
    PHONE: rf"{_NUMBER_START}(?:\(\d{{2,4}}\)|\d{{2,4}})(?:[ .-]?\d{{3,4}}){{2}}{_NUMBER_END}",
    IBAN: r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b",
    SECRET: r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)(?=[\d_+-]*+[A-Za-z])[\w+-]{20,}+",
}
_LOOSE_DIGIT_PATTERNS = {
    kind: re.compile(pattern, re.ASCII)
    for kind, pattern in _DIGIT_PATTERN_SOURCES.items()
}

_DIGIT = re.compile("[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")
_LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Candidate(NamedTuple):
    """A span in code points, end exclusive. ``is_base`` marks a validated strict pattern match."""

    kind: str
    start: int
    end: int
    is_base: bool


def find_candidates(text: str, gazetteer: Gazetteer = Gazetteer()) -> list[Candidate]:
    """Return the base spans, then the loose matches that do not overlap them.

    Loose email matches are also included if base spans cover them only partially.
    """
    has_digit = _DIGIT.search(text) is not None
    candidates = [
        Candidate(kind, *match.span(), True)
        for kind, match in _base_matches(text, has_digit)
    ]
    base_mask = bytearray(len(text) if candidates else 0)
    for span in candidates:
        base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    for kind, start, end in _loose_matches(text, has_digit, gazetteer):
        # A loose email may extend a base match with accented letters, which must also be redacted.
        overlap = base_mask[start:end]
        if 1 not in overlap or (kind == EMAIL and 0 in overlap):
            candidates.append(Candidate(kind, start, end, False))
    return candidates


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in a string."""
    return _NOT_DIGITS.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    doubled = sum(_LUHN_DOUBLES[int(digit)] for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def _base_matches(text: str, has_digit: bool) -> Iterator[tuple[str, re.Match]]:
    """Yield leftmost, non-overlapping matches of each kind. Invalid matches are not retried."""
    if "@" in text:
        yield from ((EMAIL, match) for match in _BASE_EMAIL.finditer(text) if match[1])
    if not has_digit:
        return
    for match in _BASE_IP.finditer(text):
        if match[1] and all(map(_is_octet, match[0].split("."))):
            yield IP, match
    for match in _BASE_CARD.finditer(text):
        if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield CARD, match
    for match in _BASE_PHONE.finditer(text):
        if 8 <= len(extract_digits(match[0])) <= 15:
            yield PHONE, match


def _loose_matches(
    text: str, has_digit: bool, gazetteer: Gazetteer
) -> Iterator[tuple[str, int, int]]:
    yield from ((NAME, *span) for span in gazetteer.spans(text))
    patterns = {}
    if "@" in text or "at]" in text or "at)" in text:
        patterns[EMAIL] = _LOOSE_EMAIL
    if has_digit:
        patterns |= _LOOSE_DIGIT_PATTERNS
    for kind, pattern in patterns.items():
        yield from ((kind, *match.span()) for match in pattern.finditer(text))


def _is_octet(part: str) -> bool:
    significant = part.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255
