"""Labeling functions for candidate spans. Each votes +1 (PII), -1 (not PII) or 0 (abstain).

Two check the span's format, two use gazetteer lookups, and three inspect its context. The votes
are noisy, so ``label_model`` learns how to weight them.
"""

import ipaddress
import re
import zlib
from itertools import pairwise

from understudy.llm.pii_candidates import (
    CARD,
    EMAIL,
    IBAN,
    IP,
    NAME,
    PHONE,
    SECRET,
    Candidate,
    extract_digits,
    passes_luhn,
)
from understudy.llm.pii_names import Gazetteer

N_FEATURES = 1 << 16

# Prior accuracy of each labeling function, in the same order as Mention.votes.
LABELERS = {
    "layout": 0.9,
    "checksum": 0.97,
    "leading_entry": 0.85,
    "trailing_entry": 0.85,
    "cue_before": 0.97,
    "cue_after": 0.9,
    "enclosure": 0.9,
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

# Common formats and known false positives for each PII kind.
_COMMON_FORMATS = {
    EMAIL: r".+[.\]) ][A-Za-z]{2,}",
    IP: rf"(?=\d\d){_OCTET}(?:\.{_OCTET}){{3}}|.*[a-fA-F].*:.*",
    CARD: r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4,7}|\d{6}\1\d{4,5})",
    PHONE: r"\+.*|\(\d+\).*|\d{3}([ .-])\d{3}\1\d{4}",
    IBAN: r"\w{4}(?: \w{1,4})+",
}
_FALSE_POSITIVE_PATTERNS = {
    EMAIL: r".+@[\d.]+|.+\.(?:png|jpg|gif|svg)",
    IP: r"\d(?:\.\d{1,2}){3}|\d\d?(?::\d\d){2}",
    CARD: r"(\d)\1+|\d{4} \d{4} \d{4}",
    PHONE: r"(\d)\1+|\d{1,3}(?:\.\d{3})+|.*000[ .]?000|(?:19|20)\d\d[01]\d[0-3]\d",
    SECRET: r"[\da-f]{8}(?:-[\da-f]{4}){3}-[\da-f]{12}|(?:[A-Za-z]++[_-]|\d++[_-]){3,}+\w*",
}

# Known prefixes by PII kind: card issuers, country calling codes and access key prefixes.
_KNOWN_PREFIXES = {
    CARD: (
        "4",
        "51",
        "52",
        "53",
        "54",
        "55",
        "22",
        "27",
        "34",
        "35",
        "37",
        "6011",
        "62",
        "65",
    ),
    PHONE: ("+1", "+2", "+3", "+4", "+5", "+6", "+7", "+8", "+9"),
    SECRET: (
        "AKIA",
        "ASIA",
        "AIza",
        "ghp_",
        "gho_",
        "github_pat_",
        "glpat-",
        "sk-",
        "sk_",
        "xox",
    ),
}
_UNASSIGNED_PREFIXES = {CARD: ("0", "1", "7", "8", "9"), IP: ("0.", "127.", "255.")}
_TOP_LEVEL_DOMAINS = frozenset(
    "com org net edu gov info io eu uk de fr es pt br it nl".split()
)
# English and Portuguese words that mark a name as a location, organization or document.
_NON_PERSON_WORDS = frozenset("""
    agreement airport association avenue bank center city college commons company corporation county
    department foundation group hospital hotel inc institute kingdom licence license limited ltd
    museum park policy public reserved river road school software states street university
    avenida banco câmara centro companhia escola grupo instituto lda loja oficinas praça praia rua
    universidade vila
    """.split())

# Context words that precede each PII kind, in English, German, French, Spanish and Portuguese.
_CUES_BEFORE = {
    EMAIL: "email mail mailto contact write correo correio courriel",
    IP: "ip ipv host address client login",
    CARD: "card visa mastercard amex credit debit karte carte tarjeta cartão",
    PHONE: "phone tel telephone call mobile cell fax whatsapp telefon téléphone teléfono telefone",
    IBAN: "iban account transfer konto compte cuenta conta",
    SECRET: "token key apikey secret password passwd bearer credential auth",
    NAME: "mr mrs ms dr prof dear hello name contact signed regards herr frau mme sr sra",
}
_CUES_AFTER = {
    CARD: "exp expires cvv cvc",
    PHONE: "ext extension",
    NAME: "said says wrote born sagte dijo disse",
}
_NEGATIVE_CUES_BEFORE = frozenset("""
    build checksum commit digest hash id invoice isbn md order ref release revision serial sha sku
    ticket timestamp total tracking uuid version
    """.split())
_NEGATIVE_CUES_AFTER = frozenset(
    "bytes dollars eur euros km ms people rows units usd".split()
)

_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 40
_CUE_WINDOW_WORDS = 3
_SHAPE_CHARACTERS = 24


class Mention:
    """A candidate span with its context, used by the labeling functions and span classifier."""

    def __init__(self, text: str, candidate: Candidate, gazetteer: Gazetteer):
        self.kind, start, end, _ = candidate
        self.value = text[start:end]
        self._gazetteer = gazetteer
        self._left = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        self._right = text[end : end + _CONTEXT_CHARACTERS]
        self._before = _WORD.findall(self._left.lower())[-_CUE_WINDOW_WORDS:]
        self._after = _WORD.findall(self._right.lower())[:1]
        self.votes = [
            self._layout(),
            self._checksum(),
            self._leading_entry(),
            self._trailing_entry(),
            self._cue(reversed(self._before), _CUES_BEFORE, _NEGATIVE_CUES_BEFORE),
            self._cue(self._after, _CUES_AFTER, _NEGATIVE_CUES_AFTER),
            self._enclosure(),
        ]

    def features(self) -> list[int]:
        """Return hashed features for the votes, plus shape and context that no labeler covers."""
        shape = "".join(map(_character_class, self.value[:_SHAPE_CHARACTERS]))
        span_features = [
            "",
            f"shape {re.sub('a+', 'a', shape)}",
            f"starts {self.value[:2]}",
            f"between {self._left[-1:]} {self._right[:1]}",
            *(f"before {word}" for word in self._before[-2:]),
            *(f"after {word}" for word in self._after),
        ]
        names = [f"{self.kind} {feature}" for feature in span_features]
        names += [
            f"{name} {vote}"
            for name, vote in zip(LABELERS, self.votes, strict=True)
            if vote
        ]
        return sorted({zlib.crc32(name.encode()) % N_FEATURES for name in names})

    def _layout(self) -> int:
        for patterns, vote in ((_FALSE_POSITIVE_PATTERNS, -1), (_COMMON_FORMATS, 1)):
            if self.kind in patterns and re.fullmatch(patterns[self.kind], self.value):
                return vote
        return 0

    def _checksum(self) -> int:
        if self.kind == SECRET:
            return 0 if _looks_random(self.value) else -1
        validator = {CARD: _is_card, IP: _is_ip_address, IBAN: _is_iban}.get(self.kind)
        return 0 if validator is None else 1 if validator(self.value) else -1

    def _leading_entry(self) -> int:
        if self.kind == NAME:
            first = self.value.split()[0]
            return (
                -1
                if first.lower() in _NON_PERSON_WORDS
                else int(self._gazetteer.is_given(first))
            )
        has_known_prefix = self.value.startswith(_KNOWN_PREFIXES.get(self.kind, ()))
        return has_known_prefix - self.value.startswith(
            _UNASSIGNED_PREFIXES.get(self.kind, ())
        )

    def _trailing_entry(self) -> int:
        words = _WORD.findall(self.value)
        if self.kind == EMAIL:
            return int(bool(words) and words[-1].lower() in _TOP_LEVEL_DOMAINS)
        if self.kind != NAME:
            return 0
        if any(word.lower() in _NON_PERSON_WORDS for word in words):
            return -1
        return int(len(words) > 1 and self._gazetteer.is_family(words[-1]))

    def _cue(
        self, words_by_distance, cues: dict[str, str], negative_cues: frozenset[str]
    ) -> int:
        positive_cues = cues.get(self.kind, "").split()
        for word in words_by_distance:
            if word in positive_cues or word in negative_cues:
                return 1 if word in positive_cues else -1
        return 0

    def _enclosure(self) -> int:
        """Vote -1 for a path segment or currency amount, and +1 for a secret assigned in code."""
        if self._left.endswith(("/", "#", "$", "€", "£")) or self._right.startswith(
            "/"
        ):
            return -1
        return int(
            self.kind == SECRET and self._left.rstrip(" \"'").endswith(("=", ":"))
        )


def _character_class(character: str) -> str:
    return "9" if character.isdigit() else "a" if character.isalpha() else character


def _looks_random(value: str) -> bool:
    """Return whether digits, uppercase and lowercase alternate more often than in identifiers."""
    classes = [(character.isdigit(), character.isupper()) for character in value]
    return 6 * sum(
        previous != current for previous, current in pairwise(classes)
    ) >= len(value)


def _is_card(value: str) -> bool:
    return len(digits := extract_digits(value)) >= 13 and passes_luhn(digits)


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )
