"""Find candidate spans for person names, in any letter case and with any number of words."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from unicodedata import normalize

from understudy.functions.patterns import STOP_WORDS

_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_ACCENTS = "\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}"
_LETTER = f"[A-Za-zÀ-ÖØ-öø-ÿ{_ACCENTS}]"
_REST_OF_WORD = f"(?:['’]{_CAPITAL})?{_LETTER}++(?:-{_CAPITAL}{_LETTER}++)*+"
_NAME_SEPARATOR = "[ \N{NO-BREAK SPACE}](?:(?:d[aeo]s?|e|van|von) )?"

_CAPITALIZED = re.compile(f"{_CAPITAL}(?<!{_LETTER}.){_REST_OF_WORD}")
_CAPITALIZED_RUN = re.compile(
    f"{_CAPITALIZED.pattern}((?:{_NAME_SEPARATOR}{_CAPITAL}{_REST_OF_WORD})*+)"
)
_ANY_WORD = re.compile(f"{_LETTER}++")
_NEXT_WORD = re.compile(f"{_NAME_SEPARATOR}({_LETTER}++)")
_SENTENCE_BOUNDARY = re.compile(r"(?:\A|[.!?\n])\s*\Z")

# Capitalized words that can precede a name but are not part of it.
_TITLES = frozenset([*STOP_WORDS, *"Herr Frau Mme Sr Sra Dra".split()])


@dataclass(frozen=True)
class Gazetteer:
    """Case-insensitive lookup of given and family names, used to detect person names."""

    given_names: frozenset[str] = frozenset()
    family_names: frozenset[str] = frozenset()

    def is_given(self, word: str) -> bool:
        """Return whether the word is a known given name."""
        return _normalize_word(word) in self._given

    def is_family(self, word: str) -> bool:
        """Return whether the word is a known family name."""
        return _normalize_word(word) in self._family

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans of capitalized word runs, single given names and known lowercase names."""
        for run in _CAPITALIZED_RUN.finditer(text):
            if run[1]:
                yield from self._names_in_run(
                    text, list(_CAPITALIZED.finditer(text, *run.span()))
                )
            elif self.is_given(run[0]):
                yield run.span()
        if not self._given.isdisjoint(text.split()):
            yield from self._lower_case_names(text)

    @cached_property
    def _given(self) -> frozenset[str]:
        return frozenset(map(_normalize_word, self.given_names))

    @cached_property
    def _family(self) -> frozenset[str]:
        return frozenset(map(_normalize_word, self.family_names))

    def _names_in_run(
        self, text: str, words: list[re.Match]
    ) -> Iterator[tuple[int, int]]:
        """Yield name spans, splitting on "e" ("and") only between a full name and a given name."""
        name_words: list[re.Match] = []
        for word in words:
            follows_and = (
                len(name_words) > 1
                and text[name_words[-1].end() : word.start()] == " e "
            )
            if follows_and and self.is_given(word[0]):
                yield from self._without_opening(text, name_words)
                name_words = []
            if name_words or word[0] not in _TITLES:
                name_words.append(word)
        yield from self._without_opening(text, name_words)

    def _without_opening(
        self, text: str, words: list[re.Match]
    ) -> Iterator[tuple[int, int]]:
        """Yield the name span, dropping a sentence-initial word that precedes a full name.

        That word is capitalized regardless, so it is kept only if it is a known given name.
        """
        if (
            len(words) > 2
            and self.is_given(words[1][0])
            and not self.is_given(words[0][0])
        ):
            start = words[0].start()
            if _SENTENCE_BOUNDARY.search(text[max(start - 4, 0) : start]):
                words = words[1:]
        if len(words) > 1 or (words and self.is_given(words[0][0])):
            yield words[0].start(), words[-1].end()

    def _lower_case_names(self, text: str) -> Iterator[tuple[int, int]]:
        end = 0
        while word := _ANY_WORD.search(text, end):
            end = word.end()
            while word[0] in self._given and (next_word := _NEXT_WORD.match(text, end)):
                if next_word[1] not in self._family and next_word[1] not in self._given:
                    break
                end = next_word.end()
            if end > word.end():
                yield word.start(), end


def _normalize_word(word: str) -> str:
    return normalize("NFC", word).lower()
