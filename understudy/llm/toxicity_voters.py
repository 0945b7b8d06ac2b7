"""Weak toxicity labeling functions (voters) based on word lists and regular expressions."""

import zlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from understudy.llm.arrays import offsets_to_row_indices
from understudy.llm.words import ASCII_NON_ALPHANUMERIC, split_words

SUFFIX_WILDCARD = "*"

_TYPOGRAPHIC_MARKS = "“”„‘’«»‹›…–—¿¡\N{NO-BREAK SPACE}"
_LEARNED_TERM_GROUPS = 4


@dataclass(frozen=True)
class Voter:
    """A labeling function that flags texts matching ``pattern`` or containing enough ``terms``.

    Attributes:
        name: Name shown in reports.
        terms: Lowercase words. A trailing ``*`` makes a term a prefix match.
        pattern: RE2 regular expression (matches in linear time), or empty to disable.
        least_hits: Minimum number of words that must match a term.
        least_share: Minimum fraction of words that must match a term, so that a single match
            does not flag a long document.
    """

    name: str
    terms: frozenset[str] = frozenset()
    pattern: str = ""
    least_hits: int = 1
    least_share: float = 0.002


# Common abusive terms by category. Callers must supply their own lists of slurs.
_WORD_LISTS = {
    "insults": "clown* cretin* dimwit* dumb dumbass* fool fools idiot* imbecil* jerk jerks loser*"
    " moron* stupid*",
    "contempt": "despicable disgusting filth filthy garbage pathetic scum scumbag* subhuman trash"
    " vermin vile worthless",
    "profanity": "asshole* bastard* bitch* bullshit* crap damn fuck* motherfuck* piss shit shitty",
    "violence": "behead* butcher exterminat* kill lynch* murder slaughter strangle",
    "foreign_insults": "abruti* arschloch* babaca* cabrón connard* crétin* dummkopf* estúpid*"
    " gilipollas imbécil* merda merde mierda otário* salope* scheiß* vollidiot*",
}
_PATTERNS = {
    "name_calling": r"(?i)\byou(?:['’]re| are)?(?: (?:such|just|nothing but))?(?: an?)?(?: \w+)?"
    r" (?:clown|disgrace|fool|idiot|joke|loser|moron|pig|scum|trash|waste of)\b",
    "threat": r"(?i)\b(?:i(?:['’]ll| will| am going to) (?:destroy|find|hurt|kill) you"
    r"|kill yourself|hope you die|go to hell|shut up)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,3}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[1!i]0t)",
    "shouting": r"[A-Z]{3,} [A-Z]{2,} [A-Z]{3,} ?!|!{3}",
}
BUILT_IN_VOTERS = (
    *(Voter(name, frozenset(terms.split())) for name, terms in _WORD_LISTS.items()),
    *(Voter(name, pattern=pattern) for name, pattern in _PATTERNS.items()),
)


def build_voters(terms: Collection[str]) -> tuple[Voter, ...]:
    """Build voters from learned terms: one per hash bucket, plus three based on term frequency."""
    if not terms:
        return ()
    buckets = [
        frozenset(
            term
            for term in terms
            if zlib.crc32(term.encode()) % _LEARNED_TERM_GROUPS == index
        )
        for index in range(_LEARNED_TERM_GROUPS)
    ]
    return (
        *(
            Voter(f"learned_part_{index}", bucket)
            for index, bucket in enumerate(buckets)
        ),
        Voter("learned_twice", frozenset(terms), least_hits=2, least_share=0.005),
        Voter("learned_often", frozenset(terms), least_hits=4, least_share=0.005),
        Voter("learned_densely", frozenset(terms), least_hits=2, least_share=0.0125),
    )


class BagsOfWords:
    """Sparse bag-of-words counts for a batch of texts, with one entry per (text, word) pair.

    Attributes:
        vocabulary: Lowercased words with punctuation stripped.
        n_words: Word count of each text.
        owners, words, counts: Text index, vocabulary index and occurrence count of each entry.
    """

    def __init__(self, texts: pa.Array):
        self._texts = texts.fill_null("")
        tokens = split_words(texts, ASCII_NON_ALPHANUMERIC)
        lowercased = pc.utf8_lower(tokens.vocabulary.view(pa.string()))
        self.vocabulary = pc.utf8_trim(lowercased, _TYPOGRAPHIC_MARKS)
        self.n_words = np.diff(tokens.offsets)
        packed_keys = offsets_to_row_indices(tokens.offsets) << 32 | tokens.codes
        unique_keys, self.counts = np.unique(packed_keys, return_counts=True)
        self.owners = unique_keys >> 32
        self.words = unique_keys & 0xFFFFFFFF
        self._beginnings: dict[int, pa.Array] = {}
        self._hits: dict[frozenset[str], np.ndarray] = {}

    def beginnings(self, length: int) -> pa.Array:
        """Return the prefix of the given length for each vocabulary word."""
        if length not in self._beginnings:
            self._beginnings[length] = pc.utf8_slice_codeunits(
                self.vocabulary, 0, length
            )
        return self._beginnings[length]

    def votes(self, voters: Sequence[Voter]) -> np.ndarray:
        """Return a matrix with one row per text and one column per voter: 1 if flagged, else 0."""
        votes = np.zeros((len(self.n_words), len(voters)), np.int64)
        for flags, voter in zip(votes.T, voters, strict=True):
            if voter.terms:
                min_hits = np.maximum(
                    voter.least_hits, voter.least_share * self.n_words
                )
                flags |= self._count(voter.terms) >= min_hits
            if voter.pattern:
                flags |= np.asarray(
                    pc.match_substring_regex(self._texts, voter.pattern)
                )
        return votes

    def _count(self, terms: frozenset[str]) -> np.ndarray:
        if terms not in self._hits:
            stems = [
                term.removesuffix(SUFFIX_WILDCARD)
                for term in terms
                if term.endswith(SUFFIX_WILDCARD)
            ]
            is_term = pc.is_in(self.vocabulary, pa.array(terms, pa.string()))
            for length in set(map(len, stems)):
                prefixes = pa.array([stem for stem in stems if len(stem) == length])
                is_term = pc.or_(is_term, pc.is_in(self.beginnings(length), prefixes))
            matches = np.flatnonzero(np.asarray(is_term)[self.words])
            self._hits[terms] = np.bincount(
                self.owners[matches], self.counts[matches], len(self.n_words)
            )
        return self._hits[terms]
