"""Tokenize batches of texts and extract hashed features as NumPy arrays.

Training and inference both run this code inside Spark tasks, which prevents training-serving skew.
"""

import re
import struct
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from unicodedata import combining, normalize
from zlib import crc32

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches a word with its accents, a number or any other single character, plus trailing whitespace.
_ACCENT = "[\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}]"
_TOKEN_PATTERN = re.compile(rf"(?:(?:[^\W\d_]+|{_ACCENT})+|\d+|.)\s*", re.DOTALL)

_TOKEN_ATTRIBUTES = ("word", "ending", "shape", "case", "listed")

# Each feature template is a list of (attribute, offset) pairs, relative to the current token.
FEATURES = (
    *([("word", offset)] for offset in range(-3, 4)),
    *([("shape", offset)] for offset in range(-2, 3)),
    *([("ending", offset)] for offset in range(-1, 2)),
    [("shape", -1), ("shape", 0), ("shape", 1)],
    [("shape", -1), ("word", 0), ("shape", 1)],
    [("word", -1), ("shape", 0)],
    [("shape", 0), ("word", 1)],
    [("word", -2), ("shape", -1), ("shape", 0)],
    [("shape", 0), ("shape", 1), ("word", 2)],
)
_HASH_MULTIPLIER = np.uint32(2654435761)
_MOST_PIECES = 200_000


class Vocabulary(dict):
    """A lazily populated cache of packed token attributes that is cleared when full.

    ``listed``, from ``build_name_flags``, supplies the attribute of that name, which defaults to 0.
    """

    def __init__(self, listed: Mapping[str, int] | None = None):
        self._listed = listed

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MOST_PIECES:
            self.clear()
        self[piece] = packed = struct.pack("8I", *_traits(piece, self._listed))
        return packed


class Tokens:
    """The tokens of a batch of texts, in order. Every attribute has one element per token.

    Attributes:
        text_no: index of the text that contains the token.
        start, end: code point offsets in that text, end exclusive.
        is_word: whether the token starts with a letter.
        is_first: whether the token is the first in its text.
    """

    def __init__(
        self, texts: Sequence[str | None], vocabulary: Vocabulary | None = None
    ):
        """Tokenize ``texts``. Share a ``vocabulary`` across batches to reuse cached attributes."""
        cache = Vocabulary() if vocabulary is None else vocabulary
        pieces_per_text = [_TOKEN_PATTERN.findall(text or "") for text in texts]
        packed = b"".join(map(cache.__getitem__, chain.from_iterable(pieces_per_text)))
        fields = np.frombuffer(packed, np.uint32).reshape(-1, 8).T.copy()
        self._traits = dict(
            zip(_TOKEN_ATTRIBUTES, fields[: len(_TOKEN_ATTRIBUTES)], strict=True)
        )
        is_word, token_lengths, piece_lengths = fields[len(_TOKEN_ATTRIBUTES) :].astype(
            np.int64
        )
        self.is_word = is_word > 0
        counts = np.int64([len(pieces) for pieces in pieces_per_text])
        self.text_no = np.repeat(np.arange(len(texts)), counts)
        self._n_after = (
            np.cumsum(counts)[self.text_no] - np.arange(len(token_lengths)) - 1
        )
        self._n_before = counts[self.text_no] - self._n_after - 1
        self.is_first = self._n_before == 0
        text_starts = np.cumsum([0, *(len(text or "") for text in texts)])
        self.start = (
            np.cumsum(piece_lengths) - piece_lengths - text_starts[self.text_no]
        )
        self.end = self.start + token_lengths

    def beside(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens after each token, or zero if outside its text."""
        n_available = self._n_after if offset > 0 else self._n_before
        return np.roll(values, -offset) * (n_available >= abs(offset))

    def features(self, templates: Sequence[list] = FEATURES) -> Iterator[np.ndarray]:
        """Yield an array of per-token 32-bit hashes for each feature template."""
        for template_idx, template in enumerate(templates):
            hashes = np.full(len(self.start), template_idx + 1, np.uint32)
            for attribute, offset in template:
                hashes = hashes * _HASH_MULTIPLIER + self.beside(
                    self._traits[attribute], offset
                )
            yield hashes


def build_name_flags(given: Iterable[str], family: Iterable[str]) -> dict[str, int]:
    """Map lowercased, unaccented words to flags: 1 for given name, 2 for family name, 3 for both."""
    given, family = set(map(_plain, given)), set(map(_plain, family))
    return {
        word: (word in given) + 2 * (word in family) for word in sorted(given | family)
    }


def _plain(word: str) -> str:
    return "".join(c for c in normalize("NFD", word.lower()) if not combining(c))


def _traits(piece: str, listed: Mapping[str, int] | None) -> tuple[int, ...]:
    """Return the integer-encoded ``_TOKEN_ATTRIBUTES``, is-word flag, token length and piece length.

    A piece is a token plus its trailing whitespace. ``case`` collapses each run of uppercase
    letters, other letters and digits to ``A``, ``a`` and ``9``. ``shape`` also records whether a
    space or line break follows.
    """
    token = piece.rstrip()
    word = token.lower()
    whitespace = piece[len(token) :]
    char_types = (
        "A" if c.isupper() else "9" if c.isdecimal() else "a"
        for c in token
        if c.isalnum()
    )
    shape = "".join(char_type for char_type, _ in groupby(char_types)) or token
    spacing = "\n" if "\n" in whitespace else " " * bool(whitespace)
    hashes = (
        crc32(attribute.encode())
        for attribute in (word, word[-3:], shape + spacing, shape)
    )
    name_flags = listed.get(_plain(word), 0) if listed else 0
    return *hashes, name_flags, token[:1].isalpha(), len(token), len(piece)
