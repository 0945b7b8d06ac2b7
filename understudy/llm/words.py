"""Tokenize a batch of texts without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from understudy.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in their original order.

    Attributes:
        vocabulary: Distinct words, as UTF-8 bytes.
        codes: Vocabulary index of each word.
        offsets: Start offset of each text in ``codes``.
        starts: Start byte offset of each word in the concatenated texts.
        ends: Exclusive end byte offset of each word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes, lower_case: bool = True) -> Words:
    """Split texts into words on the ASCII ``separators``, which include the space character.

    Null texts produce no words. Lowercasing applies only to ASCII letters.
    """
    data, byte_offsets = flatten_bytes(texts)
    table = bytes.maketrans(separators, b" " * len(separators))
    normalized = np.frombuffer(
        data.translate(table.lower() if lower_case else table), np.uint8
    )
    in_word = normalized != _SPACE

    continues_word = np.zeros(len(normalized) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    encoded = to_binary_array(
        normalized.compress(in_word), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, byte_offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends)
