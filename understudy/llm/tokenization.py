"""Tokenize documents and split them into pieces that fit in a training sequence."""

from collections.abc import Callable
from functools import cached_property
from itertools import chain, product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from understudy.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from understudy.llm.frames import with_text_fields
from understudy.llm.words import WHITE_SPACE, split_words

_FIELDS = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 1 << 20
_MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 512

# Synthetic words for checking whether a tokenizer encodes a word the same way in any context.
_PROBE_WORDS = (
    "It's",
    "naïve,",
    "42",
    "'s",
    "(ΟΔΟΣ)",
    "\N{COMBINING ACUTE ACCENT}x",
    "end.",
)
_PLAIN_PROBE_WORDS = ("a", "the", "isnt", ascii_lowercase, ascii_lowercase[::-1] * 20)

# A simple word is a run of Latin or Cyrillic letters with optional trailing punctuation.
_LETTERS = "".join(
    letter
    for letter in map(chr, chain(range(0x180), range(0x400, 0x460)))
    if letter.isalpha() and len(letter.lower()) == 1
)
_PUNCTUATION = '!"#$%&()*+,./:;=?@_~-'

# Byte-level models map printable bytes to Latin-1 characters and the rest to code points from 256.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = [
    256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded in full and terminated with ``end_id``. Only documents longer than
    ``capacity`` are split, into pieces of that length plus a remainder. ``start`` is the piece's
    token offset within the document, and ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text yields one piece containing only ``end_id``. Every row is processed,
    including duplicates and rows with a null ID. Other columns are ignored, and empty input
    produces an empty result.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_path: Path to a ``tokenizers`` JSON file on the submitting machine.
        end_id: Token ID appended to each document.
        capacity: Maximum number of tokens per piece.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    can_cache_words = _encodes_words_independently(Tokenizer.from_str(tokenizer_json))
    encoder = (
        _CachingWordEncoder(tokenizer_json)
        if can_cache_words
        else _TextEncoder(tokenizer_json)
    )

    def tokenize_batch(texts: pa.Array) -> pa.StructArray:
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        doc_idx = offsets_to_row_indices(piece_offsets)
        piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
        token_offsets = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
        pieces = to_struct_array(
            piece=piece_idx.astype(np.int32),
            start=piece_idx * capacity,
            length=np.diff(token_offsets),
            ids=to_binary_array(ids, token_offsets),
        )
        return to_struct_array(pieces=to_list_array(pieces, piece_offsets))

    tokenized = with_text_fields(
        documents.select("doc_id", "text"), tokenize_batch, _FIELDS, _SLICE_BYTES
    )
    return tokenized.selectExpr("doc_id", "inline_outer(pieces)")


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer discards whitespace, so texts can be encoded word by word."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    expected_ids = list(chain.from_iterable(map(encode, _PROBE_WORDS)))
    separators = [*WHITE_SPACE.decode(), " \n "]
    return all(
        encode(sep + sep.join(_PROBE_WORDS) + sep) == expected_ids for sep in separators
    )


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split simple words into lowercased letters and punctuation, leaving other words unchanged."""
    words = words.cast(pa.string())
    prefixes = pc.ascii_rtrim(words, _PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_simple = pc.equal(pc.ascii_rtrim(suffixes, _PUNCTUATION), "")
    prefixes = pc.if_else(is_simple, pc.utf8_lower(prefixes), words)
    return [prefixes, pc.if_else(is_simple, suffixes, "")]


def _to_byte_level(word: str) -> str:
    return word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


class _TextEncoder:
    """Encoder that runs the tokenizer on each full text."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat array with offsets."""
        encoded = [
            np.array(
                self._tokenizer.encode(text or "", add_special_tokens=False).ids,
                _TOKEN_ID_DTYPE,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


class _CachingWordEncoder(_TextEncoder):
    """Encoder that tokenizes each distinct word once and caches the first words seen in a task.

    The cache covers all frequent words, so only about a tenth of the words reach the tokenizer.
    Most tokenizers leave plain a-z words intact during normalization and pre-tokenization. In that
    case, those words are passed directly to the tokenizer's model, which takes a third of the time.

    If the tokenizer only lowercases simple words and splits off their trailing punctuation, that
    step is done in Arrow first. All case and punctuation variants of a word then share one cache
    entry, which is also computed directly by the model.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, _TOKEN_ID_DTYPE)
        self._lengths = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, WHITE_SPACE, lower_case=False)
        cache_idx = self._entries(words.vocabulary)
        cache_offsets = lengths_to_offsets(self._lengths)
        part_lengths = self._lengths[cache_idx]
        word_ids = self._ids[
            concat_ranges(cache_offsets[cache_idx].ravel(), part_lengths.ravel())
        ]
        word_lengths = part_lengths.sum(axis=1)
        lengths = word_lengths[words.codes]
        ids = word_ids[
            concat_ranges(lengths_to_offsets(word_lengths)[words.codes], lengths)
        ]

        cache_size = min(len(self._words), _MAX_CACHED_WORDS)
        self._words, self._lengths = (
            self._words[:cache_size],
            self._lengths[:cache_size],
        )
        self._ids = self._ids[: cache_offsets[cache_size]]
        return ids, lengths_to_offsets(lengths)[words.offsets]

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return cache indices with one row per word and one column per word part."""
        if not self._splits_everyday_words:
            return self._look_up(vocabulary)[:, None]
        parts = (
            pa.concat_arrays(_split_trailing_punctuation(vocabulary))
            .cast(pa.binary())
            .dictionary_encode()
        )
        return (
            self._look_up(parts.dictionary)[parts.indices.to_numpy()].reshape(2, -1).T
        )

    def _look_up(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        vocab_idx = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        plain_regex = f"^[{_LETTERS.lower() if self._splits_everyday_words else ascii_lowercase}]+$"
        is_plain = pc.match_substring_regex(
            vocabulary.take(misses).cast(pa.string()), plain_regex
        )
        use_model = is_plain.to_numpy(zero_copy_only=False) & self._keeps_plain_words
        for mask, encode in (
            (use_model, self._by_model),
            (~use_model, self._by_tokenizer),
        ):
            cache_idx[misses[mask]] = len(self._words) + np.arange(mask.sum())
            self._remember(vocabulary.take(misses[mask]), encode)
        return cache_idx

    def _remember(
        self, words: pa.Array, encode: Callable[[list[str]], tuple[list, list]]
    ) -> None:
        ids, lengths = [self._ids], [self._lengths]
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch_ids, batch_lengths = encode(strings[start : start + _WORDS_PER_CALL])
            ids.append(np.array(batch_ids, _TOKEN_ID_DTYPE))
            lengths.append(np.array(batch_lengths, np.int64))
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)

    @cached_property
    def _keeps_plain_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        probes = list(_PLAIN_PROBE_WORDS)
        has_added_words = any(
            token.content.isalpha() for token in added_tokens.values()
        )
        return not has_added_words and self._by_model(probes) == self._by_tokenizer(
            probes
        )

    @cached_property
    def _splits_everyday_words(self) -> bool:
        """Whether simple words keep their token IDs when lowercased and split from punctuation."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if normalizer := self._tokenizer.normalizer:
            added_tokens += list(map(normalizer.normalize_str, added_tokens))
        if any(
            set(content) <= set(_LETTERS + _PUNCTUATION) for content in added_tokens
        ):
            return False
        probes = [
            f"{letter}a{letter * 2}{suffix}"
            for letter in _LETTERS
            for suffix in ("", ".")
        ]
        probes += map("".join, product(["The"], _PUNCTUATION, ["", *_PUNCTUATION]))
        probes.append(_LETTERS + _PUNCTUATION * 3)
        prefixes, suffixes = (
            part.to_pylist() for part in _split_trailing_punctuation(pa.array(probes))
        )
        split_ids, _ = self._by_tokenizer(
            list(chain.from_iterable(zip(prefixes, suffixes, strict=True)))
        )
        expected_ids, _ = self._by_tokenizer(probes)
        return split_ids == expected_ids and self._by_model(
            prefixes
        ) == self._by_tokenizer(prefixes)

    def _by_tokenizer(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Run the full tokenizer and return the flat token IDs and the token count per word."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        word_idx = np.array(encoding.word_ids, np.int64)
        return encoding.ids, np.bincount(word_idx, minlength=len(words)).tolist()

    def _by_model(self, words: list[str]) -> tuple[list[int], list[int]]:
        byte_level_words = [
            word if word.isascii() else _to_byte_level(word) for word in words
        ]
        word_tokens = list(map(self._tokenizer.model.tokenize, byte_level_words))
        return [token.id for tokens in word_tokens for token in tokens], list(
            map(len, word_tokens)
        )
