"""Match any number of phrases against any number of texts using an equi-join.

Texts and phrases are split into tokens: a possibly empty word plus the character after it. A phrase
occurrence with no word character directly before or after it is an n-gram of whole tokens. It is
therefore enough to join the phrases with the n-grams that share their first word and token count
with some phrase. Long phrases are joined on their prefix, and only n-grams that may be such a prefix
carry the following tokens for a full comparison. The texts are scanned once, regardless of the
phrases. Neither side is collected, and the phrases are never broadcast without a size check.

As the phrase set grows, more words start a phrase of every length. The n-grams are therefore checked
against a Bloom filter of the prefixes before the shuffle, so few non-matching ones are shuffled.
"""

from copy import copy
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.functions.characters import extract_matches, simple_lower
from understudy.functions.expressions import Sql
from understudy.operators.frames import evaluate_once, lookup_join, summarize
from understudy.sources.batches import write_if_absent

# First words and prefixes are hashed into this many slots of one long each, which caps their
# broadcast at 32 MB. A hash collision only adds n-grams that the join discards.
_SLOTS = 1 << 21

# A prefix sets one bit in each long of one Bloom filter block. The broadcast is capped at 30 MB.
# The false positive rate is under 1 in 500 with 10 million prefixes, and 1 in 20 with 30 million.
_BLOCK_BITS = 19
_BLOCK = {f"_filter_{n}": f"int(shiftright(_hash, {6 * n}) & 63)" for n in range(6)}
_BLOCK_OF_HASH = f"shiftrightunsigned(_hash, {64 - _BLOCK_BITS}) AS _block"

# Maximum tokens in a prefix. In a first word's slot, bit n marks a prefix of n tokens. In a
# prefix's slot, bit _PREFIX_LENGTH + n marks a phrase of up to 2 ** n tokens.
_PREFIX_LENGTH = 32


class PhraseIndex:
    """An index of phrases to search for.

    Args:
        phrases: rows with a non-empty ``phrase``; other columns are passed through to each match.
        word_character: the regex character class for word characters.
        ignore_case: whether to lowercase both sides before comparing.
    """

    def __init__(
        self, phrases: DataFrame, word_character: str, ignore_case: bool = False
    ):
        self._piece = f"{word_character}*(?s:.)"
        self._compared = simple_lower if ignore_case else str
        prefix = self._compared(
            _join_unpadded(f"concat_ws('', slice(_pieces, 1, {_PREFIX_LENGTH}))")
        )
        self._phrases = phrases.selectExpr(
            "*", f"{self._pieces('phrase')} AS _pieces"
        ).selectExpr(
            "* EXCEPT (_pieces)",
            f"coalesce({prefix}, '') AS _opening",
            "array_size(_pieces) AS _n_pieces",
            f"{self._word_slot('_pieces[0]')} AS _slot",
        )
        prefix_size_bit = f"shiftleft(1L, least(_n_pieces, {_PREFIX_LENGTH}))"
        phrase_size_bit = f"shiftleft(1L, {_PREFIX_LENGTH} + length(bin(_n_pieces)))"
        entries = self._phrases.selectExpr(f"""stack(2, _slot, {prefix_size_bit},
                      IF(_n_pieces > {_PREFIX_LENGTH}, {_slot("_opening")}, NULL), {phrase_size_bit})
                AS (_slot, _bit)""")
        self._slots = summarize(
            entries.filter("_slot IS NOT NULL"), ["_slot"], _bits="bit_or(_bit)"
        )
        self._filter = _build_bloom_filter(self._phrases)

    def stored_in(self, directory: str) -> Self:
        """Return a copy of the index backed by ``directory``, writing it on first use only."""

        def load_or_write(name: str, df: DataFrame) -> DataFrame:
            write_if_absent(df, f"{directory}/{name}")
            return df.sparkSession.read.schema(df.schema).parquet(f"{directory}/{name}")

        index = copy(self)
        index._phrases, index._slots = load_or_write(
            "phrases", self._phrases
        ), load_or_write("slots", self._slots)
        index._filter = load_or_write("filter", _build_bloom_filter(index._phrases))
        return index

    def search(self, texts: DataFrame) -> DataFrame:
        """Return one row per match in the ``text`` column, including overlapping matches.

        Each row has the other columns of ``texts``, the phrase columns, and ``written``, the match
        exactly as it appears in the text.
        """
        candidate = self._compared(
            _join_unpadded("concat_ws('', slice(_following, 1, _n_pieces))")
        )
        is_short = f"_n_pieces <= {_PREFIX_LENGTH}"
        full_match = (
            f"IF({is_short}, _run, concat_ws('', slice(_following, 1, _n_pieces)))"
        )
        return (
            lookup_join(
                self._runs(texts), self._phrases.drop("_slot"), ["_opening"], "inner"
            )
            .filter(f"{is_short} OR {candidate} = {self._compared('phrase')}")
            .selectExpr(
                "* EXCEPT (_opening, _run, _following, _n_pieces)",
                f"{_join_unpadded(full_match)} AS written",
            )
        )

    def _runs(self, texts: DataFrame) -> DataFrame:
        """Return the n-grams that may be phrase prefixes, with ``_following`` tokens if needed."""
        slots = F.broadcast(self._slots)
        max_tokens = f"int(least(shiftrightunsigned(_bits, {_PREFIX_LENGTH + 1}) * 2, array_size(_pieces)))"
        # Whole-stage codegen fuses the remaining steps into one loop, so _pieces is not copied.
        candidates = (
            texts.selectExpr("* EXCEPT (text)", f"{self._pieces('text')} AS _pieces")
            .selectExpr("*", "posexplode_outer(_pieces) AS (_start, _piece)")
            .selectExpr("* EXCEPT (_piece)", f"{self._word_slot('_piece')} AS _slot")
            .join(slots, "_slot")
            .selectExpr(
                "* EXCEPT (_slot)", f"explode_outer({_sizes('_bits')}) AS _size"
            )
            .filter(
                "bit_get(_bits, _size) = 1 AND _start + _size <= array_size(_pieces)"
            )
            .drop("_bits")
        )
        might_contain = " AND ".join(
            f"bit_get({word}, {bit}) = 1" for word, bit in _BLOCK.items()
        )
        return (
            evaluate_once(
                candidates, "_run", "concat_ws('', slice(_pieces, _start + 1, _size))"
            )
            .selectExpr(
                "*",
                f"coalesce({self._compared(_join_unpadded('_run'))}, '') AS _opening",
            )
            .selectExpr("*", "xxhash64(_opening) AS _hash")
            .selectExpr("*", _BLOCK_OF_HASH)
            .join(F.broadcast(self._filter), "_block")
            .filter(might_contain)
            .drop("_hash", "_block", *_BLOCK)
            .selectExpr(
                "*", f"IF(_size = {_PREFIX_LENGTH}, {_slot('_opening')}, NULL) AS _slot"
            )
            .join(slots, "_slot", "left")
            .selectExpr(
                "* EXCEPT (_pieces, _start, _size, _slot, _bits)",
                f"slice(_pieces, _start + 1, IF(_bits IS NULL, NULL, {max_tokens})) AS _following",
            )
        )

    def _pieces(self, text: Sql) -> Sql:
        return extract_matches(f"concat({text}, ' ')", self._piece)

    def _word_slot(self, token: Sql) -> Sql:
        """Return the hash slot of a token's word, or of its only character if the word is empty."""
        return _slot(
            self._compared(f"substr({token}, 1, greatest(length({token}) - 1, 1))")
        )


def _build_bloom_filter(phrases: DataFrame) -> DataFrame:
    """Build the non-empty blocks of a Bloom filter over ``_opening`` (Putze et al., 2007)."""
    words = {word: f"bit_or(shiftleft(1L, {bit}))" for word, bit in _BLOCK.items()}
    return summarize(
        phrases.selectExpr("xxhash64(_opening) AS _hash"), [_BLOCK_OF_HASH], **words
    )


def _sizes(bits: Sql) -> Sql:
    """Return the n-gram sizes from 1 to the largest recorded in a first word's slot."""
    # Setting bit 1 guarantees at least one size, and bit 0 avoids exact powers of two in log2.
    size_mask = f"({bits} & {(2 << _PREFIX_LENGTH) - 1}) | 3"
    return f"sequence(1, int(log2({size_mask})))"


def _join_unpadded(joined_tokens: Sql) -> Sql:
    """Strip the trailing delimiter from concatenated tokens."""
    return f"substr({joined_tokens}, 1, length({joined_tokens}) - 1)"


def _slot(text: Sql) -> Sql:
    return f"xxhash64({text}) & {_SLOTS - 1}"
