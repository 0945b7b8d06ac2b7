"""Learn given and family names missing from a lexicon, based on name co-occurrence in the data."""

from itertools import count

from pyspark.sql import DataFrame

from understudy.functions.characters import words
from understudy.functions.values import has_name_shape
from understudy.operators.frames import create_local_frame, summarize
from understudy.sources.lexicon import FAMILY, GIVEN
from understudy.sources.workspace import Scratch

_WORD_KEY = ["kind", "word"]
_LEARNED_SCHEMA = "kind string, word string, round_no int, support bigint"


def grow_lexicon(
    names: DataFrame, lexicon: DataFrame, scratch: Scratch, min_support: int = 2
) -> DataFrame:
    """Return the ``kind``, ``word``, ``round_no`` and ``support`` of each learned name.

    An unknown first word becomes a given name once it is paired with ``min_support`` known family
    names, and vice versa. Names learned in one iteration count as known in the next, until no new
    names are found. Iterations scan only the distinct pairs with an unknown word, staged once.

    Args:
        names: cells containing full names.
        lexicon: the known names, with ``kind`` and ``word``.
    """
    pairs = (
        names.filter(has_name_shape("value"))
        .selectExpr(f"{words('value')} AS words")
        .selectExpr("words[0] AS first", "element_at(words, -1) AS last")
        .distinct()
    )
    symmetric_pairs = pairs.selectExpr(
        f"stack(2, '{GIVEN}', first, '{FAMILY}', last, '{FAMILY}', last, '{GIVEN}', first)"
        " AS (kind, word, partner_kind, partner)",
        "false AS is_supported",
    )
    edges = scratch.stage(
        _filter_unknown_words(symmetric_pairs, lexicon.select(*_WORD_KEY).distinct())
    )
    learned = create_local_frame(names.sparkSession, [], _LEARNED_SCHEMA)
    for iteration in count(1):
        supported = _filter_unknown_words(edges, learned).filter("is_supported")
        candidates = summarize(
            supported, _WORD_KEY, round_no=str(iteration), support="count(*)"
        )
        learned, n_new = scratch.stage_measured(
            learned.unionByName(candidates.filter(f"support >= {min_support}")),
            f"count_if(round_no = {iteration})",
        )
        if not n_new:
            return learned


def _filter_unknown_words(edges: DataFrame, known_words: DataFrame) -> DataFrame:
    """Drop edges whose ``word`` is known, and flag those whose ``partner`` is known."""
    partners = known_words.selectExpr(
        "kind AS partner_kind", "word AS partner", "true AS is_known"
    )
    return (
        edges.join(known_words, _WORD_KEY, "left_anti")
        .join(partners, ["partner_kind", "partner"], "left")
        .selectExpr(
            "* EXCEPT (is_supported, is_known)",
            "is_supported OR is_known IS TRUE AS is_supported",
        )
    )
