"""Detect and replace PII in free text."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from understudy.functions import segments
from understudy.functions.characters import (
    LETTER,
    NOT_AFTER_LETTER,
    NOT_BEFORE_LETTER,
    SPACE,
    has_match,
    trim,
)
from understudy.functions.expressions import Sql, quoted
from understudy.functions.patterns import (
    BASIC_RULES,
    NAME,
    NEW_NAME_RULE,
    PhraseRule,
    SpanRule,
)
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.operators.cells import melt
from understudy.operators.frames import (
    evaluate_once,
    lookup_join,
    repartition_small_input,
    repartitioned_lookup_join,
    summarize,
    with_sql,
)
from understudy.operators.phrases import PhraseIndex
from understudy.plans.treatments import Plan
from understudy.sources.database import Tables
from understudy.sources.lexicon import Lexicon

# Column added by ``SpanFinder.prepare`` that holds each row's candidate known names.
ROW_NAMES = "_known_names"

KNOWN_NAMES = PhraseRule("known_name", NAME, phrases=ROW_NAMES)
KNOWN_NAMES_IN_ANY_CASE = PhraseRule(
    "known_name",
    NAME,
    phrases="array_distinct(_known_names.phrase)",
    stand_for="_known_names",
)
REMEMBERED_NAMES = PhraseRule(
    "remembered_name",
    NAME,
    phrases="_known_names",
    edges=(NOT_AFTER_LETTER, NOT_BEFORE_LETTER),
)

# The field order makes an exact match sort before case-insensitive matches of the same spelling.
_SPELLING = "struct(written AS phrase, written != phrase AS is_recased, phrase AS name)"


def names_on_file(cells: DataFrame) -> DataFrame:
    """Return the distinct trimmed values that start and end with a letter, as ``name``."""
    is_name = has_match("value", rf"(?s)\A{SPACE}*+(?={LETTER}).*{LETTER}{SPACE}*+\z")
    return cells.filter(is_name).selectExpr(f"{trim('value')} AS name").distinct()


def get_known_names(tables: Tables, plan: Plan) -> DataFrame:
    """Return the distinct names from all columns that the plan classifies as names."""
    return names_on_file(
        melt(tables, plan.columns(lambda treatment: treatment.pii_type == NAME))
    )


def select_keyed_texts(df: DataFrame, text: Sql, row_key: Sequence[str]) -> DataFrame:
    """Select each row's ``text`` with a key for joining matched names back to the row."""
    return df.selectExpr(_text_join_key(text, row_key), f"{text} AS text")


class SpanFinder:
    """Splits text into segments using the ``before`` rules, known names, then the ``after`` rules.

    By default, it detects emails, phones, known names and new names, in that order.

    Args:
        known_names: output of ``names_on_file``, of any size, or None to skip known-name matching.
        ignore_case: whether to match known names case-insensitively. A span then resolves to its
            exact match if there is one, otherwise to the first matching known name, and gets that
            name's pseudonym.
    """

    def __init__(
        self,
        known_names: DataFrame | None = None,
        before: Sequence[SpanRule] = BASIC_RULES,
        after: Sequence[SpanRule] = (NEW_NAME_RULE,),
        ignore_case: bool = False,
    ):
        self._index = self._mentions = None
        self._ignores_case = ignore_case
        self.knows_names = known_names is not None
        self.rules = [*before, *after]
        if self.knows_names:
            self._index = PhraseIndex(
                known_names.selectExpr("name AS phrase"), LETTER, ignore_case
            )
            self.rules.insert(
                len(before), KNOWN_NAMES_IN_ANY_CASE if ignore_case else KNOWN_NAMES
            )

    def stored_in(self, directory: str) -> "SpanFinder":
        """Return a copy whose index of fixed known names is materialized once in ``directory``.

        The index contains PII, so restrict access to the directory.
        """
        finder = copy(self)
        case_mode = "any_case" if self._ignores_case else "exact"
        finder._index = self._index.stored_in(f"{directory}/{case_mode}")
        return finder

    def mentions(self, texts: DataFrame) -> DataFrame:
        """Search the output of ``select_keyed_texts`` for known names.

        Returns only the rows with a match, with the matched names in place of the text.
        """
        matches = self._index.search(repartition_small_input(texts))
        key_columns = [name for name in texts.columns if name != "text"]
        mention = _SPELLING if self._ignores_case else "phrase"
        # Sort for determinism, so a retried task sends its rows to the same partitions.
        return summarize(
            matches, key_columns, _known_names=f"sort_array(collect_set({mention}))"
        )

    def with_mentions(self, mentions: DataFrame) -> "SpanFinder":
        """Return a copy that uses precomputed ``mentions`` instead of searching the index."""
        finder = copy(self)
        finder._mentions = mentions
        return finder

    def without_join(self) -> "SpanFinder":
        """Return a copy that skips the join; the caller adds known names to the prepared rows."""
        finder = copy(self)
        finder._index = None
        return finder

    def prepare(
        self, df: DataFrame, text: Sql, row_key: Sequence[str] = ()
    ) -> DataFrame:
        """Join each row to the known names found in its ``text``, for use by ``rules``.

        The join may add false positives but never misses a name; the rule makes the final match.
        ``row_key`` lists columns, such as an id, that salt the join when many texts are identical.
        """
        if self._index is None:
            return repartition_small_input(df)
        mentions = self._mentions
        if mentions is None:
            mentions = self.mentions(select_keyed_texts(df, text, row_key))
        keyed_df = df.selectExpr("*", _text_join_key(text, row_key))
        if row_key:
            return repartitioned_lookup_join(keyed_df, mentions, ["_row"]).drop("_row")
        joined_df = lookup_join(keyed_df, mentions, ["_row"], "left")
        return repartition_small_input(joined_df.drop("_row"), source=df)

    def find(
        self, df: DataFrame, text_column: str, row_key: Sequence[str] = ()
    ) -> DataFrame:
        """Split ``text_column`` and add the result as a ``segments`` column."""
        return self.prepare(df, quoted(text_column), row_key).selectExpr(
            *map(quoted, df.columns),
            f"{segments.split_text(quoted(text_column), self.rules)} AS segments",
        )

    def completed(self, segment_lists: Sql) -> Column:
        """Return the nullable segment lists of several texts, as produced by ``rules``.

        Subclasses can override this to add spans that the rules do not detect.
        """
        return F.expr(segment_lists)


def with_remembered_names(
    segmented_df: DataFrame, known_names: DataFrame, row_key: Sequence[str] = ()
) -> DataFrame:
    """Search the unmatched text in ``segments`` for known names and new names found in any row.

    A name detected in one text is then also matched inside a longer run of words, or directly next
    to digits or underscores. The input is scanned three times, so it should be materialized.
    """
    new_names = explode_spans(segmented_df, []).filter(
        f"stage = '{NEW_NAME_RULE.stage}'"
    )
    finder = SpanFinder(known_names.union(new_names.select("original")).distinct())
    unmatched_text = f"concat_ws('\\n', {segments.plain_texts('segments')})"
    return finder.prepare(segmented_df, unmatched_text, row_key).selectExpr(
        "* EXCEPT (segments, _known_names)",
        f"{segments.split_segments('segments', [REMEMBERED_NAMES])} AS segments",
    )


def scrub(segmented_df: DataFrame, pseudonymizer: Pseudonymizer) -> DataFrame:
    """Add ``n_spans`` and the ``masked`` and ``scrubbed`` text to rows with ``segments``."""
    return with_sql(
        segmented_df,
        {
            "n_spans": segments.span_count("segments"),
            "masked": segments.masked("segments"),
            "scrubbed": pseudonymizer.text("segments"),
        },
    )


def rows_with_spans(segmented_df: DataFrame) -> DataFrame:
    """Return the rows whose ``segments`` contain a span, i.e. the rows that scrubbing changes."""
    evaluated_df = evaluate_once(segmented_df, "segments", "segments")
    return evaluated_df.filter(f"{segments.span_count('segments')} > 0")


def explode_spans(
    segmented_df: DataFrame, keep_columns: Sequence[str], located: bool = False
) -> DataFrame:
    """Return one row per span with ``keep_columns``, ``stage``, ``pii_type`` and ``original``.

    Span offsets are included if ``located`` is set.
    """
    spans = (
        segments.located_spans("segments") if located else segments.spans("segments")
    )
    return segmented_df.selectExpr(*map(quoted, keep_columns), f"inline({spans})")


def keep_listed_persons(candidates: Sql, lexicon: Lexicon) -> Sql:
    """Convert name spans with no given name in the lexicon to plain segments.

    This avoids replacing place and company names.
    """
    is_excluded = f"_part.pii_type <=> '{NAME}' AND NOT {lexicon.has_given_name('_part.original')}"
    segment_expr = (
        f"IF({is_excluded}, {segments.plain_segment('_part.original')}, _part)"
    )
    return f"transform({candidates}, _part -> {segment_expr})"


def _text_join_key(text: Sql, row_key: Sequence[str]) -> Sql:
    return f"xxhash64({', '.join([text, *map(quoted, row_key)])}) AS _row"
