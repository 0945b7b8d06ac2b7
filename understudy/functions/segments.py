"""Split text into segments: PII spans and the plain text between them.

Segments are an ``array<struct<stage, pii_type, original>>`` whose ``original`` fields concatenate
to the input text. ``stage`` and ``pii_type`` are null for plain text. Counting, masking, replacing
and locating PII all use this one array, so they stay consistent and a pseudonym is never
rescanned. With case-insensitive matching, a name's ``original`` uses its stored spelling.

The rules run as a chain of ``regexp_replace`` calls. Each delimits its matches with ``MARKER`` and
a one-letter tag, and skips spans delimited by earlier rules. A single ``split`` ends the chain.
With ``^`` as the marker, an email rule followed by a name rule produces::

    Ask Rui Paz at rui@example.org.
    Ask Rui Paz at ^arui@example.org^|.
    Ask ^bRui Paz^| at ^arui@example.org^|.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase

from understudy.functions.characters import replace_matches
from understudy.functions.expressions import (
    Sql,
    let,
    literal,
    prefix_sums,
    string_array,
    struct,
)
from understudy.functions.patterns import (
    MARKER,
    PII_TYPES,
    LayoutRule,
    PatternRule,
    PhraseRule,
    SpanRule,
)

WHOLE_CELL_STAGE = "cell"

# Like MARKER, these are neither word characters nor whitespace, so every pattern treats them as
# a text boundary.
_PLAIN_TEXT_TAG = "|"
_ESCAPE = "\x02"
_ESCAPED_ESCAPE = "\x02\x03"
_ESCAPED_MARKER = "\x02\x04"

_SPAN_TAGS = ascii_lowercase
_CLOSING_DELIMITER = MARKER + _PLAIN_TEXT_TAG
_DELIMITED_SPAN = f"{MARKER}[a-z][^{MARKER}]*"

# Common prefix lengths used to group phrases, from the innermost group to the outermost.
_PREFIX_LENGTHS = "array(16, 12, 10, 8, 6, 4, 3, 2, 1)"
# Up to this many phrases, trying each in turn is faster than grouping them.
_PHRASE_GROUPING_THRESHOLD = 8


def split_text(text: Sql, rules: Sequence[SpanRule]) -> Sql:
    """Split ``text`` into segments. Each rule scans only the text unmatched by earlier rules."""
    marked = _escape(text)
    handlers = {
        PatternRule: _delimit_matches,
        PhraseRule: _delimit_phrases,
        LayoutRule: _delimit_layouts,
    }
    for tag, rule in zip(_SPAN_TAGS[: len(rules)], rules, strict=True):
        marked = handlers[type(rule)](marked, rule, MARKER + tag)
    segments = _split_marked(marked, rules)
    for rule in rules:
        if isinstance(rule, PhraseRule) and rule.stand_for:
            segments = _respell_segments(segments, rule)
    return segments


def split_segments(segments: Sql, rules: Sequence[SpanRule]) -> Sql:
    """Apply additional rules to each plain-text segment independently."""
    subsegments = split_text("_earlier.original", rules)
    result = f"IF(_earlier.pii_type IS NULL, {subsegments}, array(_earlier))"
    return f"flatten(transform({segments}, _earlier -> {result}))"


def segment(stage: Sql, pii_type: Sql, original: Sql) -> Sql:
    """Build one element of a segments array."""
    return struct(stage=stage, pii_type=pii_type, original=original)


def plain_segment(text: Sql) -> Sql:
    """Build a segment that contains no PII."""
    return segment(literal(None), literal(None), text)


def spans(segments: Sql) -> Sql:
    """Return the segments that contain PII."""
    return f"filter({segments}, _part -> _part.pii_type IS NOT NULL)"


def plain_texts(segments: Sql) -> Sql:
    """Return the plain-text strings between the spans."""
    return f"filter({segments}, _part -> _part.pii_type IS NULL).original"


def span_texts(text: Sql, rule: SpanRule) -> Sql:
    """Return the matches of a single rule in ``text``."""
    return f"{spans(split_text(text, [rule]))}.original"


def span_count(segments: Sql, pii_type: str | None = None) -> Sql:
    """Count the spans, optionally filtered by PII type. Null input returns 0."""
    type_condition = "IS NOT NULL" if pii_type is None else f"= {literal(pii_type)}"
    return f"coalesce(array_size(filter({segments}, _part -> _part.pii_type {type_condition})), 0)"


def changes_value(segments: Sql, value: Sql) -> Sql:
    """Check whether writing the segments changes ``value``, through replacement or trimming."""
    concatenated = f"array_join({segments}.original, '')"
    return f"({span_count(segments)} > 0 OR {concatenated} IS DISTINCT FROM {value})"


def masked(segments: Sql) -> Sql:
    """Return the text with each span masked by its type in brackets, such as ``[EMAIL]``."""
    masked_segment = mask("_part.pii_type", "_part.original")
    return f"array_join(transform({segments}, _part -> {masked_segment}), '')"


def mask(pii_type: Sql, text: Sql) -> Sql:
    """Mask a single segment with its type label, leaving plain text unchanged."""
    branches = " ".join(
        f"WHEN '{type_name}' THEN '[{type_name.upper()}]'" for type_name in PII_TYPES
    )
    label = f"CASE {pii_type} {branches} ELSE concat('[', upper({pii_type}), ']') END"
    return f"IF({pii_type} IS NULL, {text}, {label})"


def located_spans(segments: Sql) -> Sql:
    """Return the spans with ``start_pos`` and exclusive ``end_pos``, in zero-based code points."""
    end_offsets = prefix_sums(f"transform({segments}, _part -> length(_part.original))")
    with_offsets = _with_fields(
        "_part", start_pos="_end - length(_part.original)", end_pos="_end"
    )
    return spans(
        f"zip_with({segments}, {end_offsets}, (_part, _end) -> {with_offsets})"
    )


def replacements(segments: Sql, outputs: Sql) -> Sql:
    """Return the spans, each with its ``pseudonym`` from ``outputs``."""
    with_pseudonym = _with_fields("_part", pseudonym="_new")
    return spans(f"zip_with({segments}, {outputs}, (_part, _new) -> {with_pseudonym})")


def _with_fields(segment_expr: Sql, **fields: Sql) -> Sql:
    base_fields = {
        name: f"{segment_expr}.{name}" for name in ("stage", "pii_type", "original")
    }
    return struct(**base_fields, **fields)


def _respell_segments(segments: Sql, rule: PhraseRule) -> Sql:
    index = f"int(array_position({rule.stand_for}.phrase, _part.original)) - 1"
    canonical_segment = segment(
        "_part.stage", "_part.pii_type", f"get({rule.stand_for}, {index}).name"
    )
    result = f"IF(_part.stage = {literal(rule.stage)}, {canonical_segment}, _part)"
    return f"transform({segments}, _part -> {result})"


def _split_marked(marked: Sql, rules: Sequence[SpanRule]) -> Sql:
    rule_index = f"ascii(_piece) - {ord(_SPAN_TAGS[0])}"
    segment_expr = segment(
        stage=f"get({string_array(rule.stage for rule in rules)}, {rule_index})",
        pii_type=f"get({string_array(rule.pii_type for rule in rules)}, {rule_index})",
        original=f"substr({_unescape('_piece')}, 2)",
    )
    tokens = f"split(concat({literal(_PLAIN_TEXT_TAG)}, {marked}), {literal(MARKER)})"
    return f"transform({tokens}, _piece -> {segment_expr})"


def _delimit_matches(marked: Sql, rule: PatternRule, opening: str) -> Sql:
    def apply_rule(text: Sql) -> Sql:
        delimited = _insert_delimiters(
            text, literal(rule.filler), literal(rule.pattern), opening
        )
        if rule.set_aside is None:
            return delimited
        excluded_prefix = f"({opening})({rule.set_aside})"
        rejected_match = f"{opening}([^{MARKER}]*){re.escape(_CLOSING_DELIMITER)}"
        return replace_matches(
            delimited, f"{excluded_prefix}|{rejected_match}", "$2$1$3"
        )

    if rule.needs is None:
        return apply_rule(marked)
    could_match = f"contains(_text, {literal(rule.needs)})"
    return let("_text", marked, f"IF({could_match}, {apply_rule('_text')}, _text)")


def _delimit_phrases(marked: Sql, rule: PhraseRule, opening: str) -> Sql:
    # Sort in descending order so that a phrase is tried before its own prefixes.
    alternation = let(
        "_sorted", f"sort_array({rule.phrases}, false)", _build_alternation("_sorted")
    )
    first_chars = (
        f"array_distinct(transform({rule.phrases}, _phrase -> left(_phrase, 1)))"
    )
    delimited = _insert_delimiters(
        "_text",
        _wrap(f"[^{MARKER}", f"array_join({first_chars}, '')", "]+"),
        _wrap(f"{rule.edges[0]}(?:", alternation, f"){rule.edges[1]}"),
        opening,
    )
    return let(
        "_text", marked, f"IF(array_size({rule.phrases}) > 0, {delimited}, _text)"
    )


def _delimit_layouts(marked: Sql, rule: LayoutRule, opening: str) -> Sql:
    def to_regex(layout: Sql) -> Sql:
        return _replace(_escape_regex(layout), "9", r"\d")

    if isinstance(rule.layouts, tuple):
        # Without a lambda, Spark constant-folds the pattern and compiles it once.
        longest_first = sorted(rule.layouts, key=len, reverse=True)
        patterns = (
            f"array({', '.join(to_regex(literal(layout)) for layout in longest_first)})"
        )
        first_chars = literal("".join(sorted({layout[0] for layout in rule.layouts})))
    else:
        length_comparator = "(_one, _other) -> length(_other) - length(_one)"
        longest_first = f"array_sort({rule.layouts}, {length_comparator})"
        patterns = f"transform({longest_first}, _layout -> {to_regex('_layout')})"
        first_chars = (
            f"array_join(transform({rule.layouts}, _layout -> left(_layout, 1)), '')"
        )
    delimited = _insert_delimiters(
        "_text",
        _wrap(f"[^{MARKER}", to_regex(first_chars), "]+"),
        _wrap(r"(?<!\d)(?:", f"array_join({patterns}, '|')", r")(?!\d)"),
        opening,
    )
    return let("_text", marked, f"IF({first_chars} != '', {delimited}, _text)")


def _build_alternation(phrases: Sql) -> Sql:
    """Build a regex alternation that tries the sorted ``phrases`` in order.

    Adjacent phrases with a common prefix are grouped behind a lookahead for that prefix, and the
    groups nest like a trie. Even with thousands of names, only a few are tried at each word.
    """

    def shares_prefix(neighbor_index: Sql) -> Sql:
        return f"int(left(get({phrases}, {neighbor_index}), _length) <=> left(_phrase, _length))"

    prefix_lengths = f"IF(array_size({phrases}) > {_PHRASE_GROUPING_THRESHOLD}, {_PREFIX_LENGTHS}, array())"
    grouped = f"""aggregate({prefix_lengths}, {_escape_regex("_phrase")}, (_inner, _length) ->
        CASE {shares_prefix("_place + 1")} - {shares_prefix("_place - 1")}
        WHEN 1 THEN concat('(?=', {_escape_regex("left(_phrase, _length)")}, ')(?:', _inner)
        WHEN -1 THEN concat(_inner, ')')
        ELSE _inner END)"""
    return f"array_join(transform({phrases}, (_phrase, _place) -> {grouped}), '|')"


def _escape_regex(text: Sql) -> Sql:
    return replace_matches(_escape(text), r"\p{Punct}", r"\\$0")


def _insert_delimiters(
    marked: Sql, skip_pattern: Sql, pattern: Sql, opening: str
) -> Sql:
    """Wrap each match in delimiters, resuming the scan from the end of the previous match."""
    skipped = _wrap(r"\G((?>", skip_pattern, f"|{_DELIMITED_SPAN}|(?s:.))*?)")
    search_pattern = f"concat({skipped}, {_wrap('(', pattern, ')')})"
    return f"regexp_replace({marked}, {search_pattern}, {literal(f'$1{opening}$2{_CLOSING_DELIMITER}')})"


def _wrap(prefix: str, text: Sql, suffix: str) -> Sql:
    return f"concat({literal(prefix)}, {text}, {literal(suffix)})"


def _escape(text: Sql) -> Sql:
    """Escape markers in the input so that they are not mistaken for delimiters.

    Checking for them first is cheaper than replacing unconditionally.
    """
    needs_escaping = (
        f"contains({text}, {literal(MARKER)}) OR contains({text}, {literal(_ESCAPE)})"
    )
    escaped = _replace(
        _replace(text, _ESCAPE, _ESCAPED_ESCAPE), MARKER, _ESCAPED_MARKER
    )
    return f"IF({needs_escaping}, {escaped}, {text})"


def _unescape(text: Sql) -> Sql:
    unescaped = _replace(
        _replace(text, _ESCAPED_MARKER, MARKER), _ESCAPED_ESCAPE, _ESCAPE
    )
    return f"IF(contains({text}, {literal(_ESCAPE)}), {unescaped}, {text})"


def _replace(text: Sql, old: str, new: str) -> Sql:
    return f"replace({text}, {literal(old)}, {literal(new)})"
