"""Learn phone number layouts from phone columns and find matching numbers in free text.

A layout masks each digit 0-9 as 9 and keeps every other character: ``+9 (999) 999-9999``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from understudy.functions import segments
from understudy.functions.characters import trim
from understudy.functions.expressions import Sql, let, quoted
from understudy.functions.patterns import PHONE, PHONE_RULE, LayoutRule
from understudy.functions.values import has_phone_length
from understudy.operators.cells import melt
from understudy.operators.frames import lookup_join, repartition_small_input, summarize
from understudy.operators.persons import normalize_phone
from understudy.operators.phrases import PhraseIndex
from understudy.plans.treatments import Plan
from understudy.sources.database import Tables

STAGE = "learned_phone"

# Layouts are inlined in the query plan up to this total length. Larger sets are matched by a join.
MOST_LAYOUT_CHARACTERS = 20_000


def to_layout(text: Sql) -> Sql:
    """Replace every digit in the text with 9."""
    return f"translate({text}, '012345678', '999999999')"


def phones_on_file(tables: Tables, plan: Plan) -> DataFrame:
    """Return the distinct trimmed ``phone`` values from the plan's phone columns."""
    cells = melt(tables, plan.columns(lambda treatment: treatment.pii_type == PHONE))
    return cells.selectExpr(f"{trim('value')} AS phone").distinct()


def flag_known_phones(df: DataFrame, number: Sql, phones: DataFrame) -> DataFrame:
    """Add ``is_on_file``: whether the last nine digits of ``number`` match a known phone number."""
    known = phones.selectExpr(
        f"{normalize_phone('phone')} AS _digits", "true AS is_on_file"
    )
    keyed = df.selectExpr("*", f"{normalize_phone(number)} AS _digits")
    joined = lookup_join(keyed, known.distinct(), ["_digits"], "left")
    return joined.drop("_digits").fillna(False, ["is_on_file"])


def learn_layouts(phones: DataFrame, least_phones: int = 3) -> DataFrame:
    """Return each ``layout`` of eight or more digits whose ``n_phones`` reaches ``least_phones``."""
    layouts = summarize(
        phones, [f"{to_layout('phone')} AS layout"], n_phones="count(*)"
    )
    return layouts.filter(
        f"n_phones >= {least_phones:d} AND {has_phone_length('layout', '9')}"
    )


def collect_layouts_if_small(layouts: DataFrame) -> tuple[str, ...] | None:
    """Collect materialized layouts, or return None if they are too large to inline in a plan."""
    if (
        layouts.selectExpr("sum(length(layout))").first()[0] or 0
    ) > MOST_LAYOUT_CHARACTERS:
        return None
    return tuple(sorted(row["layout"] for row in layouts.collect()))


def find_layouts(
    cells: DataFrame, layouts: DataFrame, row_key: Sequence[str] = ()
) -> DataFrame:
    """Split each ``value`` into ``segments``, marking spans that match any of the layouts.

    Any number of layouts is supported. Matching is leftmost-longest, and a span cannot have a digit
    directly before or after it.
    """
    df = repartition_small_input(cells)
    candidates = collect_layouts_if_small(layouts)
    if candidates is None:
        cell_key = f"xxhash64({', '.join(['value', *map(quoted, row_key)])}) AS _cell"
        index = PhraseIndex(layouts.selectExpr("layout AS phrase"), word_character="9")
        matches = index.search(df.selectExpr(cell_key, f"{to_layout('value')} AS text"))
        cell_layouts = summarize(
            matches, ["_cell"], _layouts="sort_array(collect_set(phrase))"
        )
        df = lookup_join(
            cells.selectExpr("*", cell_key), cell_layouts, ["_cell"], "left"
        )
        candidates = "_layouts"
    segments_expr = segments.split_text("value", [LayoutRule(STAGE, PHONE, candidates)])
    return df.selectExpr(*map(quoted, cells.columns), f"{segments_expr} AS segments")


def compare_with_fixed_pattern(segmented: DataFrame) -> DataFrame:
    """Add arrays of the detected ``spans`` and the fixed phone pattern's ``matches``.

    Each element has ``is_covered``: whether an element of the other array fully contains it.
    """
    fixed = segmented.selectExpr(
        "*", f"{segments.split_text('value', [PHONE_RULE])} AS _fixed"
    )
    return fixed.selectExpr(
        "* EXCEPT (_fixed)",
        f"{_flag_covered_spans('segments', '_fixed')} AS spans",
        f"{_flag_covered_spans('_fixed', 'segments')} AS matches",
    )


def _flag_covered_spans(source: Sql, reference: Sql) -> Sql:
    # The mask has one byte per character, with "+" where the character continues a reference span.
    length = "length(_other.original)"
    segment_mask = (
        f"IF(_other.pii_type IS NULL, repeat('-', {length}), rpad('-', {length}, '+'))"
    )
    mask = f"binary(array_join(transform({reference}, _other -> {segment_mask}), ''))"
    after_start = (
        "substr(_mask, _span.start_pos + 2, _span.end_pos - _span.start_pos - 1)"
    )
    flagged_span = f"""struct(_span.original, _span.start_pos, _span.end_pos,
                        NOT contains(string({after_start}), '-') AS is_covered)"""
    spans = let(
        "_mask",
        mask,
        f"transform({segments.located_spans(source)}, _span -> {flagged_span})",
    )
    return f"IF({segments.span_count(source)} = 0, array(), {spans})"
