"""Anonymize the PII of selected people only, leaving all other values unchanged."""

from pyspark.sql import DataFrame

from understudy.functions import segments
from understudy.functions.characters import trim_and_lower
from understudy.functions.expressions import Sql, let
from understudy.functions.patterns import EMAIL, NAME, PHONE
from understudy.functions.routing import REPLACED
from understudy.functions.values import ROW_PII_TYPE, PiiType, dispatch_by_type
from understudy.operators.frames import lookup_join, summarize
from understudy.operators.joining import ROW_JOIN_KEY, JoiningAnonymizer
from understudy.operators.persons import normalize_email, normalize_phone
from understudy.operators.rewriting import Anonymizer


def normalize_term(pii_type: PiiType, value: Sql) -> Sql:
    """Normalize a name, email or phone number to its canonical form; null for anything else."""
    normalized_by_type = {
        NAME: trim_and_lower(value),
        EMAIL: normalize_email(value),
        PHONE: normalize_phone(value),
    }
    return dispatch_by_type(pii_type, normalized_by_type)


class SelectiveAnonymizer(JoiningAnonymizer):
    """Applies the replacements of ``anonymizer`` only to values that match the given terms.

    Only rows with a match are searched again and rewritten. All other text is preserved exactly.

    Args:
        terms: a DataFrame of any size with ``pii_type`` and ``term`` columns, where ``term`` is the
            output of ``normalize_term``.
    """

    def __init__(self, anonymizer: Anonymizer, terms: DataFrame):
        super().__init__(anonymizer)
        self._terms = terms

    def _per_row(self, originals: DataFrame) -> DataFrame:
        normalized_df = originals.selectExpr(
            "*", f"{normalize_term(ROW_PII_TYPE, 'original')} AS term"
        )
        return summarize(
            lookup_join(normalized_df, self._terms, ["pii_type", "term"], "left_semi"),
            ROW_JOIN_KEY,
            _chosen="sort_array(collect_set(concat(pii_type, ':', original)))",
        )

    def _segments(
        self, value: Sql, pii_type: PiiType | None, is_text: bool, route: Sql
    ) -> Sql:
        is_selected = (
            "array_contains(_chosen, concat(_part.pii_type, ':', _part.original))"
        )
        span_or_plain = (
            f"IF({is_selected}, _part, {segments.plain_segment('_part.original')})"
        )
        segments_expr = f"transform({super()._segments(value, pii_type, is_text, route)}, _part -> {span_or_plain})"

        # Routing may have trimmed the cell before the free-text search, so restore the whitespace.
        start = f"instr({value}, array_join(_kept.original, ''))"
        end = f"{start} + length(array_join(_kept.original, ''))"
        prefix = segments.plain_segment(f"left({value}, {start} - 1)")
        suffix = segments.plain_segment(f"substr({value}, {end})")
        padded = f"concat(array({prefix}), _kept, array({suffix}))"

        unchanged = f"array({segments.plain_segment(value)})"
        result_expr = f"""CASE WHEN {segments.span_count("_kept")} = 0 THEN {unchanged}
                          WHEN {route} = '{REPLACED}' THEN _kept ELSE {padded} END"""
        return f"""CASE WHEN {value} IS NULL THEN NULL
                        WHEN _chosen IS NULL THEN {unchanged}
                        ELSE {let("_kept", segments_expr, result_expr)} END"""
