"""Reports on a run's replacements. Unless noted, ``cells`` comes from ``Anonymizer.cells``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from understudy.functions import segments
from understudy.functions.characters import trim_and_lower
from understudy.functions.expressions import literal, quoted
from understudy.functions.patterns import (
    CAPITALIZED_RUN_RULE,
    EMAIL,
    EMAIL_RULE,
    NAME,
    NEW_NAME_RULE,
    PHONE,
    PII_TYPES,
)
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.functions.routing import KEPT
from understudy.functions.values import (
    ROW_PII_TYPE,
    dispatch_by_type,
    starts_with_stop_word,
)
from understudy.operators.cells import COLUMN_KEY, column_frame
from understudy.operators.frames import (
    create_local_frame,
    repartition_small_input,
    summarize,
    union_all,
)
from understudy.operators.profiles import ALL
from understudy.operators.prose import explode_spans
from understudy.plans.treatments import Plan
from understudy.sources.lexicon import Lexicon

ORIGINAL_KEY = ["pii_type", "original"]

_SAMPLE_SIZES = {NAME: 5, EMAIL: 3, PHONE: 3}


def pad_pii_types(df: DataFrame) -> DataFrame:
    """Add a row of nulls for each ``pii_type`` so that per-type counts include zeros."""
    types_df = create_local_frame(df.sparkSession, zip(PII_TYPES), "pii_type string")
    return df.unionByName(types_df, allowMissingColumns=True)


def with_pseudonym(originals: DataFrame, pseudonymizer: Pseudonymizer) -> DataFrame:
    """Add a ``pseudonym`` column derived from ``pii_type`` and ``original``."""
    return originals.selectExpr(
        "*", f"{pseudonymizer.pseudonym(ROW_PII_TYPE, 'original')} AS pseudonym"
    )


def mapping(cells: DataFrame, pseudonymizer: Pseudonymizer) -> DataFrame:
    """Return each replaced value with its pseudonym, occurrence count and table count.

    The result can reverse the anonymization, so store it separately from the data.
    """
    originals = summarize(
        explode_spans(cells, ["table_name"]),
        ORIGINAL_KEY,
        occurrences="count(*)",
        n_tables="int(count(DISTINCT table_name))",
    )
    return with_pseudonym(originals, pseudonymizer)


def summarize_replacements(cells: DataFrame) -> DataFrame:
    """Count distinct originals (whole-cell vs. free-text only) and replacements per PII type."""
    per_original = summarize(
        explode_spans(cells, []),
        ORIGINAL_KEY,
        occurrences="count(*)",
        in_cell=f"bool_or(stage = '{segments.WHOLE_CELL_STAGE}')",
    )
    return summarize(
        pad_pii_types(per_original),
        ["pii_type"],
        originals="count(in_cell)",
        in_cells="count_if(in_cell)",
        prose_only="count_if(NOT in_cell)",
        occurrences="coalesce(sum(occurrences), 0)",
    )


def first_seen(cells: DataFrame, time_column: str) -> DataFrame:
    """Return each replaced value with the earliest ``time_column`` of the rows containing it."""
    spans = explode_spans(cells, [time_column])
    return summarize(spans, ORIGINAL_KEY, first_seen=f"min({quoted(time_column)})")


def get_earliest_mappings(
    cells: DataFrame,
    pseudonymizer: Pseudonymizer,
    time_column: str,
    show_originals: bool = False,
) -> DataFrame:
    """Return the earliest five names, three emails and three phones for a spot check.

    The ``original`` column is null unless ``show_originals`` is set.
    """
    originals = first_seen(cells, time_column)
    rank = "row_number() OVER (PARTITION BY pii_type ORDER BY first_seen NULLS LAST, original)"
    type_limit = dispatch_by_type(
        ROW_PII_TYPE, {pii_type: str(size) for pii_type, size in _SAMPLE_SIZES.items()}
    )
    # The constant bound lets each task keep only its local top rows before the shuffle.
    earliest_df = originals.selectExpr("*", f"{rank} AS sample_rank").filter(
        f"sample_rank <= {max(_SAMPLE_SIZES.values())} AND sample_rank <= {type_limit}"
    )
    return with_pseudonym(earliest_df, pseudonymizer).selectExpr(
        "pii_type",
        "sample_rank",
        f"IF({show_originals}, original, NULL) AS original",
        "first_seen",
        "pseudonym",
    )


def findings(cells: DataFrame) -> DataFrame:
    """Select each cell's ``route``, ``is_changed`` flag and ``segments`` filtered to spans.

    The result is narrow enough to materialize, so several reports can share one search.
    """
    return cells.selectExpr(
        *COLUMN_KEY,
        "route",
        f"{segments.changes_value('segments', 'value')} AS is_changed",
        f"{segments.spans('segments')} AS segments",
    )


def pass_report(cells: DataFrame, plan: Plan) -> DataFrame:
    """Count the ``findings`` each pass handled and changed per column, with totals under ``*``."""
    has_span = f"{segments.span_count('segments')} > 0"
    metrics = {
        "pass1_cells": "count(route)",
        "pass2_changed": f"count_if(coalesce(route = '{KEPT}', true) AND {has_span})",
        "changed_cells": "count_if(is_changed)",
    }
    return (
        summarize(cells, COLUMN_KEY, **metrics)
        .unionByName(
            column_frame(cells.sparkSession, plan.columns()), allowMissingColumns=True
        )
        .fillna(0)
        .rollup(*COLUMN_KEY)
        .sum(*metrics)
        .toDF(*COLUMN_KEY, *metrics)
        .fillna(ALL)
    )


def count_email_occurrences(
    email_columns: Mapping[str, DataFrame], texts: DataFrame
) -> DataFrame:
    """For each address in the first of ``email_columns``, count its occurrences in every input.

    Args:
        email_columns: raw cells of email columns, keyed by the name of the output count column.
        texts: raw free-text cells, used to count ``mentions`` and the ``mention_cells`` that
            contain them.
    """
    has_address = "contains(value, '@')"
    column_occurrences = [
        cells.filter(has_address).selectExpr(
            f"{trim_and_lower('value')} AS address", f"{literal(name)} AS counter"
        )
        for name, cells in email_columns.items()
    ]
    extracted_emails = (
        f"transform({segments.span_texts('value', EMAIL_RULE)}, hit -> lower(hit))"
    )
    text_occurrences = (
        repartition_small_input(texts.filter(has_address))
        .selectExpr(f"{extracted_emails} AS found")
        .selectExpr(
            "stack(2, 'mentions', found, 'mention_cells', array_distinct(found))"
        )
        .toDF("counter", "found")
        .selectExpr("explode(found) AS address", "counter")
    )
    counters = [*email_columns, "mentions", "mention_cells"]
    count_exprs = {name: f"count_if(counter = {literal(name)})" for name in counters}
    return summarize(
        union_all([*column_occurrences, text_occurrences]), ["address"], **count_exprs
    ).filter(f"{counters[0]} > 0")


def capitalized_runs(df: DataFrame, text_column: str) -> DataFrame:
    """Count each distinct run of capitalized words and flag those that start with a stop word."""
    matches = segments.span_texts(quoted(text_column), CAPITALIZED_RUN_RULE)
    runs = repartition_small_input(df).selectExpr(f"explode({matches}) AS run")
    return summarize(
        runs, ["run"], occurrences="count(*)", rejected=starts_with_stop_word("run")
    )


def frequent_new_names(
    segmented_df: DataFrame, row_key: Sequence[str], lexicon: Lexicon, top_n: int = 100
) -> DataFrame:
    """Return the phrases detected as new names in the most rows, as stop word candidates."""
    phrase_counts = summarize(
        explode_spans(segmented_df, row_key).filter(f"stage = '{NEW_NAME_RULE.stage}'"),
        ["original AS span_text"],
        n_rows=f"count(DISTINCT {', '.join(map(quoted, row_key))})",
        occurrences="count(*)",
    )
    top_phrases = phrase_counts.orderBy(
        "n_rows", "span_text", ascending=[False, True]
    ).limit(top_n)
    return top_phrases.selectExpr(
        "row_number() OVER (ORDER BY n_rows DESC, span_text) AS phrase_rank",
        "*",
        f"{lexicon.has_given_name('span_text')} AS has_given_name",
    )
