"""Mergeable column summaries that hold everything PII detection needs.

A column's sample consists of the distinct values with the lowest digests, and any digest in the
overall sample is also in the sample of every subset that contains it. A summary is therefore a
bottom-k sketch (Cohen and Kaplan, 2007) of those digests and their votes. It stores no raw values,
and its size is bounded regardless of row count. Merging is order-independent and idempotent, and
yields exactly the summary of the combined rows.
"""

from pyspark.sql import DataFrame

from understudy.operators.cells import COLUMN_KEY, COLUMN_KEY_SCHEMA, beside
from understudy.operators.detection import (
    NameVote,
    count_votes,
    classify_votes,
    select_detection_cells,
    with_pattern_votes,
)
from understudy.operators.frames import (
    create_local_frame,
    string_columns,
    summarize,
    union_all,
)
from understudy.operators.nested import StringPaths
from understudy.operators.sampling import DIGEST, top_n_per_column, sample_values
from understudy.operators.variants import collect_paths, has_variants, variant_cells
from understudy.plans.rules import DetectionRules
from understudy.sources.database import Tables
from understudy.sources.workspace import Scratch

_VOTES = ("votes_email", "votes_phone", "is_person")
_COUNTS = {
    "sampled": "voters",
    **{name: name for name in ("email_hits", "phone_hits", "name_hits")},
}


def summarize_columns(
    cells: DataFrame, name_vote: NameVote, rules: DetectionRules
) -> DataFrame:
    """Return the ``digest`` and votes for each sampled value in every column."""
    sample_votes = with_pattern_votes(
        name_vote(sample_values(cells, rules.sample_size))
    )
    return sample_votes.selectExpr(
        *COLUMN_KEY, f"unhex({DIGEST}) AS digest", *_VOTES, "sample_rank"
    )


def merge_summaries(summaries: list[DataFrame], rules: DetectionRules) -> DataFrame:
    """Merge summaries into a single summary of all their source rows."""
    vote_aggs = {vote: f"bool_or({vote})" for vote in _VOTES}
    merged = summarize(union_all(summaries), [*COLUMN_KEY, "digest"], **vote_aggs)
    return top_n_per_column(merged, "digest", rules.sample_size)


def extract_cells_and_columns(
    tables: Tables, rules: DetectionRules, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the cells to summarize and a DataFrame of column metadata.

    The metadata lists every column and string path with its ``last_key`` and ``is_string``. Keys
    inside VARIANT values are not collapsed, because later rows could invalidate that decision.
    """
    cells = select_detection_cells(tables, rules)
    column_rows = []
    if has_variants(tables):
        variant_df = scratch.stage(variant_cells(tables))
        shortest_key = "min_by(last_key, struct(length(last_key), last_key))"
        column_rows += [
            (*row, True)
            for row in collect_paths(
                summarize(variant_df, COLUMN_KEY, key=shortest_key)
            )
        ]
        cells = cells.unionByName(variant_df.select(cells.columns))
    for name, table in tables.items():
        string_cols, nested_paths = string_columns(table), StringPaths.nested_in(
            table.schema
        )
        column_rows += [
            (name, column, column, column in string_cols) for column in table.columns
        ]
        column_rows += [
            (name, path, key, True) for path, key in nested_paths.last_keys.items()
        ]
    schema = f"{COLUMN_KEY_SCHEMA}, last_key string, is_string boolean"
    return cells, create_local_frame(cells.sparkSession, column_rows, schema)


def classify_from_summary(
    summary: DataFrame, columns_df: DataFrame, rules: DetectionRules
) -> DataFrame:
    """Classify each column, adding ``pii_type``, ``reason``, ``sampled`` and per-vote hit counts.

    Counts are 0 for string columns with no values, and null for non-string columns.
    """
    vote_counts = count_votes(
        summary, "is_person", f"sample_rank <= {rules.name_voters}"
    )
    classified = classify_votes(
        beside(vote_counts, columns_df), rules, name_column="last_key"
    )
    count_exprs = (
        f"IF(is_string, int(coalesce({column}, 0)), NULL) AS {alias}"
        for alias, column in _COUNTS.items()
    )
    return beside(columns_df, classified.drop("last_key", "is_string")).selectExpr(
        *columns_df.columns, "pii_type", "reason", *count_exprs
    )
