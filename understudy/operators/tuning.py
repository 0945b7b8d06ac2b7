"""Grid-search and cross-validate the three vote thresholds against manually labeled columns.

The tables are read once to compute the votes. An example's predicted class depends only on which
thresholds its votes exceed, so examples that exceed the same ones are grouped. A single aggregation
then gives the errors for every threshold combination and table, and holding out a table only
requires subtracting its errors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from understudy.functions.expressions import Sql, literal, quoted
from understudy.functions.patterns import EMAIL, NAME, PHONE
from understudy.operators.cells import melt
from understudy.operators.detection import NameVote, sample_votes
from understudy.operators.frames import create_local_frame, summarize, with_sql
from understudy.operators.profiles import ALL
from understudy.operators.sampling import sample_values
from understudy.plans.rules import DEFAULT_RULES, DetectionRules
from understudy.sources.database import Tables

PERCENTS = tuple(range(10, 100, 10))

# PII types in order of precedence, each mapped to the column that counts the values in its vote.
_VOTERS = {EMAIL: "voters", PHONE: "voters", NAME: "name_voters"}
_THRESHOLD_COLUMNS = [f"{pii_type}_pct" for pii_type in _VOTERS]
_SLICE = "example slice"


def example_votes(
    tables: Tables,
    labels: Mapping[tuple[str, str], str | None],
    slice_by: Sql,
    name_vote: NameVote,
    rules: DetectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the votes and ``true_type`` of each example (a column's values in one slice of rows).

    Args:
        labels: the true PII type of each labeled string column, or None if it has none.
        slice_by: an expression, such as the row's month, that splits a column into multiple
            examples. Null counts as its own slice.
    """
    columns = {
        name: [column for table, column in labels if table == name] for name in tables
    }
    sliced_tables = {
        name: with_sql(tables[name], {_SLICE: f"string({slice_by})"}) for name in tables
    }
    cells = melt(
        sliced_tables,
        columns,
        [_SLICE],
        lambda *key: {"true_type": literal(labels[key])},
    )
    example_key = f"to_json(array(true_type, column_name, {quoted(_SLICE)}))"
    sample = sample_values(
        with_sql(cells, {"column_name": example_key}), rules.sample_size
    )
    votes = sample_votes(name_vote(sample), "is_person", rules)
    return votes.selectExpr(
        "*", "from_json(column_name, 'array<string>') AS example"
    ).selectExpr(
        "table_name",
        *(
            "example[1] AS column_name",
            "example[2] AS slice",
            "example[0] AS true_type",
        ),
        "* EXCEPT (table_name, column_name, example)",
    )


def cross_validate(
    votes: DataFrame,
    table_names: Sequence[str],
    percents: Sequence[int] = PERCENTS,
    default: DetectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Run leave-one-table-out cross-validation of the vote thresholds.

    Each ``held_out`` table is scored with the best thresholds for the other tables. Each threshold
    is taken from ``percents``, and classification uses votes only. The best combination has the
    fewest misclassified examples, with ties broken by distance from the default, then by lowest
    thresholds. Each row has ``email_pct``, ``phone_pct``, ``name_pct``, ``n_examples``, and the
    ``errors`` and ``default_errors`` on those examples. An extra ``*`` row is both tuned and scored
    on all tables.
    """
    default_percents = [getattr(default, f"{pii_type}_percent") for pii_type in _VOTERS]
    grid_values = (
        f"array({', '.join(map(str, sorted({*percents, *default_percents})))})"
    )
    max_passed_thresholds = [
        f"array_max(filter({grid_values}, _pct -> {pii_type}_hits * 100 > {voters} * _pct)) AS {pii_type}_passes"
        for pii_type, voters in _VOTERS.items()
    ]
    example_counts = summarize(
        votes, ["table_name", "true_type", *max_passed_thresholds], n="count(*)"
    )
    placeholder_rows = [(name, 0) for name in table_names]
    placeholder_df = create_local_frame(
        votes.sparkSession, placeholder_rows, "table_name string, n bigint"
    )
    grid = example_counts.unionByName(placeholder_df, allowMissingColumns=True)
    for threshold in _THRESHOLD_COLUMNS:
        grid = grid.selectExpr("*", f"explode({grid_values}) AS {threshold}")

    prediction_cases = " ".join(
        f"WHEN {pii_type}_pct <= {pii_type}_passes THEN '{pii_type}'"
        for pii_type in _VOTERS
    )
    error_counts = summarize(
        grid.selectExpr("*", f"explode(array(table_name, '{ALL}')) AS held_out"),
        ["held_out", *_THRESHOLD_COLUMNS],
        n_examples="sum(n)",
        errors=f"sum(IF(true_type <=> CASE {prediction_cases} END, 0, n))",
    )
    total_errors = f"sum(IF(held_out = '{ALL}', errors, 0)) OVER (PARTITION BY {', '.join(_THRESHOLD_COLUMNS)})"
    distance = " + ".join(
        f"abs({column} - {pct})"
        for column, pct in zip(_THRESHOLD_COLUMNS, default_percents, strict=True)
    )
    scored_df = error_counts.selectExpr(
        "*",
        f"{total_errors} - IF(held_out = '{ALL}', 0, errors) AS on_others",
        f"{distance} AS distance",
    )
    is_candidate = " AND ".join(
        f"{column} IN ({', '.join(map(str, percents))})"
        for column in _THRESHOLD_COLUMNS
    )
    sort_key = f"struct(on_others, distance, {', '.join(_THRESHOLD_COLUMNS)}, n_examples, errors)"
    return summarize(
        scored_df,
        ["held_out"],
        best=f"min(IF({is_candidate}, {sort_key}, NULL))",
        default_errors="min_by(errors, distance)",
    ).selectExpr("held_out", "best.* EXCEPT (on_others, distance)", "default_errors")


def apply_best_thresholds(
    cv_results: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DetectionRules:
    """Return a copy of ``rules`` with the thresholds ``cross_validate`` selected on all tables."""
    best = cv_results.filter(f"held_out = '{ALL}'").first()
    return replace(
        rules,
        **{f"{pii_type}_percent": best[f"{pii_type}_pct"] for pii_type in _VOTERS},
    )
