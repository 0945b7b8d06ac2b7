"""Replace and report phone numbers in free text, using layouts learned from the phone columns.

Only the ``cells`` output contains PII, as it is free text with just the phone numbers replaced::

    layouts      the learned layouts, for review and for reuse in later runs
    cells        the masked and scrubbed text of each cell, with its counts
    per_layout   span counts: total, missed by the fixed pattern, and not a known phone number
    uncovered    the positions of fixed-pattern matches that no span covers

Spans missed by the fixed pattern are the coverage that the layouts add. Spans that match no known
phone are third-party numbers or false positives, so review any layout that has many of them.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from understudy.concurrency import map_concurrently
from understudy.functions.expressions import quoted
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.operators import phone_layouts
from understudy.operators.cells import COLUMN_KEY
from understudy.operators.frames import summarize
from understudy.operators.prose import scrub
from understudy.session import prepare_session
from understudy.sources.workspace import Scratch, store

log = logging.getLogger(__name__)

LAYOUTS_FOLDER = "layouts"


@dataclass(frozen=True)
class LayoutRunResult:
    """The four output tables of a phone layout run."""

    layouts: DataFrame
    cells: DataFrame
    per_layout: DataFrame
    uncovered: DataFrame


def scrub_by_learned_layouts(
    phones: DataFrame,
    cells: DataFrame,
    row_key: Sequence[str],
    pseudonymizer: Pseudonymizer,
    output_dir: str,
    min_phones: int = 3,
) -> LayoutRunResult:
    """Learn layouts from the known ``phones`` and scrub their matches, scanning the cells once.

    Args:
        row_key: the columns that identify each cell's source row.
        min_phones: the minimum number of distinct phone numbers that must share a layout.
    """
    spark = cells.sparkSession
    cell_key = [*COLUMN_KEY, *map(quoted, row_key)]
    prepare_session(spark)
    layout_expr = f"{phone_layouts.to_layout('original')} AS layout"
    with Scratch(spark) as scratch:
        phones = scratch.stage(phones)
        learned_layouts = phone_layouts.learn_layouts(phones, min_phones)
        layouts = store(learned_layouts, f"{output_dir}/{LAYOUTS_FOLDER}")
        layout_matches = phone_layouts.find_layouts(cells, layouts, row_key)
        scrubbed = scratch.stage(
            scrub(
                phone_layouts.compare_with_fixed_pattern(layout_matches), pseudonymizer
            ).selectExpr(
                *cell_key,
                "monotonically_increasing_id() AS cell_no",
                *("n_spans", "masked", "scrubbed", "spans", "matches"),
            )
        )
        spans = scrubbed.selectExpr("cell_no", "inline(spans)")
        spans = scratch.stage(
            phone_layouts.flag_known_phones(spans, "original", phones)
        )

        count_exprs = {
            "n_beyond": "count_if(NOT is_covered)",
            "n_on_file": "count_if(is_on_file)",
        }
        with_counts = scrubbed.join(
            summarize(spans, ["cell_no"], **count_exprs), "cell_no", "left"
        )
        per_layout = summarize(
            spans,
            [layout_expr],
            n_spans="count(*)",
            n_beyond=count_exprs["n_beyond"],
            n_not_on_file="count_if(NOT is_on_file)",
        )
        uncovered = scrubbed.selectExpr(*cell_key, "inline(matches)").filter(
            "NOT is_covered"
        )
        outputs = {
            "cells": with_counts.selectExpr(
                *(*cell_key, "n_spans"),
                *(f"int(coalesce({name}, 0)) AS {name}" for name in count_exprs),
                *("masked", "scrubbed"),
            ),
            "per_layout": layouts.join(per_layout, "layout", "left").fillna(0),
            "uncovered": uncovered.selectExpr(
                *cell_key, "start_pos", "end_pos", layout_expr
            ),
        }
        stored = map_concurrently(
            spark, outputs, lambda name: store(outputs[name], f"{output_dir}/{name}")
        )
    log.info("the learned phone layouts and their report are in %s", output_dir)
    return LayoutRunResult(layouts, **stored)
