"""Tune the vote thresholds on a site's labeled columns and save them for later detection runs."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from understudy.functions.expressions import Sql
from understudy.operators.detection import NameVote
from understudy.operators.frames import materialize
from understudy.operators.tuning import (
    apply_best_thresholds,
    cross_validate,
    example_votes,
)
from understudy.plans.rules import DEFAULT_RULES, DetectionRules
from understudy.sources.database import Tables
from understudy.sources.workspace import store

log = logging.getLogger(__name__)


def tune_thresholds(
    tables: Tables,
    true_classes: Mapping[tuple[str, str], str | None],
    slice_by: Sql,
    name_vote: NameVote,
    output_dir: str,
    rules: DetectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Cross-validate the thresholds, save the best to ``rules.json`` and return the results.

    The ``example_votes``, which contain no source values, are also written to ``output_dir`` so
    that other thresholds can be evaluated later.
    """
    labeled_tables = {
        name: tables[name] for name in sorted({table for table, _ in true_classes})
    }
    votes = example_votes(labeled_tables, true_classes, slice_by, name_vote, rules)
    votes = store(votes, f"{output_dir}/votes")
    cv_results = materialize(cross_validate(votes, list(labeled_tables), default=rules))
    apply_best_thresholds(cv_results, rules).save(
        votes.sparkSession, path := f"{output_dir}/rules.json"
    )
    log.info("saved the best thresholds in %s", path)
    return cv_results
