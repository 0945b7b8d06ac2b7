"""Count the values that a run replaces or would replace, without writing output tables."""

from pyspark.sql import DataFrame

from understudy.jobs.settings import Settings
from understudy.operators import reports
from understudy.operators.cells import melt_with_plan
from understudy.plans.treatments import Plan
from understudy.sources.database import Database
from understudy.sources.workspace import Scratch


def report_replacements(
    source: Database, settings: Settings, plan: Plan | None = None
) -> dict:
    """Count distinct ``originals`` per PII type and ``cells`` per column in a single scan.

    Pass the ``plan`` of an earlier run to skip column classification. The result contains no
    PII values.
    """
    if plan is None:
        plan = settings.plan(source)
    effective_plan = settings.passes.part_of(plan)
    key = [source.key] if all(map(source.row_key, source.tables)) else []
    cells = settings.anonymizer(source, plan).cells(
        melt_with_plan(source.tables, effective_plan, key), key
    )
    with Scratch(source.spark) as scratch:
        findings = scratch.stage(reports.findings(cells))
        return {
            "originals": _collect_sorted_records(
                reports.summarize_replacements(findings)
            ),
            "cells": _collect_sorted_records(
                reports.pass_report(findings, effective_plan)
            ),
        }


def _collect_sorted_records(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in sorted(df.collect())]
