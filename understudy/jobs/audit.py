"""Audit a completed run and write the findings alongside its report."""

from understudy.jobs.database import load_published_plan, state_folder
from understudy.jobs.settings import Settings
from understudy.jobs.unique_register import UniquePseudonymRegistry
from understudy.operators import audits, reports
from understudy.operators.cells import (
    COLUMN_KEY,
    Columns,
    all_string_paths,
    melt_with_plan,
)
from understudy.operators.frames import summarize
from understudy.operators.json_columns import get_planned_json_columns
from understudy.operators.variants import all_variant_paths
from understudy.plans.treatments import Plan
from understudy.sources.database import Database, Tables
from understudy.sources.files import ScratchFolder
from understudy.sources.parquet import ParquetFolder
from understudy.sources.workspace import Scratch, store


def audit_run(source: Database, target: str, settings: Settings) -> dict:
    """Audit the output that ``anonymize_database`` published to ``target`` with the same settings.

    Raises if anything other than PII changed. Otherwise returns a PII-free summary: ``collisions``
    per type, ``leaks`` per column, and the folder containing the individual leak records. If the
    run used a registry, collisions are computed over all of its entries.
    """
    spark = source.spark
    plan = load_published_plan(source.spark, target, settings)
    output_tables = ParquetFolder(spark, target).tables(source.tables)
    audits.require_only_planned_changes(
        audits.compare_tables(source, output_tables), plan
    )

    row_key = source.common_key
    string_paths = _columns_to_audit(source.tables, plan)
    folder = ScratchFolder(spark, state_folder(target), "audit")
    with Scratch(spark) as scratch:
        cells_df = melt_with_plan(
            source.tables, settings.passes.part_of(plan), row_key, string_paths
        )
        anonymized_df = settings.anonymizer(source, plan).cells(cells_df, row_key)
        segments = audits.stage_segments(anonymized_df, row_key, scratch)
        leaks_df = store(
            audits.leaks(segments, row_key, scratch), f"{folder.path}/leaks"
        )
        mapping_df = reports.mapping(segments, settings.pseudonyms)
        if registry_path := folder.read_json(
            f"{state_folder(target)}/settings.json"
        ).get("register"):
            mapping_df = UniquePseudonymRegistry(spark, registry_path, settings).read()
        collisions = audits.collisions(mapping_df).collect()
    leak_counts = summarize(
        leaks_df, [*COLUMN_KEY, "pii_type"], findings="count(*)"
    ).collect()
    findings = {
        "collisions": [row.asDict() for row in sorted(collisions)],
        "leaks": [row.asDict() for row in sorted(leak_counts)],
        "folder": folder.path,
    }
    folder.write_json(f"{folder.path}/findings.json", findings)
    return findings


def _columns_to_audit(tables: Tables, plan: Plan) -> Columns:
    """Return all string columns and paths, expanding parsed JSON columns to their nested paths."""
    variant_paths = all_variant_paths(tables, plan)
    json_columns = get_planned_json_columns(tables, plan)
    return {
        name: [path for path in paths if (name, path) not in json_columns]
        + variant_paths[name]
        for name, paths in all_string_paths(tables).items()
    }
