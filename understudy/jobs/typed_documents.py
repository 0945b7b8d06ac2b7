"""Anonymize nested documents while preserving their schema."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from understudy.functions import segments
from understudy.functions.expressions import Sql, let, quoted, struct
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.jobs.settings import Settings
from understudy.operators.frames import repartition_small_input
from understudy.operators.nested import StringPaths
from understudy.operators.prose import SpanFinder, names_on_file
from understudy.plans.rules import PROSE_LENGTH
from understudy.plans.treatments import ColumnTreatments
from understudy.sources.database import Database
from understudy.sources.workspace import store

_SCRUBBED_SCHEMA = "struct<n_spans: int, masked: string, scrubbed: string>"


def anonymize_typed_documents(
    documents: DataFrame,
    table_name: str,
    target: str,
    settings: Settings,
    key: Sequence[str] = (),
) -> ColumnTreatments:
    """Classify and anonymize the string paths of one table, and return the treatments by path.

    ``table_name`` identifies the table in the policy.
    """
    database = Database({table_name: documents})
    plan = settings.plan(database)
    treatments = settings.passes.part_of(plan).for_table(table_name)
    settings.anonymizer(database, plan).table(documents, treatments, key).write.parquet(
        target
    )
    return treatments


def replace_fields(
    documents: DataFrame,
    pii_types: Mapping[str, str],
    pseudonymizer: Pseudonymizer,
    target: str,
) -> DataFrame:
    """Pseudonymize each path according to its PII type, then write and return the documents."""
    rewrites = {
        path: partial(pseudonymizer.cell, pii_type)
        for path, pii_type in pii_types.items()
    }
    return store(
        StringPaths(documents.schema).rewrite(
            repartition_small_input(documents), rewrites
        ),
        target,
    )


def scrub_prose_fields(
    documents: DataFrame,
    key: Sequence[str],
    name_paths: Sequence[str],
    pseudonymizer: Pseudonymizer,
    target: str,
) -> DataFrame:
    """Scrub every path with at least one long string and write the documents to ``target``.

    The strings at ``name_paths`` are used as known names. Returns each scrubbed string with its
    ``key``, ``pointer``, ``n_spans`` and ``masked`` form, read from a review copy stored next to
    the target.
    """
    string_paths = StringPaths(documents.schema)
    text_paths = string_paths.longer_than(documents, PROSE_LENGTH)
    finder = SpanFinder(names_on_file(string_paths.values(documents, name_paths)))
    result_struct = struct(
        n_spans=segments.span_count("_parts"),
        masked=segments.masked("_parts"),
        scrubbed=pseudonymizer.text("_parts"),
    )

    def scrub(text: Sql) -> Sql:
        parts = segments.split_text(text, finder.rules)
        return f"IF({text} IS NULL, NULL, {let('_parts', parts, result_struct)})"

    prepared = finder.prepare(documents, string_paths.joined(text_paths), key)
    annotated = string_paths.rewrite(prepared, dict.fromkeys(text_paths, scrub))
    review = store(
        annotated.selectExpr(*map(quoted, documents.columns)), f"{target}.review"
    )
    scrubbed = string_paths.rewrite(
        review, dict.fromkeys(text_paths, lambda leaf: f"{leaf}.scrubbed")
    )
    scrubbed.write.parquet(target)
    return (
        string_paths.values(review, text_paths, key)
        .selectExpr(
            "* EXCEPT (path, value)", f"CAST(value AS {_SCRUBBED_SCHEMA}) AS value"
        )
        .selectExpr("* EXCEPT (value)", "value.*")
    )
