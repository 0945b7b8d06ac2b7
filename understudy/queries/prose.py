"""Detect and replace PII in free text, preserving the surrounding text."""

import logging

from pyspark.sql import DataFrame, SparkSession

from understudy.functions import segments
from understudy.functions.expressions import Sql
from understudy.functions.patterns import (
    EMAIL_RULE,
    EXTENDED_RULES,
    NEW_NAME_RULE,
    PHONE_RULE,
    SpanRule,
)
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.jobs.phone_layouts import scrub_by_learned_layouts
from understudy.operators import reports
from understudy.operators.cells import COLUMN_KEY
from understudy.operators.frames import union_all
from understudy.operators.prose import (
    REMEMBERED_NAMES,
    SpanFinder,
    explode_spans,
    keep_listed_persons,
    rows_with_spans,
    scrub,
    with_remembered_names,
)
from understudy.queries.helpdesk import (
    KEY_COLUMNS,
    TEXT_COLUMNS,
    HelpDeskDataset,
    secret,
)
from understudy.sources.workspace import Scratch, store

log = logging.getLogger(__name__)

SCRUBBED_COLUMNS = ["id", "n_spans", "masked", "scrubbed"]


def scrub_text_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Replace only the email addresses in ticket descriptions."""
    return _scrub_tickets(
        HelpDeskDataset(spark, folder),
        _build_span_finder(EMAIL_RULE),
        Pseudonymizer(secret()),
    )


def scrub_text_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Replace only the phone numbers in ticket descriptions, preserving their format."""
    return _scrub_tickets(
        HelpDeskDataset(spark, folder),
        _build_span_finder(PHONE_RULE),
        Pseudonymizer(secret()),
    )


def scrub_induced_phone_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace numbers in all TEXT cells that share a format with at least three known phones.

    Also counts the spans that the fixed pattern would miss, and those that match a known number.
    """
    dataset = HelpDeskDataset(spark, folder)
    cells = dataset.cells(TEXT_COLUMNS, KEY_COLUMNS)
    output_path = dataset.output("phone_layouts")
    pseudonymizer = Pseudonymizer(secret())
    return scrub_by_learned_layouts(
        dataset.phones_on_file, cells, KEY_COLUMNS, pseudonymizer, output_path
    ).cells


def scrub_text_known_names(spark: SparkSession, folder: str) -> DataFrame:
    """Replace only the contact and employee names in ticket descriptions."""
    dataset = HelpDeskDataset(spark, folder)
    return _scrub_tickets(
        dataset, SpanFinder(dataset.names_on_file, (), ()), dataset.pseudonyms
    )


def scrub_text_caseless_names(spark: SparkSession, folder: str) -> DataFrame:
    """Replace known names in ticket descriptions with their canonical pseudonyms, ignoring case."""
    dataset = HelpDeskDataset(spark, folder)
    tickets = _segment_tickets(
        dataset, SpanFinder(dataset.names_on_file, (), (), ignore_case=True)
    )
    source_text_expr = (
        "substr(description, _span.start_pos + 1, length(_span.original))"
    )
    spans_expr = segments.located_spans("segments")
    case_mismatches_expr = (
        f"filter({spans_expr}, _span -> _span.original != {source_text_expr})"
    )
    return scrub(tickets, dataset.pseudonyms).selectExpr(
        "id",
        "n_spans",
        f"coalesce(array_size({case_mismatches_expr}), 0) AS n_recased",
        "masked",
        "scrubbed",
    )


def scrub_text_remembered_names(spark: SparkSession, folder: str) -> DataFrame:
    """Scrub all free text in the database, propagating names detected in one text to the others."""
    dataset = HelpDeskDataset(spark, folder)
    propagated_spans_expr = (
        f"filter(segments, _part -> _part.stage = '{REMEMBERED_NAMES.stage}')"
    )
    with Scratch(spark) as scratch:
        first_pass = dataset.finder.find(
            dataset.cells(TEXT_COLUMNS, KEY_COLUMNS), "value", KEY_COLUMNS
        ).drop("value")
        segmented = with_remembered_names(
            scratch.stage(first_pass), dataset.names_on_file, KEY_COLUMNS
        )
        scrubbed = scrub(segmented, dataset.pseudonyms).selectExpr(
            *(*COLUMN_KEY, "id", "n_spans"),
            f"array_size({propagated_spans_expr}) AS n_remembered",
            *("masked", "scrubbed"),
        )
        return store(scrubbed, dataset.output("prose"))


def scrub_text_new_names(spark: SparkSession, folder: str) -> DataFrame:
    """Replace only the capitalized phrases that look like names in ticket descriptions."""
    dataset = HelpDeskDataset(spark, folder)
    return _scrub_tickets(
        dataset, _build_span_finder(NEW_NAME_RULE), dataset.pseudonyms
    )


def extract_pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Extract emails, phones and names in ticket descriptions, with offsets and detection stage."""
    return explode_spans(
        _segment_tickets(HelpDeskDataset(spark, folder)), KEY_COLUMNS, located=True
    ).selectExpr(
        "id", "start_pos", "end_pos", "pii_type", "stage", "original AS span_text"
    )


def scrub_text(spark: SparkSession, folder: str) -> DataFrame:
    """Replace every email, phone and name in ticket descriptions exactly once."""
    dataset = HelpDeskDataset(spark, folder)
    return scrub(_segment_tickets(dataset), dataset.pseudonyms).selectExpr(
        "id", *_span_count_exprs("email", "phone", "name"), "masked", "scrubbed"
    )


def changed_text_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return only the reviews that scrubbing changes, as a minimal set of updates."""
    dataset = HelpDeskDataset(spark, folder)
    reviews = dataset.finder.find(
        dataset.keyed("reviews", "review_text"), "review_text", KEY_COLUMNS
    )
    changed_reviews = scrub(rows_with_spans(reviews), dataset.pseudonyms).select(
        SCRUBBED_COLUMNS
    )
    updates = store(changed_reviews, dataset.output("updates"))
    log.info("scrubbing changes %d reviews", updates.count())
    return updates


def scrub_text_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Replace capitalized phrases in project notes only if they contain a lexicon given name."""
    dataset = HelpDeskDataset(spark, folder)
    candidates = _build_span_finder(NEW_NAME_RULE).find(
        dataset.keyed("projects", "notes"), "notes"
    )
    persons = candidates.selectExpr(
        "id",
        f"{segments.span_count('segments')} AS n_candidates",
        f"{keep_listed_persons('segments', dataset.lexicon)} AS segments",
    )
    return scrub(persons, dataset.pseudonyms).selectExpr(
        "id",
        "n_spans AS n_persons",
        "n_candidates - n_spans AS n_spared",
        "masked",
        "scrubbed",
    )


def extra_pii_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Mask tickets and documents with the extended rules, which add cards, IPs and more formats."""
    dataset = HelpDeskDataset(spark, folder)
    texts = _texts(
        dataset, support_tickets=("id", "description"), documents=("doc_id", "text")
    )
    return (
        _build_span_finder(*EXTENDED_RULES)
        .find(texts, "text")
        .selectExpr(
            "table_name",
            "id",
            *_span_count_exprs("email", "card", "ip", "phone"),
            f"{segments.masked('segments')} AS masked",
        )
    )


def scrub_text_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Scrub the full text of documents, web pages and chat logs, without a list of known names."""
    dataset = HelpDeskDataset(spark, folder)
    texts = _texts(
        dataset,
        documents=("doc_id", "text"),
        pages=("page_id", "html"),
        conversations=("conv_id", "text", "turn"),
    )
    return scrub(SpanFinder().find(texts, "text"), dataset.pseudonyms).select(
        "table_name", "id", "turn", "n_spans", "masked", "scrubbed"
    )


def common_word_filter(spark: SparkSession, folder: str) -> DataFrame:
    """List the capitalized phrases in tickets and flag those that start with a common word."""
    tickets = HelpDeskDataset(spark, folder).keyed("support_tickets", "description")
    return reports.capitalized_runs(tickets, "description")


def frequent_prose_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 phrases detected as new names by ticket count, to spot false positives."""
    dataset = HelpDeskDataset(spark, folder)
    top_names = reports.frequent_new_names(
        _segment_tickets(dataset), KEY_COLUMNS, dataset.lexicon
    )
    return top_names.withColumnRenamed("n_rows", "tickets")


def _build_span_finder(*rules: SpanRule) -> SpanFinder:
    return SpanFinder(before=rules, after=())


def _span_count_exprs(*pii_types: str) -> list[Sql]:
    return [
        f"{segments.span_count('segments', pii_type)} AS n_{pii_type}s"
        for pii_type in pii_types
    ]


def _segment_tickets(
    dataset: HelpDeskDataset, finder: SpanFinder | None = None
) -> DataFrame:
    tickets = dataset.keyed("support_tickets", "description")
    return (finder or dataset.finder).find(tickets, "description", KEY_COLUMNS)


def _scrub_tickets(
    dataset: HelpDeskDataset, finder: SpanFinder, pseudonymizer: Pseudonymizer
) -> DataFrame:
    return scrub(_segment_tickets(dataset, finder), pseudonymizer).select(
        SCRUBBED_COLUMNS
    )


def _texts(dataset: HelpDeskDataset, **columns_by_table: tuple[str, ...]) -> DataFrame:
    """Union tables into one schema: ``table_name``, ``id``, ``turn`` (null if absent), ``text``."""

    def align_schema(
        name: str,
        df: DataFrame,
        key_column: str,
        text_column: str,
        turn_expr: str = "NULL",
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{key_column} AS id",
            f"bigint({turn_expr}) AS turn",
            f"{text_column} AS text",
        )

    tables = dataset.tables(columns_by_table)
    return union_all(
        align_schema(name, tables[name], *columns_by_table[name])
        for name in columns_by_table
    )
