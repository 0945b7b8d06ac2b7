"""Anonymize the raw JSON export of a document store without requiring its schemas.

The target contains one directory of JSON Lines files per collection and is published with a single
rename. A sibling directory, ``<target>.run``, holds the field classes, the report and the
quarantine. The quarantine stores malformed lines verbatim, including any PII.

Policies treat a collection as a table and a path such as ``customer.phones[]`` as a column.
Integers are replaced only at paths that the policy classifies as ``phone`` or that
``Settings.numeric_phones`` detects. Keys are replaced only where ``Settings.most_field_names``
identifies them as data. The report counts the numbers and keys that look like PII but are kept.
"""

import logging
from collections.abc import Set
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from understudy.concurrency import run_concurrently
from understudy.functions import notes
from understudy.functions.characters import has_match
from understudy.functions.json_text import AllPaths
from understudy.functions.patterns import PII_IN_PATH_PATTERN, PHONE
from understudy.functions.places import KEY_WILDCARD, KEYS_MARKER
from understudy.jobs.settings import Passes, Settings
from understudy.operators import documents
from understudy.operators.cells import COLUMN_KEY, COLUMN_KEY_SCHEMA
from understudy.operators.data_keys import KeyedObjects
from understudy.operators.detection import classify_strings
from understudy.operators.frames import (
    lookup_join,
    create_local_frame,
    summarize,
    with_sql,
)
from understudy.operators.numeric_phones import find_confirmed_fields
from understudy.plans.policy import Policy
from understudy.sources.files import Files, ScratchFolder
from understudy.sources.workspace import Scratch, store

log = logging.getLogger(__name__)

_LINE_KEY_SCHEMA = "line_id bigint, collection_name string"
_CHANGES_SCHEMA = (
    "collection_name string, paths array<string>, is_changed array<boolean>"
)


@dataclass(frozen=True)
class DocumentRunResult:
    """A published run, with the collections in ``target`` and all other outputs in ``state``."""

    spark: SparkSession
    target: str
    state: str

    def report(self) -> DataFrame:
        """Return the ``strings`` and ``changed_strings`` counts per treated path or its data keys.

        Paths that contain an email address or a number are grouped under ``*``.
        """
        return self.spark.read.parquet(f"{self.state}/report")

    def left_in_clear(self) -> DataFrame:
        """Return per-collection counts of unexamined keys and numbers that look like PII."""
        return self.spark.read.parquet(f"{self.state}/left_in_clear")

    def quarantine(self) -> DataFrame:
        """Return the lines that were rejected because they are not JSON objects."""
        return self.spark.read.parquet(f"{self.state}/quarantine")

    def review(self) -> DataFrame:
        """Return the masked and output values by line and pointer. Requires ``keep_review``."""
        return self._review().select(
            "line_id", "pointer", "collection_name", "masked", "new_value"
        )

    def review_with_classes(self) -> DataFrame:
        """Return the ``review`` with ``path``, ``pii_type`` and ``part`` (key or value) added."""
        fields = self.spark.read.parquet(f"{self.state}/fields")
        fields = fields.selectExpr(*documents.AS_FIELD_KEY, "pii_type", "is_key")
        review_df = lookup_join(
            self._review(), fields, ["collection_name", "path"], "left"
        )
        entry_path = f"IF(is_key, left(path, length(path) - {len(KEYS_MARKER)}), path)"
        return with_sql(
            review_df, {"part": "IF(is_key, 'key', 'value')", "path": entry_path}
        )

    def mapping(self) -> DataFrame:
        """Return each original value with its pseudonym. Requires ``keep_mapping``."""
        return notes.read_mapping(_notes(self.spark, f"{self.state}/mapping"))

    def _review(self) -> DataFrame:
        key_schema = StructType.fromDDL(_LINE_KEY_SCHEMA)
        return notes.read_review(_notes(self.spark, f"{self.state}/review"), key_schema)


def anonymize_document_store(
    lines: DataFrame,
    target: str,
    settings: Settings,
    keep_review: bool = False,
    keep_mapping: bool = False,
    review_untreated: bool = False,
) -> DocumentRunResult:
    """Classify the fields of all collections and write the documents with their strings replaced.

    Each line is parsed once, apart from any scan for data keys or numeric phones, and rewritten
    once. Its audit notes go to separate directories in the same write. The options match those of
    ``DatabaseRun``; ``review_untreated`` includes every string in the review.
    """
    spark = lines.sparkSession
    target = target.rstrip("/")
    if Files(spark).exists(target):
        raise FileExistsError(target)
    extra_outputs = {}
    if keep_review:
        review_col = "strings" if review_untreated else "treated"
        extra_outputs["review"] = notes.review(
            review_col, ["line_id", "collection_name"]
        )
    if keep_mapping:
        extra_outputs["mapping"] = notes.mapping("treated")

    keyed = documents.detect_keyed_objects(lines, settings.most_field_names)
    with Scratch(spark) as scratch:
        parsed = scratch.stage(parse_with_settings(settings, lines, keyed))
        state = ScratchFolder(spark, f"{target}.run", "attempt")
        fields, _ = run_concurrently(
            spark,
            lambda: store(
                resolve_field_classes(parsed, settings), f"{state.path}/fields"
            ),
            lambda: documents.get_malformed_lines(parsed).write.parquet(
                f"{state.path}/quarantine"
            ),
        )
        if settings.numeric_phones:
            phones = documents.cells_of_class(parsed, fields, PHONE).selectExpr(
                "value AS phone"
            )
            with_numbers = documents.parse_lines(
                lines, AllPaths(), settings.extended_json, keyed
            )
            if phone_paths := find_confirmed_fields(
                documents.number_cells(with_numbers), phones, settings.rules
            ):
                parsed = scratch.stage(
                    parse_with_settings(settings, lines, keyed, phone_paths)
                )

        def rewrite() -> None:
            known_names = scratch.stage(documents.get_known_names(parsed, fields))
            anonymizer = settings.document_anonymizer(known_names)
            selected_fields = select_fields_for_passes(settings.passes, fields)
            rewritten = documents.rewrite_lines(
                parsed, selected_fields, anonymizer, scratch, bool(keyed)
            )
            _write_outputs(rewritten, extra_outputs, state.path)

        run_concurrently(
            spark,
            rewrite,
            lambda: documents.left_in_clear(parsed).write.parquet(
                f"{state.path}/left_in_clear"
            ),
        )
    state.publish(f"{state.path}/collections", target)
    return DocumentRunResult(spark, target, state.path)


def parse_with_settings(
    settings: Settings,
    lines: DataFrame,
    keyed: KeyedObjects = frozenset(),
    detected_phone_paths: Set[tuple[str, str]] = frozenset(),
) -> DataFrame:
    """Run ``documents.parse_lines`` as configured. Policy overrides ``detected_phone_paths``."""
    phone_paths = {
        path for path, rule in settings.policy.rules.items() if rule.pii_type == PHONE
    }
    phone_paths |= detected_phone_paths - settings.policy.rules.keys()
    numeric_paths = () if settings.passes is Passes.FREE_TEXT else phone_paths
    return documents.parse_lines(lines, numeric_paths, settings.extended_json, keyed)


def resolve_field_classes(parsed: DataFrame, settings: Settings) -> DataFrame:
    """Return the detected class of every path, with policy overrides applied."""
    fields = classify_strings(
        documents.string_cells(parsed), settings.name_vote, settings.rules
    )
    if settings.all_columns_as_text:
        fields = with_sql(fields, {"is_text": "true"})
    return (
        _apply_policy(fields, settings.policy, parsed)
        if settings.policy.rules
        else fields
    )


def select_fields_for_passes(passes: Passes, fields: DataFrame) -> DataFrame:
    """Restrict a DataFrame of field classes to the selected passes, like ``Passes.part_of``."""
    if passes is Passes.STRUCTURED:
        return with_sql(fields, {"is_text": "is_text AND pii_type IS NOT NULL"})
    return (
        with_sql(fields, {"pii_type": "string(NULL)"})
        if passes is Passes.FREE_TEXT
        else fields
    )


def _apply_policy(fields: DataFrame, policy: Policy, parsed: DataFrame) -> DataFrame:
    rules = create_local_frame(
        fields.sparkSession,
        [(*path, rule.pii_type, rule.is_text) for path, rule in policy.rules.items()],
        f"{COLUMN_KEY_SCHEMA}, ruled_type string, ruled_text boolean",
    )
    # Unlike a column, a path can legitimately be missing from an export, so only warn.
    paths = parsed.selectExpr("collection_name", "explode(pieces.path)").toDF(
        *COLUMN_KEY
    )
    for collection, path, *_ in rules.join(
        paths.distinct(), COLUMN_KEY, "left_anti"
    ).collect():
        log.warning(
            "the policy names %s in %s, where no document has a value", path, collection
        )

    has_rule = "ruled_text IS NOT NULL"
    keep_text_flag = (
        f"coalesce(is_text, false) AND (ruled_type IS NOT NULL OR NOT {has_rule})"
    )
    return fields.join(rules, COLUMN_KEY, "full").selectExpr(
        *COLUMN_KEY,
        "coalesce(sampled, 0) AS sampled",
        f"IF({has_rule}, ruled_type, pii_type) AS pii_type",
        f"IF({has_rule}, 'policy', reason) AS reason",
        f"coalesce(ruled_text, false) OR ({keep_text_flag}) AS is_text",
        "coalesce(is_key, false) AS is_key",
    )


def _write_outputs(
    rewritten: DataFrame, extra_outputs: dict[str, str], state_dir: str
) -> None:
    """Write ``collections``, ``report`` and one directory per extra output to ``state_dir``."""
    spark = rewritten.sparkSession
    changes = (
        "to_json(struct(collection_name, treated.path AS paths, treated.is_changed))"
    )
    output_exprs = {"collections": "new_body", "changes": changes, **extra_outputs}
    map_entries = ", ".join(f"'{part}', {expr}" for part, expr in output_exprs.items())
    tagged = (
        rewritten.selectExpr("*", "filter(strings, _it -> _it.is_treated) AS treated")
        .selectExpr("collection_name", f"map({map_entries}) AS parts")
        .selectExpr("collection_name", "explode_outer(parts) AS (part, text)")
        .filter("text != ''")
        .selectExpr("part", "IF(part = 'collections', collection_name, 'all')", "text")
        .toDF("part", "collection_name", "text")
    )
    staging = ScratchFolder(spark, state_dir, "work")
    try:
        tagged.write.partitionBy("part", "collection_name").text(
            f"{staging.path}/lines"
        )
        partition_dirs = {
            part: f"{staging.path}/lines/part={part}" for part in output_exprs
        }
        for partition_dir in partition_dirs.values():
            staging.make_folder(partition_dir)
        _report(_notes(spark, partition_dirs.pop("changes"))).write.parquet(
            f"{state_dir}/report"
        )
        for part, partition_dir in partition_dirs.items():
            staging.publish(partition_dir, f"{state_dir}/{part}")
    finally:
        staging.remove()


def _report(changes: DataFrame) -> DataFrame:
    strings = notes.parse_notes(changes, _CHANGES_SCHEMA).select("note.*")
    explode_expr = "inline(arrays_zip(paths, is_changed)) AS (path, differs)"
    strings = strings.selectExpr("collection_name", explode_expr)
    count_exprs = {"strings": "count(*)", "changed_strings": "count_if(differs)"}
    masked_path = (
        f"IF({has_match('path', PII_IN_PATH_PATTERN)}, '{KEY_WILDCARD}', path) AS path"
    )
    return summarize(strings, ["collection_name", masked_path], **count_exprs)


def _notes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, recursiveFileLookup=True).toDF("note")
