"""Classify and rewrite schemaless JSON documents.

``lines`` have a ``collection_name``, a ``line_id`` that is unique within it and a JSON ``body``. A
line is valid if its body is exactly one JSON object. For classification, each string becomes a
cell, with its collection as the table and its path as the column. Unless data keys are collapsed,
the number of paths is unbounded, so their classifications stay in a DataFrame. Each line is
rewritten within its own row.
"""

from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.concurrency import map_concurrently
from understudy.functions import json_text, segments
from understudy.functions.characters import replace_matches
from understudy.functions.expressions import Sql, let, literal, struct
from understudy.functions.patterns import EMAIL_RULE, NAME, PHONE, PHONE_RULE
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.functions.values import PiiTypeExpr
from understudy.operators.cells import COLUMN_KEY
from understudy.operators.data_keys import KeyedObjects, find_keyed_objects
from understudy.operators.detection import classify_strings, lexicon_vote
from understudy.operators.frames import (
    lookup_join,
    repartition_small_input,
    summarize,
    with_sql,
)
from understudy.operators.prose import names_on_file
from understudy.operators.rewriting import Anonymizer
from understudy.plans.rules import DEFAULT_RULES, DetectionRules
from understudy.session import prepare_session
from understudy.sources.lexicon import Lexicon
from understudy.sources.workspace import Scratch

LINES_SCHEMA = "line_id bigint, collection_name string, body string"

# Aliases for the cell key columns when they describe documents.
AS_FIELD_KEY = ["table_name AS collection_name", "column_name AS path"]

# A line's distinct paths, ordered to match the ``path_number`` of its pieces.
_PATHS = "sort_array(array_distinct(array_compact(pieces.path))) AS paths"

_EMAILS_IN_REST = segments.split_text("rest", [EMAIL_RULE])
_NUMBER_LIKE_PHONE = r"[:,\[][0-9]{9,15}(?=[,\]}])"


def profile_field_paths(lines: DataFrame) -> DataFrame:
    """Count leaf values and the lines containing them per collection, path and JSON type."""
    leaves = repartition_small_input(lines).select(
        "collection_name", F.inline(json_text.leaf_counts("body"))
    )
    group_cols = ["collection_name", "path", "json_type"]
    return summarize(leaves, group_cols, n_values="sum(n_values)", n_lines="count(*)")


def detect_keyed_objects(lines: DataFrame, max_field_names: int | None) -> KeyedObjects:
    """Detect the objects in each collection whose keys are data, using ``find_keyed_objects``."""

    def get_field_names(keyed_objects: KeyedObjects) -> DataFrame:
        field_names = F.inline_outer(
            json_text.field_names("collection_name", "body", keyed_objects)
        )
        entries = repartition_small_input(lines).select(
            F.col("collection_name").alias("table_name"), field_names
        )
        return entries.filter("path IS NOT NULL")

    return find_keyed_objects(get_field_names, max_field_names)


def parse_lines(
    lines: DataFrame,
    number_paths: Container[tuple[str, str]] = (),
    extended_json: bool = False,
    keyed_objects: Container[tuple[str, str]] = (),
) -> DataFrame:
    """Split each line into ``pieces``. Malformed lines get null, with their text in ``bad_body``.

    See ``json_text.split_document`` for the options.
    """
    pieces = json_text.split_document(
        "collection_name", "body", number_paths, extended_json, keyed_objects
    )
    return (
        repartition_small_input(lines)
        .withColumn("pieces", pieces)
        .selectExpr(
            "line_id",
            "collection_name",
            "IF(pieces IS NULL, body, NULL) AS bad_body",
            "pieces",
        )
    )


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that are not valid JSON objects, with their original text."""
    malformed = parsed.filter("pieces IS NULL")
    return malformed.selectExpr("line_id", "collection_name", "bad_body AS body")


def string_cells(parsed: DataFrame) -> DataFrame:
    """Return one cell per string and data key, with ``line_id``, ``last_key`` and ``is_key``."""
    pieces = parsed.selectExpr(
        "collection_name AS table_name", "line_id", "inline(pieces)"
    )
    return pieces.filter("NOT is_number").selectExpr(
        "table_name", "path AS column_name", "line_id", "last_key", "is_key", "value"
    )


def number_cells(parsed: DataFrame) -> DataFrame:
    """Return one cell per extracted integer, as a decimal string."""
    pieces = parsed.selectExpr("collection_name AS table_name", "inline_outer(pieces)")
    return pieces.filter("is_number").selectExpr(
        "table_name", "path AS column_name", "value"
    )


def cells_of_class(parsed: DataFrame, fields: DataFrame, pii_type: str) -> DataFrame:
    """Return the string cells at paths classified as ``pii_type``, across all collections."""
    paths = fields.filter(f"pii_type = {literal(pii_type)}")
    return string_cells(parsed).join(paths, COLUMN_KEY, "left_semi")


def classify_fields(
    parsed: DataFrame, lexicon: Lexicon, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Apply ``classify_strings`` to every string path, using the default name vote."""
    return classify_strings(string_cells(parsed), lexicon_vote(lexicon), rules)


def left_in_clear(parsed: DataFrame) -> DataFrame:
    """Count likely PII per collection in the keys and numbers not extracted as pieces.

    Returns ``emails_in_keys``, ``phones_in_keys`` and ``numbers_like_phones`` (integers only).
    """
    email_count = f"IF(contains(rest, '@'), {segments.span_count(_EMAILS_IN_REST)}, 0)"
    phone_key_pattern = literal(f'{PHONE_RULE.pattern}[^"]{{0,100}}+":')
    has_digits = f"rlike(rest, {literal('[0-9]{3}')})"
    residual_text = parsed.selectExpr(
        "collection_name", "array_join(pieces.before, ' ') AS rest"
    )
    return summarize(
        residual_text.filter("rest IS NOT NULL"),
        ["collection_name"],
        emails_in_keys=f"sum({email_count})",
        phones_in_keys=f"sum(IF({has_digits}, regexp_count(rest, {phone_key_pattern}), 0))",
        numbers_like_phones=f"sum(regexp_count(rest, {literal(_NUMBER_LIKE_PHONE)}))",
    )


def get_known_names(parsed: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the known names from the paths classified as names, across all collections."""
    return names_on_file(cells_of_class(parsed, fields, NAME))


def rewrite_lines(
    parsed: DataFrame,
    fields: DataFrame,
    anonymizer: Anonymizer,
    scratch: Scratch,
    has_data_keys: bool = False,
) -> DataFrame:
    """Anonymize each valid line, returning its ``new_body``, ``n_replaced`` and ``strings``.

    Each string has a ``path``, ``pointer``, ``segments``, their ``written`` output, and the flags
    ``is_treated`` and ``is_changed``. As a precaution, strings at paths missing from ``fields``
    are scrubbed as free text. The result reads from ``scratch``.

    Set ``has_data_keys`` if the lines were parsed with data keys. When rewritten keys collide in an
    object, all but the first are suffixed with a keyed hash of the original, so no entry is lost.
    """
    prepare_session(parsed.sparkSession)
    finder = anonymizer.finder
    pseudonymizer = anonymizer.pseudonyms
    valid_lines = parsed.filter("pieces IS NOT NULL").selectExpr(
        "* EXCEPT (bad_body)", _PATHS
    )
    join_keys = ["collection_name", "paths"]
    lookups = [_lookup_path_classes(valid_lines.select(join_keys).distinct(), fields)]
    if finder.knows_names:
        text_cells = string_cells(parsed).join(
            fields.filter("NOT is_text"), COLUMN_KEY, "left_anti"
        )
        texts = text_cells.selectExpr(
            "xxhash64(table_name, line_id) AS line", "value AS text"
        )
        lookups.append(finder.mentions(texts))
    path_classes, *mentions = map_concurrently(
        parsed.sparkSession, lookups, scratch.stage
    ).values()
    lines = lookup_join(valid_lines, path_classes, join_keys, "left")
    for mentions_df in mentions:
        keyed_lines = lines.selectExpr(
            "*", "xxhash64(collection_name, line_id) AS line"
        )
        lines = keyed_lines.join(mentions_df, "line", "left")

    treatments = "transform(pieces, _piece -> get(classes, _piece.path_number))"
    lines = with_sql(
        repartition_small_input(lines, source=parsed), {"hows": treatments}
    )
    lines = with_sql(
        lines, {"parts": _zip_with_pieces("hows", "_how", _segments(anonymizer))}
    )
    text_segments = (
        "transform(parts, (_parts, _n) -> IF(hows[_n].is_text, _parts, NULL))"
    )
    lines = lines.withColumn("prose_parts", finder.completed(text_segments))
    merged_segments = (
        "zip_with(prose_parts, parts, (_prose, _other) -> coalesce(_prose, _other))"
    )
    lines = with_sql(
        lines,
        {
            "items": _zip_with_pieces(
                merged_segments, "_parts", _rewritten_item_expr(pseudonymizer)
            )
        },
    )
    if has_data_keys:
        lines = with_sql(lines, {"items": _with_distinct_keys(pseudonymizer)})
    return with_sql(
        lines, {"items": _zip_with_pieces("items", "_it", _string_trace_expr())}
    ).selectExpr(
        "line_id",
        "collection_name",
        f"{segments.span_count('flatten(array_compact(items.segments))')} AS n_replaced",
        "array_join(items.json, '') AS new_body",
        "slice(items, 1, array_size(items) - 1) AS strings",
    )


def _lookup_path_classes(path_lists: DataFrame, fields: DataFrame) -> DataFrame:
    """Look up the ``classes`` for each distinct list of ``paths``, in the same order."""
    paths = path_lists.selectExpr(
        "collection_name AS table_name",
        "sha2(to_json(paths), 256) AS shape",
        "explode(paths) AS column_name",
    )
    treatment = (
        "struct(column_name AS path, pii_type, coalesce(is_text, true) AS is_text)"
    )
    path_classes = summarize(
        paths.join(fields, COLUMN_KEY, "left"),
        ["table_name AS collection_name", "shape"],
        classes=f"sort_array(collect_list({treatment}))",
    )
    return path_classes.selectExpr(
        "collection_name", "classes.path AS paths", "classes"
    )


def _zip_with_pieces(values: Sql, var_name: str, body: Sql) -> Sql:
    return f"zip_with(pieces, {values}, (_cut, {var_name}) -> {body})"


def _segments(anonymizer: Anonymizer) -> Sql:
    value_type = PiiTypeExpr(f"IF(_cut.is_number, '{PHONE}', _how.pii_type)")
    text_segments = anonymizer.segments_of(
        "_cut.value", PiiTypeExpr("_how.pii_type"), True
    )
    value_segments = anonymizer.segments_of("_cut.value", value_type, False)
    return f"IF(_how.is_text AND NOT _cut.is_number, {text_segments}, {value_segments})"


def _rewritten_item_expr(pseudonymizer: Pseudonymizer) -> Sql:
    as_number = pseudonymizer.written_number("_parts")
    as_string = pseudonymizer.written("_parts")
    return struct(
        segments="_parts", written=f"IF(_cut.is_number, {as_number}, {as_string})"
    )


def _with_distinct_keys(pseudonymizer: Pseudonymizer) -> Sql:
    parent_pointer = replace_matches("_cut.pointer", r"/[^/]*+\z", "")
    key_id = f"IF(_cut.is_key, to_json(array({parent_pointer}, array_join(_it.written, ''))), NULL)"
    duplicates = (
        "array_distinct(filter(_sorted, (_entry, _n) -> _entry = get(_sorted, _n - 1)))"
    )
    suffix = f"concat('#', {pseudonymizer.fingerprint('coalesce(_cut.literal, _cut.value)')})"
    suffixed_item = struct(
        segments=f"array_append(_it.segments, {segments.plain_segment('_ending')})",
        written="array_append(_it.written, _ending)",
    )
    is_duplicate = (
        "array_contains(_repeated, _all[_n]) AND array_position(_all, _all[_n]) <= _n"
    )
    item = f"IF({is_duplicate}, {let('_cut', 'pieces[_n]', let('_ending', suffix, suffixed_item))}, _it)"
    items = f"transform(items, (_it, _n) -> {item})"
    items = let("_repeated", let("_sorted", "sort_array(_all)", duplicates), items)
    return let("_all", _zip_with_pieces("items", "_it", key_id), items)


def _string_trace_expr() -> Sql:
    json_string = f"coalesce(IF(_new = _cut.value, _cut.literal, NULL), {json_text.to_json_string('_new')})"
    treatment = "get(classes, _cut.path_number)"
    trace = struct(
        path="_cut.path",
        pointer="_cut.pointer",
        segments="_it.segments",
        written="_it.written",
        is_treated=f"{treatment}.pii_type IS NOT NULL OR {treatment}.is_text OR _cut.is_number",
        is_changed="_new != _cut.value",
        json=f"concat_ws('', _cut.before, IF(_cut.is_number, _new, {json_string}))",
    )
    return let("_new", "array_join(_it.written, '')", trace)
