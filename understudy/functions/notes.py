"""Serialize and parse notes: metadata about a row's processed cells, encoded as one string each.

``cells`` is an array of each cell's ``path``, ``pointer``, ``segments`` and their output values
(``written``). A row with nothing to record produces an empty string.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from understudy.functions import segments
from understudy.functions.expressions import Sql, let, quoted, struct
from understudy.functions.pseudonyms import Pseudonymizer

_REVIEW_SCHEMA = """_cells array<struct<
    path: string, pointer: string, types: array<string>, written: array<string>>>"""
_REPLACEMENTS_SCHEMA = (
    "array<struct<pii_type: string, original: string, pseudonym: string>>"
)
_JSON_PARSE_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def fingerprints(
    cells: Sql, pseudonymizer: Pseudonymizer, with_pseudonyms: bool
) -> Sql:
    """Serialize each span's PII type, optional pseudonym hash and keyed hash of the original.

    The result is safe to store. Pseudonym hashes are only needed to count collisions.
    """
    pseudonym_hash = "hex(xxhash64(_span.pseudonym))"
    original_hash = pseudonymizer.fingerprint("_span.original")
    if not with_pseudonyms:
        entry = f"IF(_span.pii_type IS NULL, NULL, concat(_span.pii_type, '::', {original_hash}))"
        return f"concat_ws(' ', transform(flatten({cells}.segments), _span -> {entry}))"
    entry = f"concat_ws(':', _span.pii_type, {pseudonym_hash}, {original_hash})"
    return (
        f"concat_ws(' ', transform({_extract_replacements(cells)}, _span -> {entry}))"
    )


def read_fingerprints(notes: DataFrame, with_pseudonyms: bool) -> DataFrame:
    """Return ``pii_type`` and, optionally, the ``pseudonym`` hash for each distinct original."""
    entries_df = notes.selectExpr("explode(split(note, ' ')) AS entry")
    fields_df = entries_df.selectExpr("split(entry, ':') AS fields")
    hashes_df = fields_df.selectExpr(
        "fields[0] AS pii_type",
        "unhex(fields[1]) AS pseudonym",
        "unhex(fields[2]) AS original",
    )
    return (
        (hashes_df if with_pseudonyms else hashes_df.drop("pseudonym"))
        .distinct()
        .drop("original")
    )


def review(cells: Sql, key: Sequence[str]) -> Sql:
    """Serialize the row key and each cell's output values and span types as JSON."""
    cell = struct(
        path="_cell.path",
        pointer="_cell.pointer",
        types="_cell.segments.pii_type",
        written="_cell.written",
    )
    fields = [*map(quoted, key), f"transform({cells}, _cell -> {cell}) AS _cells"]
    return f"to_json(struct({', '.join(fields)}))"


def read_review(notes: DataFrame, key: Sequence[StructField]) -> DataFrame:
    """Return the key, ``path``, ``pointer``, ``n_spans``, ``masked`` and ``new_value`` per cell."""
    key_columns = [quoted(field.name) for field in key]
    parsed_df = parse_notes(
        notes, StructType([*key, *StructType.fromDDL(_REVIEW_SCHEMA)])
    ).select("note.*")
    cells_df = parsed_df.selectExpr(*key_columns, "inline_outer(_cells)").filter(
        "path IS NOT NULL"
    )
    masked_segments = (
        f"zip_with(types, written, (_type, _text) -> {segments.mask('_type', '_text')})"
    )
    masked_cell = segments.mask("types[0]", "written[0]")
    return cells_df.selectExpr(
        *key_columns,
        "path",
        "pointer",
        "coalesce(array_size(array_compact(types)), 0) AS n_spans",
        f"IF(array_size(types) = 1, {masked_cell}, array_join({masked_segments}, '')) AS masked",
        "array_join(written, '') AS new_value",
    )


def mapping(cells: Sql) -> Sql:
    """Serialize each span's type, original and pseudonym. This can reverse the anonymization."""
    return let(
        "_all",
        _extract_replacements(cells),
        "IF(array_size(_all) > 0, to_json(_all), '')",
    )


def read_mapping(notes: DataFrame) -> DataFrame:
    """Return each original-to-pseudonym mapping with its number of ``occurrences``."""
    replacements_df = parse_notes(notes, _REPLACEMENTS_SCHEMA).selectExpr(
        "inline_outer(note)"
    )
    return replacements_df.groupBy(replacements_df.columns).agg(
        F.count("*").alias("occurrences")
    )


def parse_notes(notes: DataFrame, schema: DataType | str) -> DataFrame:
    """Parse the JSON in the ``note`` column using ``schema``."""
    return notes.withColumn("note", F.from_json("note", schema, _JSON_PARSE_OPTIONS))


def _extract_replacements(cells: Sql) -> Sql:
    cell_replacements = segments.replacements("_cell.segments", "_cell.written")
    return f"flatten(transform({cells}, _cell -> {cell_replacements}))"
