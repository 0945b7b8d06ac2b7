"""Fuzzy-match names to known names at edit distance 1, without a cross join.

A single edit leaves the prefix before it and the suffix after it unchanged. Each known name
therefore gets one blocking key per position, built from its length and that position's prefix and
suffix. A variant is joined on keys for each of the three lengths its known name could have.
"""

from pyspark.sql import DataFrame

from understudy.functions.characters import trim_and_lower
from understudy.operators.frames import summarize

MIN_NAME_LENGTH = 8

# Values up to this length get one position per character. Longer values are split into this many
# blocks, which keeps the cost of key generation linear without missing any matches.
_MAX_POSITIONS = 256


def find_fuzzy_matches(candidate_cells: DataFrame, known_cells: DataFrame) -> DataFrame:
    """Match each ``variant`` in ``candidate_cells`` to every ``known_name`` at edit distance 1.

    Both arguments are DataFrames of cells. Names are trimmed and lowercased before comparison, and
    a known name is never a variant. ``n_cells`` counts the cells that contain the variant.
    """
    all_values = candidate_cells.selectExpr("value", "false AS is_known").unionByName(
        known_cells.selectExpr("value", "true AS is_known")
    )
    names = summarize(
        all_values,
        [f"{trim_and_lower('value')} AS name"],
        is_known="bool_or(is_known)",
        n_cells="count(*)",
    ).filter(f"length(name) >= {MIN_NAME_LENGTH}")
    known_names = _keyed(names.filter("is_known"), "array(length(name))").selectExpr(
        "key", "name AS known_name"
    )
    variants = _keyed(
        names.filter("NOT is_known"), "sequence(length(name) - 1, length(name) + 1)"
    ).selectExpr("key", "name AS variant", "n_cells")
    return (
        variants.join(known_names, "key")
        .filter("levenshtein(variant, known_name, 1) = 1")
        .select("variant", "known_name", "n_cells")
        .distinct()
    )


def _keyed(names: DataFrame, known_lengths: str) -> DataFrame:
    return (
        names.selectExpr("*", f"explode({known_lengths}) AS size")
        .selectExpr("*", f"least(size, {_MAX_POSITIONS}L) AS blocks")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS block")
        .selectExpr(
            "*",
            "left(name, CAST(block * size DIV blocks AS INT)) AS head",
            "right(name, size - CAST((block + 1) * size DIV blocks AS INT)) AS tail",
        )
        .selectExpr("*", "xxhash64(size, block, head, tail) AS key")
    )
