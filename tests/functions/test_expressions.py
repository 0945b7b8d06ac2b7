from itertools import accumulate

import pytest

from tests.support.samples import get_final_plan, create_df, evaluate_in_id_order
from understudy.functions.expressions import (
    let,
    literal,
    alias_expressions,
    quoted,
    prefix_sums,
)

SPECIAL_STRINGS = ["it's", "\\", "\\'", "\\n", "%\\_", "a`b.c", "--", "\n\x00\x01🙂"]
VARIABLE_REFERENCE = "${spark.master}"


def test_literal_round_trips_special_strings(spark):
    values = (*SPECIAL_STRINGS, VARIABLE_REFERENCE, "", None)
    literals = alias_expressions(
        {f"c{i}": literal(value) for i, value in enumerate(values)}
    )
    assert spark.range(1).selectExpr(*literals).first() == values


def test_quoted_rejects_variable_references():
    with pytest.raises(ValueError, match="rename"):
        quoted(VARIABLE_REFERENCE)


def test_quoted_handles_special_characters_in_identifiers(spark):
    df = (
        spark.range(1)
        .selectExpr(*map(str, range(len(SPECIAL_STRINGS))))
        .toDF(*SPECIAL_STRINGS)
    )
    assert df.selectExpr(*map(quoted, SPECIAL_STRINGS)).first() == tuple(
        range(len(SPECIAL_STRINGS))
    )


def test_prefix_sums_across_array_lengths(spark):
    arrays = [list(range(3, 3 + size)) for size in range(70)]
    df = create_df(spark, "id int, numbers array<int>", *enumerate(arrays))
    assert evaluate_in_id_order(df, prefix_sums("numbers")) == [
        list(accumulate(a)) for a in arrays
    ]


def test_let_binds_values_without_copying(spark):
    df = create_df(spark, "id int, words array<string>", (0, ["a", None]), (1, None))
    nested = let("_all", "words", let("_first", "get(_all, 0)", "struct(_first, _all)"))
    assert evaluate_in_id_order(df, nested) == [("a", ["a", None]), (None, None)]
    assert "transform" not in get_final_plan(
        df.repartition(2).selectExpr(f"{nested} AS value")
    )
