"""Tests for document rewriting. All documents are synthetic; some are deliberately malformed."""

import pytest

from tests.support.samples import LEXICON, assert_same_rows, get_final_plan, create_df
from understudy.operators import documents
from understudy.operators.nested import StringPaths
from understudy.operators.rewriting import Anonymizer
from understudy.sources.workspace import Scratch

NESTED_SCHEMA = """
    id int, `a.b` struct<`x/y`: string, n: int>, deep array<array<string>>, m map<int, string>
"""


def rewrite_bodies(spark, pseudonyms, bodies, classification_bodies=None):
    def parse_bodies(raw_bodies):
        lines = [(i, "c", body) for i, body in enumerate(raw_bodies)]
        return documents.parse_lines(create_df(spark, documents.LINES_SCHEMA, *lines))

    fields = documents.classify_fields(
        parse_bodies(classification_bodies or bodies), LEXICON
    )
    with Scratch(spark) as scratch:
        rewritten_df = documents.rewrite_lines(
            parse_bodies(bodies), fields, Anonymizer(pseudonyms), scratch
        )
        assert "Exchange hashpartitioning" not in get_final_plan(
            rewritten_df
        ), "no line is taken apart"
        return [row.new_body for row in sorted(rewritten_df.collect())]


def test_documents_without_pii_are_preserved_verbatim(spark, pseudonyms):
    lone_surrogate = "\\" + "ud800"
    bodies = [
        '{"z":1.10,"a":[-0,1E400,123456789012345678901234567890,true,null,[],{}],"s":"[\\"]\\n"}',
        f'{{"k{lone_surrogate}":"v{lone_surrogate}","é":"🙂"}}',
        '{"a":' * 400 + '"x"' + "}" * 400,
        "{}",
    ]
    assert rewrite_bodies(spark, pseudonyms, bodies) == bodies


def test_duplicate_json_key_keeps_only_last_value(spark, pseudonyms):
    (body,) = rewrite_bodies(spark, pseudonyms, ['{"owner":"Rui Paz","owner":null}'])
    assert body == '{"owner":null}'


def test_unclassified_field_is_scrubbed(spark, pseudonyms):
    (body,) = rewrite_bodies(
        spark, pseudonyms, ['{"new":"to rui@example.org"}'], ['{"old":"x"}']
    )
    assert body.startswith('{"new":"to ')
    assert "rui@" not in body


def test_string_paths_traverse_structs_arrays_and_maps(spark):
    nested_df = create_df(
        spark,
        NESTED_SCHEMA,
        (1, {"x/y": "a", "n": 2}, [["b", None], None, []], [(7, "c")]),
        (2, None, None, None),
        (3, {}, [], []),
    )
    string_paths = StringPaths(nested_df.schema)
    assert string_paths.paths == ["a.b.x/y", "deep[][]", "m[]"]
    assert_same_rows(
        nested_df.selectExpr(f"inline({string_paths.leaves(string_paths.paths)})").drop(
            "path"
        ),
        [("/a.b/x~1y", "a"), ("/deep/0/0", "b"), ("/m/7", "c")],
    )
    upper_df = string_paths.rewrite(
        nested_df, dict.fromkeys(string_paths.paths, "upper({})".format)
    )
    assert upper_df.dtypes == nested_df.dtypes
    assert upper_df.orderBy("id").collect() == [
        (1, ("A", 2), [["B", None], None, []], {7: "C"}),
        (2, None, None, None),
        (3, (None, None), [], {}),
    ]


def test_rewrite_rejects_non_string_path(spark):
    nested_df = create_df(spark, NESTED_SCHEMA)
    with pytest.raises(ValueError, match="a.b.n"):
        StringPaths(nested_df.schema).rewrite(nested_df, {"a.b.n": "upper({})".format})
