"""Tests for documents stored in a table column. The person name is synthetic."""

import pytest

from tests.support.samples import create_df, create_text_df
from understudy.functions.variants import VARIANT_PATH_SEPARATOR
from understudy.operators.prose import SpanFinder
from understudy.plans.treatments import AS_FREE_TEXT


@pytest.mark.parametrize("document", ["parse_json(text)", "text"])
def test_known_names_join_input_has_no_extra_document_copy(
    spark, settings, calls_of, document
):
    df = create_text_df(spark, ['{"memo":"ask eva"}']).selectExpr(
        "id", f"{document} AS doc"
    )
    anonymizer = settings.anonymizer_knowing(create_df(spark, "name string", ("eva",)))
    prepare_calls = calls_of(SpanFinder, "prepare")
    anonymized_df = anonymizer.table(
        df, {f"doc{VARIANT_PATH_SEPARATOR}memo": AS_FREE_TEXT}, ["id"]
    )
    assert [input_df.columns for _, input_df, *_ in prepare_calls] == [
        ["source:id", "source:doc", "_strings"]
    ]
    text, pseudonym = anonymized_df.selectExpr(
        "string(doc)", settings.pseudonyms.name("'eva'")
    ).first()
    assert text == f'{{"memo":"ask {pseudonym}"}}'
