"""Anonymization of selected values only. All test data is synthetic."""

from tests.support.samples import create_df
from understudy.jobs.database import Selection, anonymize_database
from understudy.operators.selection import SelectiveAnonymizer


def test_all_tables_share_one_join_with_selected_terms(
    spark, shop, settings, calls_of, tmp_path
):
    join_calls = calls_of(SelectiveAnonymizer, "_per_row")
    selection = Selection(
        create_df(spark, "pii_type string, term string", ("name", "rui da paz")), {}
    )
    tables = anonymize_database(
        shop, f"{tmp_path}/out", settings, selection=selection
    ).tables()
    assert len(join_calls) == 1

    (_, name, email), other_row = sorted(tables["users"].collect())
    assert (
        name != "rui da paz"
        and email == "rui@example.org"
        and other_row == (2, "", None)
    )
    notes = [row[0] for row in tables["log book"].collect()]
    assert sorted(notes, key=str) == [None, *[f"ask {name} at {email}"] * 2]
