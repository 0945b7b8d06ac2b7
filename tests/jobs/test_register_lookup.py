"""Pseudonym registry lookups during a run. All test data is synthetic."""

import pytest

from tests.support.samples import SECRET, create_df, create_text_df
from understudy.jobs.database import anonymize_database
from understudy.jobs.unique_register import UniquePseudonymRegistry
from understudy.operators.joining import RegistryAnonymizer
from understudy.operators.prose import SpanFinder
from understudy.plans.treatments import AS_FREE_TEXT


def test_all_tables_share_one_search_and_one_join(
    spark, shop, settings, calls_of, tmp_path
):
    search_calls = calls_of(SpanFinder, "mentions")
    join_calls = calls_of(RegistryAnonymizer, "_per_row")
    registry = UniquePseudonymRegistry(spark, f"{tmp_path}/register", settings)
    tables = anonymize_database(
        shop, f"{tmp_path}/out", settings, register=registry
    ).tables()
    assert (len(search_calls), len(join_calls)) == (1, 1)

    mapping = {entry.original: entry.pseudonym for entry in registry.read().collect()}
    name = mapping.pop("rui da paz")
    email = mapping.pop("rui@example.org")
    assert not mapping
    assert sorted(tables["users"].collect()) == [(1, name, email), (2, "", None)]
    notes = [row[0] for row in tables["log book"].collect()]
    assert sorted(notes, key=str) == [None, *[f"ask {name} at {email}"] * 2]


def test_known_name_in_free_text_raises_if_missing_from_registry(spark, settings):
    base_anonymizer = settings.anonymizer_knowing(
        create_df(spark, "name string", ("eva",))
    )
    registry_df = create_df(
        spark, "pii_type string, original string, pseudonym string", ("name", "a", "b")
    )
    anonymizer = RegistryAnonymizer(base_anonymizer, registry_df, SECRET)
    with pytest.raises(Exception, match="not in the register"):
        anonymizer.table(
            create_text_df(spark, ["ask eva"]), {"text": AS_FREE_TEXT}
        ).collect()
