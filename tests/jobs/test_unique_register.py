"""Unique pseudonym registry. All names, email addresses and phone numbers are synthetic."""

import re
from dataclasses import replace

import pytest

from tests.support import brute_force as bf
from tests.support.samples import SECRET, assert_same_rows, create_df, get_file_mtimes
from tests.test_recovery import losing_shuffle_output
from understudy.jobs.audit import audit_run
from understudy.jobs.database import anonymize_database
from understudy.jobs.settings import Settings
from understudy.jobs.unique_register import UniquePseudonymRegistry
from understudy.operators.joining import RegistryAnonymizer
from understudy.operators.unique_pseudonyms import PseudonymsExhaustedError
from understudy.plans.treatments import AS_NAME
from understudy.queries.runs import anonymize_by_register
from understudy.sources.database import Database
from understudy.sources.lexicon import Lexicon

ORIGINALS_SCHEMA = "pii_type string, original string"


def make_settings(given_names, family_names):
    words = {"given": given_names.split(), "family": family_names.split()}
    entries = frozenset((word, kind, "pt_PT") for kind in words for word in words[kind])
    return Settings(SECRET, Lexicon(entries))


TINY_LEXICON_SETTINGS = make_settings("Ana Rui", "Paz Sá Luz Mar")
# Four of the eight possible two-word names are originals, so the other four are all needed as pseudonyms.
FIRST_BATCH = [("name", f"Ana {family}") for family in ("Paz", "Sá", "Luz", "Mar")]
FIRST_BATCH += [
    ("email", "Ana Paz"),
    ("email", "ana@x.example"),
    ("phone", "+351 912 345 678"),
]
# Likewise, half of the 1,000 possible numbers with this country code are originals.
FIRST_BATCH += [("phone", f"00351{n:03}") for n in range(0, 1000, 2)]
SECOND_BATCH = [("name", f"person {n}") for n in range(300)] + [
    ("name", "Rui Paz"),
    ("name", None),
]


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("register"))
    for load_no, rows in enumerate(
        [FIRST_BATCH * 2, FIRST_BATCH + SECOND_BATCH], start=1
    ):
        assert UniquePseudonymRegistry(spark, path, TINY_LEXICON_SETTINGS).add_load(
            load_no, create_df(spark, ORIGINALS_SCHEMA, *rows)
        )
    return UniquePseudonymRegistry(spark, path, TINY_LEXICON_SETTINGS)


def test_pseudonyms_are_unique_and_differ_from_originals_at_full_capacity(register):
    entries = register.read().collect()
    assert sorted(entry[:2] for entry in entries) == sorted(
        FIRST_BATCH + SECOND_BATCH[:-1]
    )
    assert len({(entry.pii_type, entry.pseudonym) for entry in entries}) == len(entries)
    for entry in entries:
        assert entry.first_load == (1 if entry[:2] in FIRST_BATCH else 2)
        assert (entry.pii_type, entry.pseudonym) not in FIRST_BATCH + SECOND_BATCH * (
            entry.first_load - 1
        )


def test_pseudonyms_are_realistic_and_names_lengthen_only_as_needed(register):
    for pii_type, original, first_load, n_words, pseudonym in register.read().collect():
        assert n_words == ({1: 2, 2: 6}[first_load] if pii_type == "name" else None)
        patterns = {
            "name": f"(Ana|Rui)( (Paz|Sá|Luz|Mar)){{{(n_words or 1) - 1}}}",
            "email": r"(ana|rui)\.(paz|sa|luz|mar)\d{1,6}@example\.(com|org|net)",
            "phone": (
                r"00351\d{3}" if original.isdigit() else r"\+351 \d{3} \d{3} \d{3}"
            ),
        }
        assert re.fullmatch(patterns[pii_type], pseudonym)


def test_entries_depend_on_secret_but_not_on_row_order_or_later_loads(
    spark, register, tmp_path
):
    subset_rows = [row for row in reversed(FIRST_BATCH) if not row[1].isdigit()]
    stored_df = register.read().filter("first_load = 1 AND original NOT LIKE '00351%'")
    same_secret_registry, other_secret_registry = (
        UniquePseudonymRegistry(
            spark, f"{tmp_path}/{i}", replace(TINY_LEXICON_SETTINGS, secret=secret)
        )
        for i, secret in enumerate([SECRET, "another made-up secret"])
    )
    with losing_shuffle_output(spark):
        for registry in (same_secret_registry, other_secret_registry):
            registry.add_load(
                1, create_df(spark, ORIGINALS_SCHEMA, *subset_rows).repartition(3)
            )
    assert_same_rows(same_secret_registry.read(), stored_df)
    assert (
        other_secret_registry.read()
        .intersect(stored_df)
        .filter("pii_type != 'name'")
        .isEmpty()
    )


def test_duplicate_load_or_exhausted_pseudonyms_leave_registry_unchanged(
    spark, register, tmp_path
):
    mtimes_before = get_file_mtimes(register.path)
    assert not register.add_load(
        2, create_df(spark, ORIGINALS_SCHEMA, ("name", "late"))
    )
    with pytest.raises(PseudonymsExhaustedError):
        register.add_load(
            3,
            create_df(spark, ORIGINALS_SCHEMA, ("name", "late"), ("phone", "00351001")),
        )
    assert get_file_mtimes(register.path) == mtimes_before

    small_registry = UniquePseudonymRegistry(
        spark, str(tmp_path), make_settings("Ana Rui", "Paz")
    )
    with pytest.raises(PseudonymsExhaustedError):
        small_registry.add_load(1, create_df(spark, ORIGINALS_SCHEMA, *FIRST_BATCH[:2]))
    assert (
        small_registry.add_load(1, create_df(spark, ORIGINALS_SCHEMA))
        and small_registry.read().isEmpty()
    )


def test_pseudonyms_are_stable_as_database_grows(spark, tmp_path):
    short_name_settings = replace(TINY_LEXICON_SETTINGS, name_length=2)

    def make_database(n_people):
        rows = [
            (f"p{'e' * n}", {"memo": f"ask p{'e' * n}.".ljust(60)})
            for n in range(n_people)
        ]
        df = create_df(
            spark, "name string, more struct<memo: string>", *rows, (" ", None)
        )
        return Database({"t": df})

    def run_job(n_people):
        registry = UniquePseudonymRegistry(
            spark, f"{tmp_path}/register", TINY_LEXICON_SETTINGS
        )
        source = make_database(n_people)
        target = f"{tmp_path}/{n_people}"
        result = anonymize_database(
            source, target, short_name_settings, register=registry
        )
        assert not any(result.report["colliding_originals"].values())
        output_rows = result.tables()["t"].filter("name != ' '").collect()
        assert all(row.more.memo.startswith(f"ask {row.name}.") for row in output_rows)
        return {row.name for row in output_rows}

    first_run_names = run_job(4)
    second_run_names = run_job(40)
    assert (len(first_run_names), len(second_run_names)) == (
        4,
        40,
    ) and first_run_names < second_run_names

    findings = audit_run(make_database(40), f"{tmp_path}/40", short_name_settings)
    assert not any(entry["colliding"] for entry in findings["collisions"])


def test_unregistered_original_raises(spark, register):
    anonymizer = RegistryAnonymizer(
        TINY_LEXICON_SETTINGS.anonymizer_knowing(None), register.read(), SECRET
    )
    with pytest.raises(Exception, match="not in the register"):
        anonymizer.table(
            create_df(spark, "name string", ("stranger",)), {"name": AS_NAME}
        ).collect()


def test_database_run_maps_each_original_to_one_short_pseudonym(spark, folder, model):
    cells = [cell for cell in model.cells if cell.is_treated]
    rows = anonymize_by_register(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*cell.place, bf.masked(cell.parts)) for cell in cells],
    )

    new_values = {row[:3]: row.new_value for row in rows}
    replaced_cells = [
        cell
        for cell in cells
        if cell.route == "replaced" and cell.table != "legacy_records"
    ]
    pairs = {(cell.parts[0][1:], new_values[cell.place]) for cell in replaced_cells}
    assert (
        len(pairs)
        == len({original for original, _ in pairs})
        == len({pseudonym for _, pseudonym in pairs})
    )
    assert all(
        len(pseudonym.split()) == 2
        for (pii_type, _), pseudonym in pairs
        if pii_type == "name"
    )
