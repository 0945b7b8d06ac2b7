"""Jobs that update a stored table across runs. All test data and secrets are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support.samples import (
    LEXICON,
    assert_same_rows,
    create_df,
    get_file_mtimes,
    create_text_df,
)
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.jobs.incremental import append_new_rows
from understudy.jobs.mapping_store import MappingStore
from understudy.jobs.releases import write_releases
from understudy.jobs.rescrub import ScrubbedCopy
from understudy.jobs.write_back import ChangeSetError, merge_changes
from understudy.operators.prose import SpanFinder
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import AS_NAME, AS_FREE_TEXT
from understudy.sources.batches import AppendOnlyTable, VersionedTable

ROWS = [(1, "a", 10), (2, "b", 20), (3, None, 30)]
CHANGES_SCHEMA = "id bigint, note string"


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path / "table"))
    versioned_table.add(create_df(spark, f"{CHANGES_SCHEMA}, n int", *ROWS))
    return versioned_table


def test_merge_updates_only_changed_cells_and_keeps_previous_version(spark, table):
    changes_df = create_df(spark, CHANGES_SCHEMA, (1, None), (3, "c"))
    assert merge_changes(table, changes_df, "id") == 2
    assert merge_changes(table, changes_df, "id") == 0
    assert_same_rows(table.read(), [(1, None, 10), (2, "b", 20), (3, "c", 30)])
    assert table.latest() == 2
    assert_same_rows(table.read(1), ROWS)


def test_merge_counts_changes_during_write_and_uses_zstd(spark, table, calls_of):
    count_calls, is_empty_calls = (
        calls_of(type(table.read()), action) for action in ("count", "isEmpty")
    )
    assert (
        merge_changes(
            table, create_df(spark, CHANGES_SCHEMA, (1, "a"), (2, None), (3, "c")), "id"
        )
        == 2
    )
    assert not any("note" in df.columns for (df,) in count_calls + is_empty_calls)
    assert all(path.endswith(".zstd.parquet") for path in table.read().inputFiles())


def test_merge_applies_change_despite_row_hash_collision(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    schema = "id int, one string, other string"
    versioned_table.add(create_df(spark, schema, (1, "a", None)))
    assert (
        merge_changes(versioned_table, create_df(spark, schema, (1, None, "a")), "id")
        == 1
    )
    assert_same_rows(versioned_table.read(), [(1, None, "a")])


def test_each_merge_commits_version_visible_to_other_readers(spark, table):
    reader = VersionedTable(spark, table.path)
    for key, note in [(1, "x"), (1, "y"), (2, "z"), (1, "x")]:
        assert (
            merge_changes(table, create_df(spark, CHANGES_SCHEMA, (key, note)), "id")
            == 1
        )
        assert reader.read().filter(f"id = {key}").collect() == [(key, note, 10 * key)]
    assert reader.latest() == 5
    assert_same_rows(reader.read(), [(1, "x", 10), (2, "z", 20), (3, None, 30)])


@pytest.mark.parametrize(
    "schema, rows",
    [
        (CHANGES_SCHEMA, [(1, "x"), (1, "x")]),
        (CHANGES_SCHEMA, [(1, "x"), (9, "y")]),
        (CHANGES_SCHEMA, [(None, "x")]),
        ("id bigint, other string", [(1, "x")]),
        ("id bigint, n string", [(1, "x")]),
    ],
    ids=["repeated key", "unknown key", "null key", "unknown column", "other type"],
)
def test_merge_rejects_invalid_change_set(spark, table, schema, rows):
    mtimes_before = get_file_mtimes(table.path)
    with pytest.raises(ChangeSetError):
        merge_changes(table, create_df(spark, schema, *rows), "id")
    assert get_file_mtimes(table.path) == mtimes_before


def test_failed_commit_leaves_table_unchanged(table):
    mtimes_before = get_file_mtimes(table.path)
    failing_df = table.read().withColumn(
        "n", F.expr("IF(id = 3, raise_error('made-up fault'), n)")
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.add(failing_df)
    assert get_file_mtimes(table.path) == mtimes_before


def test_incremental_runs_append_each_row_exactly_once(spark, tmp_path):
    target = AppendOnlyTable(spark, str(tmp_path / "copy"))
    source_df = create_text_df(spark, "abcde")

    def run_job(condition, text_expr="upper(text)"):
        batch_df = source_df.filter(condition)
        text_col = F.expr(text_expr)
        return append_new_rows(
            batch_df, target, "id", lambda df: df.withColumn("text", text_col)
        )

    assert run_job("id IN (1, 3)") == 2
    with pytest.raises(Exception, match="made-up fault"):
        run_job("id < 4", "string(raise_error('made-up fault'))")
    assert [
        run_job("id < 4"),
        run_job("id < 4"),
        run_job("false"),
        run_job("true"),
    ] == [2, 0, 0, 1]
    assert_same_rows(
        target.read(), [(0, "A", 2), (1, "B", 1), (2, "C", 2), (3, "D", 1), (4, "E", 5)]
    )


def test_new_names_refresh_only_texts_with_changed_spans(spark, pseudonyms, tmp_path):
    source_df = create_text_df(spark, ["ask eva", "ask Rui Paz", "ask ana", None])
    old_anonymizer, new_anonymizer = (
        Anonymizer(pseudonyms, SpanFinder(create_df(spark, "name string", *zip(names))))
        for names in (["ana"], ["ana", "eva", "Rui Paz"])
    )
    scrubbed_copy = ScrubbedCopy(
        VersionedTable(spark, str(tmp_path)), "id", "text", {"text": AS_FREE_TEXT}
    )
    scrubbed_copy.initialize(source_df, old_anonymizer)
    assert [scrubbed_copy.refresh(source_df, new_anonymizer) for _ in range(2)] == [
        1,
        0,
    ]
    full_refresh_df = new_anonymizer.table(source_df, {"text": AS_FREE_TEXT})
    assert_same_rows(scrubbed_copy.stored.read().select("id", "text"), full_refresh_df)
    assert scrubbed_copy.stored.latest() == 2


def test_stored_pseudonyms_are_stable_across_loads(spark, pseudonyms, tmp_path):
    store = MappingStore(spark, str(tmp_path / "mapping"))
    treatments = {"text": AS_NAME}
    assert store.merge_load(
        1, create_text_df(spark, ["Eva", "Ana", " "]), treatments, pseudonyms
    )
    initial_mapping = dict(store.read().select("original", "pseudonym").collect())
    new_pseudonymizer = Pseudonymizer("a new secret", LEXICON.name_words())
    second_load_df = create_text_df(spark, ["Eva", "Eva", "Rui"])
    assert [
        store.merge_load(2, second_load_df, treatments, new_pseudonymizer)
        for _ in range(2)
    ] == [True, False]
    merged_df = store.read()
    assert (
        initial_mapping.items()
        <= dict(merged_df.select("original", "pseudonym").collect()).items()
    )
    assert_same_rows(
        merged_df.drop("pii_type", "pseudonym"),
        [("Eva", 1, 2, 3), ("Ana", 1, 1, 1), ("Rui", 2, 2, 1)],
    )


def test_releases_do_not_share_pseudonyms_ids_or_row_order(spark, tmp_path):
    people_df = create_text_df(spark, [f"person {i}" for i in range(200)]).withColumn(
        "rank", F.col("id")
    )

    def publish_releases(**secrets):
        words = LEXICON.name_words()
        recipients = {
            name: Anonymizer(Pseudonymizer(secret, words))
            for name, secret in secrets.items()
        }
        write_releases(
            people_df, ["text", "rank"], {"text": AS_NAME}, recipients, str(tmp_path)
        )

    with pytest.raises(ValueError, match="secret"):
        publish_releases(a="same secret", b="same secret")
    assert not get_file_mtimes(tmp_path)
    publish_releases(a="first secret", b="second secret")
    rows_a, rows_b = (
        spark.read.parquet(str(tmp_path / name)).collect() for name in "ab"
    )
    assert list(rows_a[0].asDict()) == ["text", "rank"]
    assert {row.text for row in rows_a}.isdisjoint(row.text for row in rows_b)
    assert sum(x.rank == y.rank for x, y in zip(rows_a, rows_b, strict=True)) < 10
    assert not any(
        b" secret" in path.read_bytes() for path in get_file_mtimes(tmp_path)
    )
