"""End-to-end tests for every CLI command. All rows, numbers and secrets are synthetic."""

import json
import re

import pytest

from tests.support.brute_force import Pseudonyms
from tests.support.samples import LEXICON, SECRET, assert_same_rows, create_df
from understudy.cli import main
from understudy.jobs.settings import Settings
from understudy.sources.batches import AppendOnlyTable

NAME_WORDS = LEXICON.name_words()
EXPECTED_PSEUDONYMS = Pseudonyms(
    SECRET, NAME_WORDS.given, NAME_WORDS.family, NAME_WORDS.layout()
)
NAME = EXPECTED_PSEUDONYMS.of("name", "rui da paz")
EMAIL = EXPECTED_PSEUDONYMS.of("email", "rui@example.org")
USERS_SCHEMA = "id bigint, name string, email string, subject string"


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that passes keywords as ``--option=value`` and returns stdout."""

    def run_command(*args, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        main([*args, *flags])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def source(spark, tmp_path):
    rows = [
        (1, "rui da paz", "rui@example.org", "from Rui da Paz"),
        (2, "", None, "hello"),
    ]
    create_df(spark, USERS_SCHEMA, *rows).write.parquet(
        str(tmp_path / "in/users.parquet")
    )
    return tmp_path / "in"


def test_draft_policy_covers_pii_missed_by_detection(spark, run, source, tmp_path):
    policy = tmp_path / "policy.yaml"
    target = tmp_path / "out"
    mapping = tmp_path / "mapping"
    assert "keyword" in run("detect", source=source, draft_policy=policy)
    options = {"policy": policy, "sample_size": 5, "mapping": mapping}
    assert (
        json.loads(run("database", source=source, target=target, **options))[
            "total_cells"
        ]
        == 5
    )
    assert_same_rows(
        spark.read.parquet(str(target / "users.parquet")),
        [(1, NAME, EMAIL, f"from {NAME}"), (2, "", None, "hello")],
    )
    assert_same_rows(
        spark.read.parquet(str(mapping)),
        [("name", "rui da paz", NAME, 2), ("email", "rui@example.org", EMAIL, 1)],
    )


def test_detect_accepts_thresholds_and_keywords_and_saves_classifications(
    run, source, tmp_path
):
    options = {"email_keyword": "subj", "veto_keyword": "name", "name_percent": 90}
    run("detect", source=source, save=tmp_path / "classes.json", **options)
    saved = json.loads((tmp_path / "classes.json").read_text())
    pii_types = {row["column_name"]: row["pii_type"] for row in saved}
    assert pii_types == {"id": None, "name": None, "email": "email", "subject": "email"}


def test_report_matches_run_and_can_reuse_classifications(
    run, source, tmp_path, monkeypatch
):
    dry_run_report = json.loads(run("report", source=source))
    run_report = json.loads(run("database", source=source, target=tmp_path / "out"))
    originals = {
        row["pii_type"]: row["originals"] for row in dry_run_report["originals"]
    }
    assert (
        originals
        == run_report["distinct_originals"]
        == {"name": 1, "email": 1, "phone": 0}
    )
    changed_cells = {
        row["column_name"]: row["changed_cells"] for row in dry_run_report["cells"]
    }
    assert changed_cells == {"*": 2, "name": 1, "email": 1}
    monkeypatch.delattr(Settings, "plan")
    assert (
        json.loads(run("report", source=source, like=tmp_path / "out"))
        == dry_run_report
    )


def test_catalog_creates_anonymized_copy_of_namespace(spark, run):
    spark.sql("CREATE NAMESPACE desk")
    users_df = create_df(
        spark, "name string, memo string", ("rui da paz", "ask rui da paz")
    )
    users_df.write.saveAsTable("desk.users")
    assert "users" in run(
        "catalog", source="desk", target="safe_desk", text_column="users.memo"
    )
    assert_same_rows(spark.table("safe_desk.users"), [(NAME, f"ask {NAME}")])


def test_json_output_is_partitioned_by_collection(spark, run, tmp_path):
    source = tmp_path / "dump"
    target = tmp_path / "out"
    source.mkdir()
    # The second line is deliberately truncated.
    (source / "users.json").write_text('{"name": "rui da paz"}\n{"name": "rui\n')
    (source / "a+b c.jsonl").write_text("{}\n")
    (source / "notes.txt").write_text("no export")
    assert "1 lines quarantined" in run(
        "documents", source=source, target=target, secret=SECRET
    )
    expected = [(f'{{"name":"{NAME}"}}', "users"), ("{}", "a+b c")]
    assert_same_rows(spark.read.text(str(target)), expected)


def test_anonymizes_nested_fields_in_database_and_single_table(spark, run, tmp_path):
    table_path = str(tmp_path / "in/t.parquet")
    schema = "team array<struct<name: string, n: int>>"
    create_df(spark, schema, ([("rui da paz", 1), None],), (None,)).write.parquet(
        table_path
    )
    report = json.loads(
        run("database", source=tmp_path / "in", target=tmp_path / "copy")
    )
    assert report["columns"]["t"]["team[].name"]["changed_cells"] == 1
    stdout = run("nested", source=table_path, target=tmp_path / "out")
    assert json.loads(stdout) == {"team[].name": "name"}
    for output_path in (tmp_path / "copy/t.parquet", tmp_path / "out"):
        assert_same_rows(
            spark.read.parquet(str(output_path)), [([(NAME, 1), None],), (None,)]
        )


def test_csv_is_classified_and_anonymized_with_extended_patterns(spark, run, tmp_path):
    card = "4111 1111 1111 1111"
    ip_address = "10.0.0.1"
    note = "rui da paz paid for the whole order with {} from {}"
    source = tmp_path / "users.csv"
    target = tmp_path / "out"
    source.write_text(f"name,note\r\nrui da paz,{note.format(card, ip_address)}\r\n")
    options = {"source": source, "target": target, "schema": "name string, note string"}
    stdout = run("csv", "--crlf", "--single-line", "--extended-patterns", **options)
    assert json.loads(stdout)["name"] == "name"
    scrubbed = note.format(
        EXPECTED_PSEUDONYMS.of("phone", card), EXPECTED_PSEUDONYMS.of("ip", ip_address)
    )
    output_df = spark.read.csv(str(target), header=True)
    assert_same_rows(output_df, [(NAME, scrubbed.replace("rui da paz", NAME))])


def test_feed_reuses_classifications_from_first_run(spark, run, source, tmp_path):
    paths = {
        "source": source,
        "changes": tmp_path / "arriving",
        "target": tmp_path / "out",
    }
    for change_id in (1, 2):
        rows = [(i, 1, "rui da paz", None, "x") for i in range(change_id + 1)]
        create_df(spark, f"change_id bigint, {USERS_SCHEMA}", *rows).write.parquet(
            str(paths["changes"]), "append"
        )
        run("feed", table="users", **paths)
        paths["source"] = tmp_path / "not read again"
    output_df = AppendOnlyTable(spark, str(tmp_path / "out/changes")).read()
    assert_same_rows(output_df, [(i, 1, NAME, None, "x") for i in range(3)])
    with pytest.raises(LookupError, match="usres"):
        run("feed", table="usres", **paths)


def test_secret_is_required(monkeypatch):
    monkeypatch.delenv("UNDERSTUDY_SECRET")
    with pytest.raises(SystemExit):
        main(["database", "--source", "in", "--target", "out"])


@pytest.fixture
def phone_book(spark, tmp_path):
    rows = [
        (i, f"(11) 9876-543{i}", 1198765430 + i, f"ring (22) 1234-567{i}")
        for i in range(4)
    ]
    rows = [(*row[:3], row[3].ljust(60, ".")) for row in rows]
    schema = "id bigint, tel string, alt bigint, memo string"
    create_df(spark, schema, *rows).write.parquet(str(tmp_path / "in/book.parquet"))
    return tmp_path / "in"


def test_run_uses_learned_layouts_and_numeric_phone_policy(
    spark, run, phone_book, tmp_path
):
    layouts = tmp_path / "layouts"
    policy = tmp_path / "policy.yaml"
    assert "(99) 9999-9999" in run("layouts", source=phone_book, target=layouts)
    assert "alt" in run("numbers", source=phone_book, draft_policy=policy)
    options = {"policy": policy, "phone_layouts": layouts}
    run("database", source=phone_book, target=tmp_path / "out", **options)
    for row in spark.read.parquet(str(tmp_path / "out/book.parquet")).collect():
        assert row.alt != 1198765430 + row.id
        assert (
            re.match(r"ring \(\d\d\) \d{4}-\d{4}\.", row.memo)
            and "1234-567" not in row.memo
        )


def test_tuned_rules_are_used_by_later_runs(spark, run, tmp_path):
    source = tmp_path / "in"
    cities = ["Vila Nova", "Porto"]
    create_df(spark, "city string", *zip(cities)).write.parquet(
        str(source / "shops.parquet")
    )
    labels = tmp_path / "truth.yaml"
    labels.write_text("tables: {shops: {columns: [{name: city, type: keep}]}}")
    assert "default_errors" in run(
        "tune", source=source, truth=labels, target=tmp_path / "tuned"
    )
    assert "content" in run("detect", source=source)
    assert "content" not in run(
        "detect", source=source, rules=tmp_path / "tuned/rules.json"
    )


def test_keys_track_and_register_commands(spark, run, source, tmp_path):
    assert "[email]" in run("keys", source=source)
    assert "keyword" in run("track", source=source, target=tmp_path / "classes")
    assert run("track", source=source, target=tmp_path / "classes").startswith(
        "0 new files"
    )
    run("register", source=source, target=tmp_path / "register")
    registry_df = AppendOnlyTable(spark, str(tmp_path / "register")).read()
    entries = dict(registry_df.select("original", "n_words").collect())
    assert entries["rui da paz"] == 2 and entries["rui@example.org"] is None


def test_documents_command_accepts_trained_entity_model(run, data_dir, tmp_path):
    tables = data_dir / "sf0.001"
    model = tmp_path / "model"
    scores = json.loads(
        run("learn", source=tables / "annotated_texts.parquet", target=model)
    )
    assert [score["label"] for score in scores] == ["PER", "LOC", "ORG", "MISC", "*"]
    options = {"source": tables / "collection_dump.parquet", "target": tmp_path / "out"}
    assert "quarantined" in run(
        "documents", "--data-keys", entity_model=model, **options
    )
