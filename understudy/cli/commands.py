"""CLI command handlers. Each handler's name and docstring are its subcommand and help text."""

import json
import posixpath
from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from understudy.functions.lifelike import COUNTRY_CODES
from understudy.jobs.audit import audit_run
from understudy.jobs.catalog_copy import anonymize_namespace
from understudy.jobs.csv_dump import detect_and_anonymize_csv
from understudy.jobs.database import anonymize_database, load_published_plan
from understudy.jobs.document_store import anonymize_document_store
from understudy.jobs.entity_model import SCORES_FILE, train_and_score
from understudy.jobs.incremental_detection import IncrementalClassStore
from understudy.jobs.inspection import draft_policy
from understudy.jobs.live_database import anonymize_in_place, data_tables
from understudy.jobs.phone_layouts import LAYOUTS_FOLDER, scrub_by_learned_layouts
from understudy.jobs.report import report_replacements
from understudy.jobs.settings import Passes, Settings
from understudy.jobs.tuning import tune_thresholds
from understudy.jobs.typed_documents import anonymize_typed_documents
from understudy.jobs.unique_register import UniquePseudonymRegistry
from understudy.learning.pretrained import load_saved_model
from understudy.operators import numeric_phones
from understudy.operators.cells import COLUMN_KEY, COLUMN_KEY_SCHEMA, melt
from understudy.operators.detection import (
    classify_tables,
    detect_plan,
    lexicon_vote,
    build_plan,
)
from understudy.operators.frames import materialize, create_local_frame, summarize
from understudy.operators.json_columns import (
    JsonColumns,
    get_declared_json_columns,
    detect_json_columns,
)
from understudy.operators.keys import discover_keys
from understudy.operators.phone_layouts import collect_layouts_if_small, phones_on_file
from understudy.operators.prose import get_known_names
from understudy.operators.variants import classify_variants, has_variants
from understudy.plans.policy import Policy
from understudy.plans.rules import DEFAULT_RULES, DetectionRules
from understudy.plans.treatments import Plan, ColumnTreatments
from understudy.sources.database import Database
from understudy.sources.files import Files
from understudy.sources.jdbc import ConnectionSettings, SqlDatabase
from understudy.sources.json_lines import read_export
from understudy.sources.lexicon import Lexicon
from understudy.sources.parquet import LEXICON_TABLE, SUFFIX, ParquetFolder
from understudy.sources.workspace import Scratch
from understudy.streaming.base import ClassificationSnapshot
from understudy.streaming.feed import FeedAnonymizationJob

SQL_SOURCE = "sql"
VOTE_TYPES = ("email", "phone", "name")
KEYWORD_LISTS = (*VOTE_TYPES, "veto")

_MAX_DISPLAY_ROWS = 100


def detect(spark: SparkSession, arguments: Namespace) -> None:
    """show which columns hold personal data, changing nothing"""
    with _open_source_database(spark, arguments) as source:
        lexicon = _load_lexicon(spark, arguments)
        rules = _rules(spark, arguments)
        classes = materialize(classify_tables(source.tables, lexicon, rules))
        if has_variants(
            source.tables, json_columns := _json_columns(source, arguments)
        ):
            vote = lexicon_vote(lexicon)
            nested_classes = classify_variants(
                source, vote, rules, arguments.data_keys, json_columns
            )
            nested_classes = nested_classes.selectExpr(
                "*", "pii_type IS NOT NULL AS rewritten"
            )
            column_classes = classes.join(
                create_local_frame(spark, json_columns, COLUMN_KEY_SCHEMA),
                COLUMN_KEY,
                "anti",
            )
            classes = column_classes.union(
                nested_classes.select(column_classes.columns)
            )
        _show_column_report(classes)
        if arguments.save:
            Files(spark).write_json(
                arguments.save, [row.asDict() for row in classes.collect()]
            )
        if arguments.draft_policy:
            _show_column_report(
                draft_policy(
                    source.tables, build_plan(source, classes), arguments.draft_policy
                )
            )


def database(spark: SparkSession, arguments: Namespace) -> None:
    """anonymize all tables into a new folder, resuming a stopped run"""
    settings = _settings(spark, arguments)
    with _open_source_database(spark, arguments) as source:
        result = anonymize_database(
            source,
            arguments.target,
            settings,
            register=arguments.register
            and UniquePseudonymRegistry(spark, arguments.register, settings),
            keep_review=bool(arguments.review),
            keep_mapping=bool(arguments.mapping),
        )
    if arguments.review:
        result.review().write.parquet(arguments.review)
    if arguments.mapping:
        result.mapping().write.parquet(arguments.mapping)
    _print_json({**result.report, "preview": result.preview()})


def audit(spark: SparkSession, arguments: Namespace) -> None:
    """check a finished run for damaged data, leaked originals and merged people"""
    with _open_source_database(spark, arguments) as source:
        _print_json(audit_run(source, arguments.target, _settings(spark, arguments)))


def report(spark: SparkSession, arguments: Namespace) -> None:
    """count what a run replaces, per type and per column, changing nothing"""
    settings = _settings(spark, arguments)
    plan = (
        load_published_plan(spark, arguments.like, settings) if arguments.like else None
    )
    with _open_source_database(spark, arguments) as source:
        _print_json(report_replacements(source, settings, plan))


def live(spark: SparkSession, arguments: Namespace) -> None:
    """anonymize in place the SQL database that the environment names"""
    sql_db = SqlDatabase(spark, ConnectionSettings.from_environment())
    settings = _settings(spark, arguments)
    _print_json(
        asdict(anonymize_in_place(sql_db, settings, arguments.key, arguments.find_keys))
    )


def catalog(spark: SparkSession, arguments: Namespace) -> None:
    """copy a catalog namespace into an anonymized twin"""
    text_columns = arguments.text_column and [
        tuple(c.split(".", 1)) for c in arguments.text_column
    ]
    settings = _settings(spark, arguments)
    _show_column_report(
        anonymize_namespace(
            spark, arguments.source, arguments.target, settings, text_columns
        )
    )


def csv(spark: SparkSession, arguments: Namespace) -> None:
    """turn a table's CSV export into an anonymized one"""
    treatments = detect_and_anonymize_csv(
        spark,
        arguments.source,
        arguments.target,
        StructType.fromDDL(arguments.schema),
        _settings(spark, arguments),
        source_line_end="\r\n" if arguments.crlf else "\n",
        multi_line=not arguments.single_line,
    )
    _print_treatments(treatments)


def documents(spark: SparkSession, arguments: Namespace) -> None:
    """anonymize the JSON export of a document store"""
    lines = _read_lines(spark, arguments.source)
    result = anonymize_document_store(
        lines, arguments.target, _settings(spark, arguments)
    )
    totals = {name: f"sum({name})" for name in ("strings", "changed_strings")}
    _show_column_report(
        summarize(
            result.report(), ["collection_name"], treated_paths="count(*)", **totals
        )
    )
    print(
        f"{result.quarantine().count()} lines quarantined; the report is in {result.state}"
    )


def nested(spark: SparkSession, arguments: Namespace) -> None:
    """anonymize a Parquet table with strings inside structs, arrays and maps"""
    table = spark.read.parquet(arguments.source)
    settings = _settings(spark, arguments)
    key_columns = [name for name in table.columns if name == arguments.key]
    table_name = posixpath.basename(arguments.source.rstrip("/")).removesuffix(SUFFIX)
    _print_treatments(
        anonymize_typed_documents(
            table, table_name, arguments.target, settings, key_columns
        )
    )


def feed(spark: SparkSession, arguments: Namespace) -> None:
    """anonymize a table's change feed as it arrives"""
    settings = _settings(spark, arguments)
    snapshot = ClassificationSnapshot(spark, arguments.target)
    if not snapshot.exist():
        with _open_source_database(spark, arguments) as source:
            plan = settings.plan(source)
            snapshot.save(plan, get_known_names(source.tables, plan))
    job = FeedAnonymizationJob(
        spark, arguments.target, *snapshot.load(arguments.table, settings)
    )
    schema = spark.read.parquet(arguments.changes).schema
    change_stream = spark.readStream.schema(schema).parquet(arguments.changes)
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    job.start(change_stream, **trigger).awaitTermination()


def track(spark: SparkSession, arguments: Namespace) -> None:
    """keep the classes of growing tables current, reading only their new files"""
    class_store = IncrementalClassStore(
        spark, arguments.target, _settings(spark, arguments)
    )
    print(
        f"{class_store.add_new_files(ParquetFolder(spark, arguments.source))} new files"
    )
    if class_store.latest():
        _show_column_report(
            class_store.classes().drop("load_no", "last_key", "is_string")
        )


def keys(spark: SparkSession, arguments: Namespace) -> None:
    """show every minimal set of columns that identifies a table's rows"""
    with _open_source_database(spark, arguments) as source:
        _show_column_report(discover_keys(source.tables))


def register(spark: SparkSession, arguments: Namespace) -> None:
    """enter a run's originals in a register of short stand-ins that never collide"""
    settings = _settings(spark, arguments)
    registry = UniquePseudonymRegistry(spark, arguments.target, settings)
    with _open_source_database(spark, arguments) as source:
        registry.add_database(source, settings.plan(source))
    _show_column_report(
        summarize(registry.read(), ["pii_type", "first_load"], originals="count(*)")
    )


def layouts(spark: SparkSession, arguments: Namespace) -> None:
    """learn how the phone columns write numbers, and try those layouts on the prose"""
    settings = _settings(spark, arguments)
    with _open_source_database(spark, arguments) as source:
        plan = settings.plan(source)
        key = source.common_key
        result = scrub_by_learned_layouts(
            phones_on_file(source.tables, plan),
            melt(source.tables, plan.prose().columns(), key),
            key,
            settings.pseudonyms,
            arguments.target,
            arguments.least_phones,
        )
    result.per_layout.orderBy("n_spans", "layout", ascending=False).show(
        _MAX_DISPLAY_ROWS, False
    )
    print(
        f"{result.uncovered.count()} matches of the fixed pattern lie outside these spans"
    )


def numbers(spark: SparkSession, arguments: Namespace) -> None:
    """find the phones that are stored as numbers, and draft the policy that replaces them"""
    rules = _rules(spark, arguments)
    with _open_source_database(spark, arguments) as source, Scratch(spark) as scratch:
        plan = detect_plan(
            replace(source, declared={}), _load_lexicon(spark, arguments), rules
        )
        json_columns = _json_columns(source, arguments)
        plan = Plan(entry for entry in plan if entry[:2] not in json_columns)
        cells = numeric_phones.extract_table_numbers(
            source.tables, arguments.data_keys, json_columns
        )
        if arguments.documents:
            cells = numeric_phones.extract_document_numbers(
                _read_lines(spark, arguments.documents)
            )
        known_phones = phones_on_file(source.tables, plan)
        field_classes = scratch.stage(
            numeric_phones.classify_numeric_fields(cells, known_phones, scratch, rules)
        )
        field_classes.filter("by_vote").orderBy("on_file", ascending=False).show(
            _MAX_DISPLAY_ROWS, False
        )
        if arguments.draft_policy:
            numeric_phones.build_phone_policy(field_classes).save(
                spark, arguments.draft_policy
            )


def tune(spark: SparkSession, arguments: Namespace) -> None:
    """fit the vote thresholds to hand-classified columns, and cross-validate them"""
    ground_truth = Policy.load(spark, arguments.truth)
    vote = lexicon_vote(_load_lexicon(spark, arguments))
    labels = {key: treatment.pii_type for key, treatment in ground_truth.rules.items()}
    rules = _rules(spark, arguments)
    with _open_source_database(spark, arguments) as source:
        ground_truth.check(source.tables)
        _show_column_report(
            tune_thresholds(
                source.tables, labels, arguments.by, vote, arguments.target, rules
            )
        )


def learn(spark: SparkSession, arguments: Namespace) -> None:
    """train a model of people, places, firms and other entities on marked examples"""
    examples = spark.read.parquet(arguments.source)
    folds = (examples.filter(examples["fold"] == fold) for fold in ("train", "test"))
    train_and_score(*folds, arguments.target, _load_lexicon(spark, arguments))
    _print_json(Files(spark).read_json(f"{arguments.target}/{SCORES_FILE}"))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    path = path.rstrip("/")
    return (
        spark.read.parquet(path) if path.endswith(SUFFIX) else read_export(spark, path)
    )


@contextmanager
def _open_source_database(
    spark: SparkSession, arguments: Namespace
) -> Iterator[Database]:
    if arguments.source != SQL_SOURCE:
        yield ParquetFolder(spark, arguments.source).discover(key=arguments.key)
        return
    sql_db = SqlDatabase(spark, ConnectionSettings.from_environment())
    with Scratch(spark) as scratch:
        yield sql_db.snapshot(data_tables(sql_db), arguments.key, scratch)


def _json_columns(source: Database, arguments: Namespace) -> JsonColumns:
    declared = get_declared_json_columns(source)
    return (
        declared | detect_json_columns(source.tables)
        if arguments.json_columns
        else declared
    )


def _rules(spark: SparkSession, arguments: Namespace) -> DetectionRules:
    """Return the saved or default detection rules with CLI overrides and extra keywords applied."""
    rules = (
        DetectionRules.load(spark, arguments.rules)
        if arguments.rules
        else DEFAULT_RULES
    )
    options = vars(arguments)
    numeric_options = ["sample_size", *(f"{kind}_percent" for kind in VOTE_TYPES)]
    return replace(
        rules,
        whole_words=rules.whole_words or arguments.whole_words,
        **{
            name: options[name] for name in numeric_options if options[name] is not None
        },
        **{
            f"{kind}_keywords": (
                *getattr(rules, f"{kind}_keywords"),
                *options[f"{kind}_keyword"],
            )
            for kind in KEYWORD_LISTS
        },
    )


def _settings(spark: SparkSession, arguments: Namespace) -> Settings:
    return Settings(
        secret=arguments.secret,
        lexicon=_load_lexicon(spark, arguments),
        locale=arguments.locale,
        name_length=arguments.name_length,
        rules=_rules(spark, arguments),
        policy=Policy.load(spark, arguments.policy) if arguments.policy else Policy(),
        passes=Passes(arguments.passes),
        extended_patterns=arguments.extended_patterns,
        all_columns_as_text=arguments.all_columns_as_text,
        entity_model=arguments.entity_model
        and load_saved_model(spark, arguments.entity_model),
        ignore_case=arguments.ignore_case,
        max_length=arguments.max_length,
        country_codes=tuple(arguments.country_code or COUNTRY_CODES),
        extended_json=arguments.extended_json,
        most_field_names=arguments.data_keys,
        phone_layouts=_load_phone_layouts(spark, arguments.phone_layouts),
        numeric_phones=arguments.numeric_phones,
        json_columns=arguments.json_columns,
    )


def _load_phone_layouts(spark: SparkSession, folder: str | None) -> tuple[str, ...]:
    learned_layouts = (
        collect_layouts_if_small(spark.read.parquet(f"{folder}/{LAYOUTS_FOLDER}"))
        if folder
        else ()
    )
    if learned_layouts is None:
        raise ValueError(
            "too many layouts for a run; learn them with a higher --least-phones"
        )
    return learned_layouts


def _load_lexicon(spark: SparkSession, arguments: Namespace) -> Lexicon:
    if arguments.lexicon:
        return Lexicon.from_table(spark.read.parquet(arguments.lexicon))
    if arguments.source not in (None, SQL_SOURCE) and arguments.run is not catalog:
        source_path = arguments.source.rstrip("/")
        for search_path in (source_path, posixpath.dirname(source_path) or "."):
            folder = ParquetFolder(spark, search_path)
            if LEXICON_TABLE in folder.names():
                return Lexicon.from_table(folder.table(LEXICON_TABLE))
    return Lexicon.built_in()


def _show_column_report(report_df: DataFrame) -> None:
    df = materialize(report_df)
    df.orderBy(*df.columns[:2]).show(df.count(), truncate=False)


def _print_json(report: dict | list) -> None:
    print(json.dumps(report, indent=2, ensure_ascii=False))


def _print_treatments(treatments: ColumnTreatments) -> None:
    _print_json({name: treatment.label for name, treatment in treatments.items()})
