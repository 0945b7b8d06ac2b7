"""Detect PII columns and report the evidence for each classification."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from understudy.concurrency import map_concurrently
from understudy.functions import values
from understudy.functions.expressions import Sql, literal, alias_expressions
from understudy.functions.patterns import EMAIL, NAME, PHONE
from understudy.jobs.inspection import draft_policy
from understudy.jobs.tuning import tune_thresholds
from understudy.operators import detection, numeric_phones, profiles
from understudy.operators.cells import COLUMN_KEY, all_string_columns, beside, melt
from understudy.operators.frames import union_all
from understudy.plans.rules import DEFAULT_RULES, NAME_KEYWORDS
from understudy.queries.helpdesk import HelpDeskDataset
from understudy.sources.parquet import CATALOG_TABLE
from understudy.sources.workspace import Scratch, store

WAREHOUSE_TABLES = tuple(
    "region nation customer supplier part orders lineitem events".split()
)

CUSTOM_RULES = replace(
    DEFAULT_RULES,
    sample_size=500,
    email_percent=70,
    name_percent=60,
    name_keywords=(*NAME_KEYWORDS, "field5", "utilizador"),
)

# Hand-labeled ground truth. Other columns have none of these types, except two that vary over time.
_EXPECTED_PII_COLUMNS = {
    NAME: """requester_nome assigned_to_person pessoa full_name owner_nombre reviewer field1 field5
             middle_name""",
    EMAIL: "requester_correio reviewer_contact field2",
    PHONE: "telefone field3 whatsapp",
}
_MIXED_COLUMNS = ("field4", "contact")


def column_keyword_match(spark: SparkSession, folder: str) -> DataFrame:
    """Report which keyword lists match each column name in the catalog."""
    flags = alias_expressions(detection.keyword_flags("column_name"))
    catalog = HelpDeskDataset(spark, folder).table(CATALOG_TABLE)
    return catalog.selectExpr("table_schema", *COLUMN_KEY, *flags)


def name_shape_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return contacts with a plausibly formatted name, with total and capitalized word counts."""
    contacts = HelpDeskDataset(spark, folder).table("contacts")
    return contacts.filter(values.has_name_shape("pessoa")).selectExpr(
        "id",
        "pessoa",
        f"{values.word_count('pessoa')} AS n_words",
        f"{values.capitalized_count('pessoa')} AS n_capitalized",
    )


def person_entity_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per string column, the distinct values containing a given name from the lexicon."""
    data = HelpDeskDataset(spark, folder)
    return profiles.person_votes(data.database_tables, data.lexicon)


def detect_email_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Detect email columns by keyword or by a sample match rate above 50%."""
    return _classify_columns(HelpDeskDataset(spark, folder)).selectExpr(
        *COLUMN_KEY,
        "email_keyword AS keyword_hit",
        "int(voters) AS sampled",
        "int(email_hits) AS hits",
        "is_email",
    )


def detect_phone_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Detect phone number columns by keyword or by a sample match rate above 50%."""
    return _classify_columns(HelpDeskDataset(spark, folder)).selectExpr(
        *COLUMN_KEY,
        "phone_keyword AS keyword_hit",
        "int(voters) AS sampled",
        "int(phone_hits) AS hits",
        "is_phone",
    )


def detect_name_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Detect person name columns by keyword or if over 40% of ten values match, unless vetoed."""
    data = HelpDeskDataset(spark, folder)
    return _classify_columns(
        data, detection.looks_like_person(data.lexicon)
    ).selectExpr(
        *COLUMN_KEY,
        "veto_hit",
        "name_hit",
        "int(name_voters) AS sampled",
        "int(name_hits) AS hits",
        "is_name",
    )


def detect_pii_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every column as a dry run, saving each PII type and reason for review and reuse."""
    data = HelpDeskDataset(spark, folder)
    classes = detection.classify_tables(data.database_tables, data.lexicon)
    return store(classes, data.output("column_classes"))


def detect_custom_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compare column classifications under the default rules and ``CUSTOM_RULES``."""
    data = HelpDeskDataset(spark, folder)
    return detection.compare_rules(data.database_tables, data.lexicon, CUSTOM_RULES)


def detect_whole_word_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Compare column classifications under substring and whole-word keyword matching."""
    data = HelpDeskDataset(spark, folder)
    whole_word_rules = replace(DEFAULT_RULES, whole_words=True)
    comparison = detection.compare_rules(
        data.database_tables, data.lexicon, whole_word_rules
    )
    return comparison.withColumnRenamed("custom_type", "whole_word_type")


def suggest_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Return untreated columns that contain PII, and write them to a draft policy file."""
    data = HelpDeskDataset(spark, folder)
    return draft_policy(data.database_tables, data.plan, data.output("policy.yaml"))


def detect_pii_full_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Classify columns with a full scan to find where the sample-based results differ."""
    data = HelpDeskDataset(spark, folder)
    return detection.compare_with_full_scan(data.database_tables, data.lexicon)


def detect_warehouse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Classify an unseen warehouse and count the cells an unreviewed run would overwrite."""
    data = HelpDeskDataset(spark, folder)
    tables = data.tables(WAREHOUSE_TABLES)
    cell_counts = melt(tables).groupBy(*COLUMN_KEY).count()
    return beside(
        detection.classify_tables(tables, data.lexicon), cell_counts
    ).selectExpr(
        *COLUMN_KEY, "pii_type", "reason", "IF(rewritten, count, 0) AS cells_at_stake"
    )


def saved_plan_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report drift between classifications saved from pre-2024 rows and those of all other rows."""
    data = HelpDeskDataset(spark, folder)
    is_baseline = "created_at < TIMESTAMP_NTZ '2024-01-01'"

    def classify_subset(condition: Sql) -> DataFrame:
        tables = {
            name: table.filter(condition)
            for name, table in data.database_tables.items()
        }
        return detection.classify_tables(tables, data.lexicon)

    baseline = store(classify_subset(is_baseline), data.output("column_classes"))
    return detection.detect_class_drift(
        baseline, classify_subset(f"created_at IS NULL OR NOT {is_baseline}")
    )


def detect_numeric_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Detect integer columns and numeric document fields that hold phone numbers rather than IDs."""
    data = HelpDeskDataset(spark, folder)
    stores = {
        "database": numeric_phones.extract_table_numbers(data.database_tables),
        "documents": numeric_phones.extract_document_numbers(
            data.table("collection_dump")
        ),
    }
    with Scratch(spark) as scratch:
        known_phones = scratch.stage(data.phones_on_file)

        def classify_store(name: str) -> DataFrame:
            fields = numeric_phones.classify_numeric_fields(
                stores[name], known_phones, scratch
            )
            return fields.selectExpr(f"{literal(name)} AS store", "*")

        fields = union_all(map_concurrently(spark, stores, classify_store).values())
        return store(
            fields.withColumnRenamed("column_name", "field_name"),
            data.output("numbers"),
        )


def tune_detection_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Tune detection thresholds on monthly column data and report their errors on held-out tables."""
    data = HelpDeskDataset(spark, folder)
    pii_types = {
        name: pii_type
        for pii_type, names in _EXPECTED_PII_COLUMNS.items()
        for name in names.split()
    }
    true_classes = {
        (table, name): EMAIL if "mail" in name else pii_types.get(name)
        for table, names in all_string_columns(data.database_tables).items()
        for name in names
        if name not in _MIXED_COLUMNS
    }
    month = "year(created_at) * 100 + month(created_at)"
    name_vote = detection.lexicon_vote(data.lexicon)
    return tune_thresholds(
        data.database_tables, true_classes, month, name_vote, data.output("tuning")
    )


def _classify_columns(data: HelpDeskDataset, is_person: Sql = "false") -> DataFrame:
    return detection.classify_cells(melt(data.database_tables), is_person)
