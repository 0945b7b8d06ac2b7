"""Detect columns that contain email addresses, phone numbers or person names.

A column is classified by keywords in its name and by a vote among its distinct sampled values.
Strings at a nested path are classified like a column named after the path's last key.
"""

from collections.abc import Callable, Container

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, StringType

from understudy.functions import segments
from understudy.functions.characters import has_match
from understudy.functions.expressions import Sql, quoted
from understudy.functions.patterns import (
    BASIC_RULES,
    EMAIL,
    MAX_NAME_LENGTH,
    NAME,
    PHONE,
)
from understudy.functions.values import (
    has_name_shape,
    looks_like_email,
    looks_like_phone,
)
from understudy.operators.cells import (
    COLUMN_KEY,
    COLUMN_KEY_SCHEMA,
    all_string_paths,
    beside,
    distinct_values,
    melt,
    nested_string_paths,
    schema_frame,
)
from understudy.operators.frames import (
    create_local_frame,
    string_columns,
    summarize,
    with_sql,
)
from understudy.operators.nested import StringPaths, is_map_key, get_leaves
from understudy.operators.sampling import sample_values
from understudy.plans.rules import DEFAULT_RULES, PROSE_LENGTH, DetectionRules
from understudy.plans.treatments import Plan, ColumnTreatment
from understudy.sources.database import Database, Tables
from understudy.sources.lexicon import Lexicon

# A column is assigned the first of these PII types that it qualifies for.
_PRECEDENCE = (EMAIL, PHONE, NAME)

_HAS_PATTERN = f"{segments.span_count(segments.split_text('value', BASIC_RULES))} > 0"

# Adds an ``is_person`` flag for each ``value`` in a sample.
NameVote = Callable[[DataFrame], DataFrame]


def keyword_flags(
    column_name: Sql, rules: DetectionRules = DEFAULT_RULES
) -> dict[str, Sql]:
    """Return an independent flag per keyword list for whether the column name matches it."""
    keywords = {
        "email_hit": rules.email_keywords,
        "phone_hit": rules.phone_keywords,
        "name_hit": rules.name_keywords,
        "veto_hit": rules.veto_keywords,
    }
    return {
        flag: has_match(column_name, rules.keyword_pattern(words))
        for flag, words in keywords.items()
    }


def mentions_person(value: Sql, lexicon: Lexicon) -> Sql:
    """Check that a value is short enough to be a name and contains a known given name."""
    return f"(length({value}) <= {MAX_NAME_LENGTH} AND {lexicon.has_given_name(value)})"


def looks_like_person(lexicon: Lexicon) -> Sql:
    """Build the default name predicate: ``value`` has a known given name or a name-like format."""
    return f"({mentions_person('value', lexicon)} OR {has_name_shape('value')})"


def lexicon_vote(lexicon: Lexicon) -> NameVote:
    """Return a ``NameVote`` that applies ``looks_like_person``."""
    return lambda sample: with_sql(sample, {"is_person": looks_like_person(lexicon)})


def with_pattern_votes(cells: DataFrame) -> DataFrame:
    """Add the ``votes_email`` and ``votes_phone`` flags for each value."""
    return with_sql(
        cells,
        {
            "votes_email": looks_like_email("value"),
            "votes_phone": looks_like_phone("value"),
        },
    )


def count_votes(
    values: DataFrame, is_person: Sql, is_name_voter: Sql = "true"
) -> DataFrame:
    """Count voters and PII matches per column, given distinct ``values`` with pattern votes."""
    return summarize(
        values,
        COLUMN_KEY,
        voters="count(*)",
        email_hits="count_if(votes_email)",
        phone_hits="count_if(votes_phone)",
        name_voters=f"count_if({is_name_voter})",
        name_hits=f"count_if({is_name_voter} AND {is_person})",
    )


def sample_votes(
    sample: DataFrame, is_person: Sql, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Count the votes in a sample, using at most ``rules.sample_size`` values per column."""
    voters = with_pattern_votes(sample.filter(f"sample_rank <= {rules.sample_size}"))
    return count_votes(voters, is_person, f"sample_rank <= {rules.name_voters}")


def classify_votes(
    votes: DataFrame,
    rules: DetectionRules = DEFAULT_RULES,
    name_column: str = "column_name",
) -> DataFrame:
    """Assign a PII type to each column from its vote counts and name.

    Adds the keyword flags, ``<type>_keyword`` and ``is_<type>`` for each PII type, the selected
    ``pii_type`` and its ``reason``: ``keyword`` or ``content``.
    """
    by_keyword = {
        EMAIL: "email_hit",
        PHONE: "phone_hit AND NOT email_hit",
        NAME: "name_hit AND NOT veto_hit",
    }
    by_content = {
        EMAIL: f"email_hits * 100 > voters * {rules.email_percent}",
        PHONE: f"phone_hits * 100 > voters * {rules.phone_percent}",
        NAME: f"name_hits * 100 > name_voters * {rules.name_percent} AND NOT veto_hit",
    }
    flags, type_cases, reason_cases = {}, [], []
    for pii_type in _PRECEDENCE:
        condition = f"{by_keyword[pii_type]} OR {by_content[pii_type]}"
        flags |= {
            f"{pii_type}_keyword": by_keyword[pii_type],
            f"is_{pii_type}": condition,
        }
        type_cases.append(f"WHEN {condition} THEN '{pii_type}'")
        reason_cases.append(
            f"WHEN {condition} THEN IF({by_keyword[pii_type]}, 'keyword', 'content')"
        )
    labels = {
        "pii_type": f"CASE {' '.join(type_cases)} END",
        "reason": f"CASE {' '.join(reason_cases)} END",
    }
    return with_sql(with_sql(votes, keyword_flags(name_column, rules)), flags | labels)


def classify_votes_by_last_key(
    votes: DataFrame, tables: Tables, rules: DetectionRules
) -> DataFrame:
    """Apply ``classify_votes`` to columns and nested paths, naming each path by its last key."""
    key_rows = [
        (name, *entry)
        for name, table in tables.items()
        for entry in StringPaths.nested_in(table.schema).last_keys.items()
    ]
    last_keys = create_local_frame(
        votes.sparkSession, key_rows, f"{COLUMN_KEY_SCHEMA}, last_key string"
    )
    named_votes = with_sql(
        beside(votes, last_keys), {"last_key": "coalesce(last_key, column_name)"}
    )
    return classify_votes(named_votes, rules, name_column="last_key")


def classify_cells(
    cells: DataFrame, is_person: Sql, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Sample and classify every column present in ``cells``."""
    return classify_votes(
        sample_votes(sample_values(cells, rules.sample_size), is_person, rules), rules
    )


def classify_strings(
    cells: DataFrame,
    name_vote: NameVote,
    rules: DetectionRules = DEFAULT_RULES,
    detect_text_by_pattern: bool = False,
) -> DataFrame:
    """Return ``sampled``, ``pii_type``, ``reason``, ``is_text`` and ``is_key`` per schemaless path.

    Keywords are matched against a path's last key, using the shortest if several keys produce the
    same path. A path is TEXT if it contains a long string, unless it holds object keys.

    Args:
        cells: string cells with ``last_key`` and ``is_key`` columns. Scanned three times.
        detect_text_by_pattern: whether an email or phone also marks an unclassified path as TEXT.
    """
    key_stats = summarize(
        cells,
        [*COLUMN_KEY, "last_key", "is_key"],
        longest="max(length(value))",
        has_pattern=f"bool_or({_HAS_PATTERN if detect_text_by_pattern else 'false'})",
    )
    path_stats = summarize(
        key_stats,
        COLUMN_KEY,
        last_key="min_by(last_key, struct(length(last_key), last_key))",
        is_long=f"max(longest) > {PROSE_LENGTH}",
        has_pattern="bool_or(has_pattern)",
        is_key="bool_and(is_key)",
    )
    sample = name_vote(sample_values(cells, rules.sample_size))
    votes = sample_votes(sample, "is_person", rules).join(path_stats, COLUMN_KEY)
    return classify_votes(votes, rules, name_column="last_key").selectExpr(
        *(*COLUMN_KEY, "int(voters) AS sampled", "pii_type", "reason"),
        "NOT is_key AND (is_long OR (has_pattern AND pii_type IS NULL)) AS is_text",
        "is_key",
    )


def select_detection_cells(tables: Tables, *rule_sets: DetectionRules) -> DataFrame:
    """Select the cells required for PII detection.

    A non-string column is classified by keywords alone, provided it has a value. It is read only if
    its name matches a keyword, and its values become empty strings, which match no PII type.
    """

    def with_placeholders(df: DataFrame) -> DataFrame:
        atomic_cols = {
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        }
        non_string_cols = atomic_cols - set(string_columns(df))
        keyword_cols = (
            name
            for name in non_string_cols
            if any(rules.has_keyword(name) for rules in rule_sets)
        )
        return with_sql(
            df, {name: f"nvl2({quoted(name)}, '', NULL)" for name in keyword_cols}
        )

    prepared_tables = {name: with_placeholders(table) for name, table in tables.items()}
    return melt(prepared_tables, all_string_paths(prepared_tables))


def classify_tables(
    tables: Tables, lexicon: Lexicon, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``pii_type``, ``reason`` and ``rewritten`` flag of each column and nested path."""
    sample = sample_values(select_detection_cells(tables, rules), rules.sample_size)
    votes = sample_votes(sample, looks_like_person(lexicon), rules)
    nested_paths = nested_string_paths(tables)
    path_rows = [
        (table, path, None, True)
        for table in nested_paths
        for path in nested_paths[table]
    ]
    columns = schema_frame(tables)
    fields = columns.union(
        create_local_frame(columns.sparkSession, path_rows, columns.schema.toDDL())
    )
    return beside(fields, classify_votes_by_last_key(votes, tables, rules)).selectExpr(
        *COLUMN_KEY,
        "pii_type",
        "reason",
        "is_string AND pii_type IS NOT NULL AS rewritten",
    )


def classify_other_types(tables: Tables, rules: DetectionRules = DEFAULT_RULES) -> Plan:
    """Classify non-string columns and nested fields by keyword only."""
    fields = [
        (name, leaf.path, leaf.last_key)
        for name, table in tables.items()
        for leaf in get_leaves(table.schema)
        if not isinstance(leaf.kind, StringType)
    ]
    spark = next(iter(tables.values())).sparkSession
    fields_df = create_local_frame(
        spark, fields, f"{COLUMN_KEY_SCHEMA}, last_key string"
    )
    zero_votes = dict.fromkeys(
        "voters email_hits phone_hits name_voters name_hits".split(), "0"
    )
    classifications = classify_votes(
        with_sql(fields_df, zero_votes), rules, name_column="last_key"
    )
    rows = classifications.select(*COLUMN_KEY, "pii_type").collect()
    return Plan(
        (table, path, ColumnTreatment(pii_type)) for table, path, pii_type in rows
    )


def compare_rules(
    tables: Tables,
    lexicon: Lexicon,
    custom_rules: DetectionRules,
    default_rules: DetectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each column's PII type under two rule sets, using one sample of the larger size."""
    sample_size = max(custom_rules.sample_size, default_rules.sample_size)
    sample = sample_values(
        select_detection_cells(tables, default_rules, custom_rules), sample_size
    )

    def classify(rules: DetectionRules, alias: str) -> DataFrame:
        classifications = classify_votes(
            sample_votes(sample, looks_like_person(lexicon), rules), rules
        )
        return classifications.selectExpr(*COLUMN_KEY, f"pii_type AS {alias}")

    results = (
        classify(default_rules, "default_type"),
        classify(custom_rules, "custom_type"),
    )
    return beside(schema_frame(tables), *results).selectExpr(
        *COLUMN_KEY,
        "default_type",
        "custom_type",
        "default_type IS DISTINCT FROM custom_type AS differs",
    )


def compare_with_full_scan(
    tables: Tables, lexicon: Lexicon, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each string column's PII type from all distinct values with its sampled type."""
    cells = melt(tables)
    is_person = looks_like_person(lexicon)
    votes = count_votes(distinct_values(with_pattern_votes(cells)), is_person)
    full_scan_types = classify_votes(votes, rules).selectExpr(
        *COLUMN_KEY,
        "voters AS n_values",
        "email_hits",
        "phone_hits",
        "name_hits",
        "pii_type AS full_type",
    )
    sample_types = classify_cells(cells, is_person, rules)
    return beside(
        full_scan_types,
        sample_types.selectExpr(*COLUMN_KEY, "pii_type AS sampled_type"),
    )


def detect_class_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Label each column's PII type drift as ``same``, ``new``, ``gone`` or ``reclassified``."""
    return (
        baseline.selectExpr(*COLUMN_KEY, "pii_type AS saved_type")
        .join(
            current.selectExpr(*COLUMN_KEY, "pii_type AS fresh_type"),
            COLUMN_KEY,
            "full",
        )
        .selectExpr(
            "*",
            """CASE WHEN saved_type <=> fresh_type THEN 'same'
                    WHEN saved_type IS NULL THEN 'new'
                    WHEN fresh_type IS NULL THEN 'gone'
                    ELSE 'reclassified' END AS drift""",
        )
    )


def find_text_columns(
    database: Database, pii_columns: Container[tuple[str, str]]
) -> set[tuple[str, str]]:
    """Find the columns and nested paths that may contain free text.

    The declared type is used when available. Otherwise a single long value qualifies a column, as
    does, in an untyped source, an email or phone in a column outside ``pii_columns``. Strings in
    maps always qualify, since each entry may hold a different kind of data.
    """
    tables = database.tables
    has_types = database.declared is not None
    text_columns = {
        key for key in database.declared or () if database.is_declared_text(*key)
    }
    for name, table in tables.items():
        text_columns |= {
            (name, path) for path in StringPaths(table.schema).paths_in_maps
        }
    untyped_paths = (
        nested_string_paths(tables) if has_types else all_string_paths(tables)
    )
    if not any(untyped_paths.values()):
        return text_columns

    def get_search_flag(*key: str) -> dict[str, Sql]:
        return {"is_searched": str(not has_types and key not in pii_columns)}

    is_free_text = f"length(value) > {PROSE_LENGTH} OR (is_searched AND {_HAS_PATTERN})"
    text_cells = melt(tables, untyped_paths, traits=get_search_flag).filter(
        is_free_text
    )
    return text_columns | {
        tuple(row) for row in text_cells.select(*COLUMN_KEY).distinct().collect()
    }


def build_plan(database: Database, classifications: DataFrame) -> Plan:
    """Build a plan from ``classifications``, which has at most one row per column or path.

    Map keys are only scrubbed as free text, since trimming could produce duplicate keys.
    """
    rows = classifications.select(*COLUMN_KEY, "pii_type").collect()
    pii_types = {
        (table, path): pii_type
        for table, path, pii_type in rows
        if pii_type and not is_map_key(path)
    }
    text_columns = find_text_columns(database, pii_types)
    return Plan(
        (
            table,
            path,
            ColumnTreatment(
                pii_types.get((table, path)), (table, path) in text_columns
            ),
        )
        for table, paths in all_string_paths(database.tables).items()
        for path in paths
    )


def detect_plan(
    database: Database, lexicon: Lexicon, rules: DetectionRules = DEFAULT_RULES
) -> Plan:
    """Sample and classify a database, and plan how each string column and path is treated."""
    tables = database.tables
    sample = sample_values(melt(tables, all_string_paths(tables)), rules.sample_size)
    votes = sample_votes(sample, looks_like_person(lexicon), rules)
    return build_plan(database, classify_votes_by_last_key(votes, tables, rules))
