"""Test helpers and edge cases that every corpus operator must handle. All text is synthetic."""

import random
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from understudy.operators.frames import create_local_frame
from understudy.sources.files import Files
from understudy.sources.workspace import get_shared_folder

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for internal or output columns.
CLASHING_COLUMNS = """
    row key count rank weight size part place before changed spans score lang_pred n_hit n_words
    kept component_id n_shingles shard slot tie host path rule verdict payload digest first hash
    length piece segment message conversation sequence_id offset salt
""".split()

_SYLLABLES = {
    "en": "th er ing and ly wh ou ed ea st".split(),
    "de": "sch ein ung ü keit ch pf tz ö ge".split(),
    "fr": "eau é oi que è aux ç elle eux ê".split(),
}


def prose(seed, n_words, lang="en"):
    """Generate synthetic text resembling a language, deterministically for a given seed."""
    rng = random.Random(f"{lang}{seed}")
    syllables = _SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


LONG_TEXT = prose("long", 200_000)
EDGE_CASE_DOCUMENTS = [
    make_document(901, None),
    make_document(902, ""),
    make_document(903, " \n\t "),
    make_document(904, LONG_TEXT),
    make_document(905, prose("twice", 40)),
    make_document(905, prose("twice", 40)),
    make_document(None, prose("no id", 40)),
    make_document(906, prose("no labels", 40), None, None),
    make_document(907, "😀 12 345 \x00"),
    (None, None, None, None, None),
]


def create_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a repartitioned DataFrame with extra columns to expose operator name collisions."""
    df = create_local_frame(spark, rows, schema).repartition(partitions)
    extra_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in [*extra_columns, "a.b"])
    )


def collect_row_counts(df, *columns):
    """Collect a DataFrame into a Counter of row tuples, optionally selecting columns first."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def query_duckdb(statement, data_dir, *tables):
    """Run a DuckDB query over Parquet tables and return a Counter of the result rows."""
    connection = duckdb.connect()
    for table in tables:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return Counter(connection.sql(statement).fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def list_shared_entries(spark):
    """Return the names of the entries in the session's shared directory."""
    return set(Files(spark).names(get_shared_folder(spark)))
