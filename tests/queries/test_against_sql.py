from pathlib import Path

import duckdb
import pytest

from tests.support.samples import assert_same_rows
from understudy.queries import audits, columns, detection, discovery, people, sql

QUERIES = [
    discovery.list_tables,
    discovery.free_text_columns,
    discovery.keyed_scan,
    discovery.discover_table_keys,
    discovery.sample_columns,
    discovery.phone_format_profile,
    detection.column_keyword_match,
    detection.name_shape_filter,
    detection.person_entity_vote,
    detection.detect_email_columns,
    detection.detect_phone_columns,
    detection.detect_name_columns,
    detection.tune_detection_thresholds,
    discovery.column_value_overlap,
    people.link_person_records,
    people.match_misspelled_names,
    columns.normalize_emails,
    audits.join_preservation_audit,
    audits.frequency_linkage_risk,
]


@pytest.fixture(scope="module")
def connection(folder):
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        yield conn


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, folder, connection, query):
    result_df = query(spark, folder)
    expected = connection.sql(sql.get_query_sql(query.__name__))
    assert result_df.columns == list(expected.columns)
    assert_same_rows(result_df, expected.fetchall())
