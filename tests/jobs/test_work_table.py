"""Tests for storing an anonymized table and its fingerprints. All addresses are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.support.samples import create_text_df
from understudy.jobs.work_table import FINGERPRINTS, WorkTable, count_originals
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import AS_EMAIL
from understudy.sources.database import Database


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_all_files_use_zstd_unless_codec_is_configured(
    spark, pseudonyms, tmp_path, chosen, codec
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    database = Database({"people": create_text_df(session, ["eva@example.org"])})
    WorkTable(database, "people", {"text": AS_EMAIL}).write(
        Anonymizer(pseudonyms), f"{tmp_path}/t"
    )
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert [footer.row_group(0).column(1).compression for footer in footers] == [
        codec,
        codec,
    ]


@pytest.mark.parametrize(
    ("options", "n_digits"), [({}, 32), ({"may_collide": True}, 48)]
)
def test_records_pseudonyms_only_if_they_may_collide(
    spark, pseudonyms, tmp_path, options, n_digits
):
    people_df = create_text_df(
        spark, ["eva@example.org", "rui@example.org", "eva@example.org", "none", None]
    )
    work_table = WorkTable(
        Database({"people": people_df}), "people", {"text": AS_EMAIL}, **options
    )
    _, output_dirs = work_table.write(Anonymizer(pseudonyms), f"{tmp_path}/t")
    fingerprints_df = work_table.notes(output_dirs[FINGERPRINTS])
    assert (
        max(len(row.note) for row in fingerprints_df.collect())
        == len("email::") + n_digits
    )
    assert count_originals(spark, [fingerprints_df]) == {
        "name": 0,
        "email": 2,
        "phone": 0,
    }
