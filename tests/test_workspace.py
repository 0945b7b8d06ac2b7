"""Tests for the storage of intermediate tables and results."""

import pyarrow.parquet as pq
import pytest

from understudy.sources.workspace import Scratch, store


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_use_zstd_unless_codec_is_configured(spark, tmp_path, chosen, codec):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    df = session.range(3, numPartitions=1).selectExpr("id", "0 AS part")
    with Scratch(session) as scratch:
        staged_dfs = [scratch.stage(df), *scratch.stage_parts(df, "part", 1)]
        for stored_df in [*staged_dfs, store(df, f"{tmp_path}/result")]:
            (metadata,) = map(pq.read_metadata, stored_df.inputFiles())
            assert (metadata.num_rows, metadata.row_group(0).column(0).compression) == (
                3,
                codec,
            )
