"""Tests for how incremental loads distribute new rows across rewrite tasks."""

from pyspark.sql import functions as F

from tests.support.samples import get_final_plan
from understudy.jobs.incremental import append_new_rows
from understudy.sources.batches import AppendOnlyTable


def test_skewed_new_rows_are_selected_once_and_repartitioned(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    source = session.range(1000, numPartitions=2)
    target = AppendOnlyTable(session, f"{tmp_path}/copy")
    plans = []

    def rewrite(df):
        plans.append(get_final_plan(df))
        return df.withColumn("file", F.input_file_name())

    assert append_new_rows(source.filter("id < 600"), target, "id", rewrite) == 600
    assert append_new_rows(source, target, "id", rewrite) == 400
    assert not any("Join" in plan for plan in plans)
    counts_per_file = (
        target.read().filter("run_no = 2").groupBy("file").count().collect()
    )
    assert max(row["count"] for row in counts_per_file) < 100
