"""Scalability tests for query plans and shared executor storage."""

import re
from types import SimpleNamespace

import pytest

from tests.support.samples import cells, get_final_plan, create_text_df
from understudy.functions.expressions import string_array
from understudy.functions.segments import _build_alternation
from understudy.operators.frames import repartition_small_input
from understudy.operators.prose import SpanFinder, names_on_file, scrub
from understudy.queries import discovery, prose
from understudy.sources.workspace import get_shared_folder


def test_pattern_scrubbing_is_jvm_only_projection(spark, pseudonyms):
    df = spark.range(9).selectExpr("string(id) AS text")
    plan = get_final_plan(scrub(SpanFinder().find(df, "text"), pseudonyms))
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert plan.count("Wednesday") == 1, "each text is searched once"


def test_known_name_lookup_uses_equi_joins_and_column_pruning(spark, folder):
    plan = get_final_plan(prose.scrub_text(spark, folder))
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    scanned_columns = " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {
        "id",
        "description",
        "pessoa",
        "full_name",
    }


def test_word_explodes_share_one_codegen_stage(spark):
    segmented_df = SpanFinder(names_on_file(cells(spark, ["Eva"]))).find(
        create_text_df(spark, ["Eva"]), "text"
    )
    stage_markers = re.findall(
        r"(\S+) Generate (?:pos)?explode", get_final_plan(segmented_df)
    )
    assert len(stage_markers) == 3
    assert len(set(stage_markers)) == 1
    assert stage_markers[0].startswith("*(")


def test_very_long_name_adds_no_extra_file_scan(spark, tmp_path):
    long_name = " ".join(["eva"] * 40)
    create_text_df(spark, [f"to {long_name}, eva"]).write.parquet(
        str(tmp_path / "texts")
    )
    finder = SpanFinder(names_on_file(cells(spark, ["Rui", long_name])))
    segmented_df = finder.find(spark.read.parquet(str(tmp_path / "texts")), "text")
    assert get_final_plan(segmented_df).count("FileScan") == 2
    assert [segment.original for segment in segmented_df.first().segments] == [
        "to ",
        long_name,
        ", eva",
    ]


def test_known_name_lookup_shuffles_table_once(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "texts")
    df = spark.range(12_000 * cores, numPartitions=cores)
    df.selectExpr("id", "concat(sha2(string(id), 512), ' Eva') AS text").write.parquet(
        path
    )
    finder = SpanFinder(names_on_file(cells(spark, ["Eva"])))
    prepared_df = finder.prepare(spark.read.parquet(path), "text", ["id"])
    assert "RoundRobin" not in get_final_plan(
        prepared_df.selectExpr("count(_known_names)")
    )
    with_partition_id_df = prepared_df.selectExpr("*", "spark_partition_id() AS task")
    n_rows, n_tasks = with_partition_id_df.selectExpr(
        "count_if(endswith(text, _known_names[0]))", "count(DISTINCT task)"
    ).first()
    assert n_rows == 12_000 * cores and n_tasks >= min(cores, 8) - 1


@pytest.mark.parametrize(("n_names", "is_grouped"), [(3, False), (30, True)])
def test_alternation_groups_by_prefix_only_for_many_names(spark, n_names, is_grouped):
    names = ["Eva" + " a" * n for n in reversed(range(n_names))]
    assert (
        "(?="
        in spark.sql(f"SELECT {_build_alternation(string_array(names))}").first()[0]
    ) == is_grouped
    finder = SpanFinder(names_on_file(cells(spark, names)))
    segments = (
        finder.find(create_text_df(spark, [", ".join(names)]), "text").first().segments
    )
    assert [segment.original for segment in segments if segment.pii_type] == names


def test_keyed_scan_pushes_down_filter(spark, folder):
    plan = get_final_plan(discovery.keyed_scan(spark, folder))
    assert "PushedFilters: [IsNotNull(description)]" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("n_files", [1, 70])
def test_repartitions_only_inputs_with_few_files(spark, tmp_path, n_files):
    path = str(tmp_path / "a table")
    spark.range(50_000, numPartitions=n_files).selectExpr(
        "md5(string(id))"
    ).write.parquet(path)
    df = spark.read.parquet(path)
    assert (repartition_small_input(df) is df) == (
        n_files >= min(70, spark.sparkContext.defaultParallelism)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(spark, master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
