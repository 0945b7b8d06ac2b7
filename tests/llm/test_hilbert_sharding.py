import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_df,
    get_physical_plan,
    collect_row_counts,
)
from understudy.llm import queries
from understudy.llm.frames import with_global_rank
from understudy.llm.hilbert_sharding import (
    assign_shards,
    hilbert_index,
    read_shards,
    shards_to_read,
    write_shards,
)
from understudy.operators.frames import create_local_frame


def check_and_get_shard_sizes(sharded_df):
    """Assert that slots are contiguous and in Hilbert order, then return row counts per shard."""
    assignments = sorted(
        collect_row_counts(sharded_df, "shard", "slot", "curve_index").elements()
    )
    sizes = Counter(row[0] for row in assignments)
    assert [row[:2] for row in assignments] == [
        (s, i) for s, n in sizes.items() for i in range(n)
    ]
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)
    return sizes


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_global_rank_and_cumulative_sum_span_partitions_and_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = create_local_frame(session, [(i * 37 % 300,) for i in range(300)], "n long")
    ranked_df, total = with_global_rank(df, ["n"], weight="n")
    assert collect_row_counts(ranked_df) == Counter(
        (n, n, sum(range(n))) for n in range(300)
    )
    assert total == sum(range(300)) and "SinglePartition" not in get_physical_plan(
        ranked_df
    )


def test_shards_are_balanced_with_edge_cases_and_skewed_keys(spark):
    rows = [
        make_document(i, "x" * (i % 7), "de", f"s{i % 3}") for i in range(40)
    ] + EDGE_CASE_DOCUMENTS
    rows += [make_document(100 + i, "same") for i in range(53)]
    documents_df = create_df(spark, rows)
    sharded_df = assign_shards(
        documents_df, ["lang", "source", "n_chars"], ["doc_id"], 6
    )
    assert sorted(check_and_get_shard_sizes(sharded_df).values()) == [17] * 5 + [18]
    shard_columns = ["shard", "slot", "curve_index"]
    assert collect_row_counts(sharded_df.drop(*shard_columns)) == collect_row_counts(
        documents_df.drop(*shard_columns)
    )


def test_size_balanced_shards_can_be_pruned_on_either_dimension(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        (i, rng.expovariate(1), f"{rng.random():.4f}", 1 + i % 50) for i in range(3000)
    ]
    points_df = create_df(spark, rows, "id long, x double, y string, bytes long")
    sharded_df = assign_shards(points_df, ["x", "y"], ["id"], 36, size_column="bytes")
    assert len(check_and_get_shard_sizes(sharded_df)) == 36
    mean_bytes = sum(row[3] for row in rows) / 36
    assert all(
        abs(n - mean_bytes) <= 50
        for _, n in sharded_df.groupBy("shard").sum("bytes").collect()
    )

    manifest_df = write_shards(sharded_df, ["x", "y"], str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    for name, bounds in {"x": (0.1, 0.15), "y": ("0.60", "0.65")}.items():
        selected_shards = shards_to_read(manifest_df, {name: bounds})
        required_shards = collect_row_counts(
            written_df.filter(written_df[name].between(*bounds)), "shard"
        )
        assert {shard for (shard,) in required_shards} <= set(selected_shards) and len(
            selected_shards
        ) <= 12


def test_large_shard_is_split_into_prunable_files(spark, tmp_path):
    rows = [(i, i % 20, i // 20) for i in range(400)] + [(400, None, 3)]
    points_df = create_df(spark, rows, "id long, x long, file long")
    sharded_df = assign_shards(points_df, ["x", "file"], ["id"], 2)
    manifest_df = write_shards(sharded_df, ["x", "file"], str(tmp_path), file_rows=30)
    assert collect_row_counts(manifest_df, "shard", "first_slot", "n_rows") == Counter(
        (shard, first_slot, min(30, size - first_slot))
        for shard, size in check_and_get_shard_sizes(sharded_df).items()
        for first_slot in range(0, size, 30)
    )
    filtered_df = read_shards(spark, str(tmp_path), {"x": (0, 3), "file": (2, 4)})
    expected_df = points_df.filter("x < 4 AND file BETWEEN 2 AND 4")
    shard_columns = ["shard", "slot", "curve_index"]
    assert collect_row_counts(filtered_df.drop(*shard_columns)) == collect_row_counts(
        expected_df.drop(*shard_columns)
    )
    assert len(filtered_df.inputFiles()) <= 3
    assert read_shards(spark, str(tmp_path), {"x": (50, 60)}).isEmpty()


def test_empty_table_round_trips(spark, tmp_path):
    sharded_df = create_local_frame(spark, [], "x long, slot long, shard int")
    assert write_shards(sharded_df, ["x"], str(tmp_path)).isEmpty()
    written_df = read_shards(spark, str(tmp_path), {})
    assert written_df.isEmpty() and written_df.dtypes == sharded_df.dtypes


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_rows_than_shards(spark, n_rows):
    documents_df = create_df(
        spark, [make_document(i, None, None) for i in range(n_rows)]
    )
    assert (
        len(
            check_and_get_shard_sizes(
                assign_shards(documents_df, ["lang"], ["doc_id"], 5)
            )
        )
        == n_rows
    )


def test_corpus_is_split_into_24_balanced_shards(spark, corpus):
    rows = spark.read.parquet(f"{corpus}/documents.parquet").collect()
    sharded_df = queries.shard_documents(spark, corpus)
    sizes = check_and_get_shard_sizes(sharded_df)
    assert (
        list(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert collect_row_counts(
        sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (
            row.doc_id,
            len(row.text.encode()) + 8,
            zlib.crc32(row.text.encode()),
            "rows",
            None,
        )
        for row in rows
    )


def test_shard_assignments_match_reference_sort(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", *("é" * n for n in range(1, 30))]
    langs = [None, "de", "en", "en", "fr"]
    rows = [
        make_document(i, rng.choice(texts), rng.choice(langs), f"s{rng.randrange(9)}")
        for i in range(500)
    ]
    create_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    payloads = [(row[1] or "").encode() for row in rows]
    cells = []
    for values in (
        [r[2] for r in rows],
        [r[3] for r in rows],
        list(map(len, payloads)),
    ):
        non_null = sorted(value for value in values if value is not None)
        doubled_midranks = {
            value: 2 * non_null.index(value) + non_null.count(value)
            for value in set(non_null)
        }
        cells.append(
            [doubled_midranks.get(value, 0) * 128 // len(non_null) for value in values]
        )
    sort_keys = zip(
        hilbert_index(np.array(cells), 8), map(zlib.crc32, payloads), range(len(rows))
    )
    expected, shard_sizes = Counter(), Counter()
    for rank, (_, checksum, doc_id) in enumerate(sorted(sort_keys)):
        shard = (2 * rank + 1) * 24 // (2 * len(rows))
        expected[
            doc_id, len(payloads[doc_id]) + 8, checksum, shard, shard_sizes[shard]
        ] += 1
        shard_sizes[shard] += 1
    sharded_df = queries.shard_documents(spark, str(tmp_path))
    assert (
        collect_row_counts(sharded_df, "doc_id", "size", "text_crc32", "shard", "slot")
        == expected
    )
