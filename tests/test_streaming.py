"""Multi-batch streaming tests with late rows, duplicates and a crash. All rows are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.samples import LEXICON, assert_same_rows, create_df, get_file_mtimes
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.operators.documents import LINES_SCHEMA
from understudy.operators.prose import SpanFinder
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import AS_NAME, AS_FREE_TEXT, Plan
from understudy.sources.files import Files
from understudy.streaming.base import ClassificationSnapshot
from understudy.streaming.documents import (
    DocumentAnonymizationJob,
    save_field_classifications,
)
from understudy.streaming.feed import (
    FeedAnonymizationJob,
    ReplicaAnonymizationJob,
    deduplicate_changes,
)
from understudy.streaming.monitors import DailySpanCountJob, PseudonymRegistryJob

FEED_SCHEMA = "change_id bigint, row bigint, op string, who string, note string, changed_at timestamp_ntz"
TREATMENTS = {"who": AS_NAME, "note": AS_FREE_TEXT}
CHANGES = {
    1: (1, 1, "update", "Eva", "a@example.org", datetime(2020, 1, 1)),
    2: (2, 2, "update", "Eva", None, datetime(2026, 1, 2)),
    3: (3, 1, "delete", None, None, datetime(2026, 1, 3)),
    4: (4, 2, "update", None, "a@example.org, b@example.org", datetime(2026, 1, 3)),
    5: (5, 7, "insert", "Rui", "c@example.org", datetime(2026, 1, 3)),
}
MICRO_BATCHES = [
    [CHANGES[i] for i in batch] for batch in [(4, 3, 4), (2, 5, 4), (1, 5)]
]


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Run a job over micro-batches, crash it after the second batch's first commit, and restart."""

    def run(create_job, schema=FEED_SCHEMA, batches=MICRO_BATCHES):
        input_path = str(tmp_path / "arriving")

        def process_batches(*new_batches):
            for rows in new_batches:
                create_df(spark, schema, *rows).coalesce(1).write.mode(
                    "append"
                ).parquet(input_path)
            reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            return create_job(str(tmp_path / "job")).catch_up(
                reader.parquet(input_path)
            )

        def publish_then_fail(fs, staged, target, publish=Files.publish):
            publish(fs, staged, target)
            raise OSError("made-up crash")

        process_batches(batches[0])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(Files, "publish", publish_then_fail)
            process_batches(*batches[1:])
        return process_batches()

    return run


def test_feed_writes_each_change_exactly_once(spark, pseudonyms, deliver):
    anonymizer = Anonymizer(pseudonyms)
    result_df = deliver(
        lambda folder: FeedAnonymizationJob(spark, folder, TREATMENTS, anonymizer)
    )
    assert_same_rows(
        result_df,
        anonymizer.table(create_df(spark, FEED_SCHEMA, *CHANGES.values()), TREATMENTS),
    )


def test_per_batch_overhead_stays_constant_in_default_session(
    spark, settings, tmp_path, monkeypatch
):
    session = spark.newSession()
    folder = str(tmp_path / "job")
    input_path = str(tmp_path / "in")
    for batch_id in range(8):
        rows = [(i, *CHANGES[2][1:]) for i in (100 + batch_id, 100, -batch_id)]
        create_df(session, FEED_SCHEMA, *rows).coalesce(1).write.mode("append").parquet(
            input_path
        )
    snapshot = ClassificationSnapshot(session, folder)
    snapshot.save(
        Plan.of({"t": TREATMENTS}), create_df(session, "name string", ("Eva",))
    )
    job = FeedAnonymizationJob(session, folder, *snapshot.load("t", settings))
    initial_mtimes = get_file_mtimes(f"{folder}.classes")
    listed_paths = []
    original_names = Files.names
    monkeypatch.setattr(
        Files,
        "names",
        lambda fs, path: listed_paths.append(path) or original_names(fs, path),
    )

    feed_df = (
        session.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_path)
    )
    query = job.start(feed_df, availableNow=True)
    query.awaitTermination()
    assert_same_rows(
        job.result().select("change_id"), zip([*range(-7, 1), *range(100, 108)])
    )
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert not listed_paths
    snapshot.load("t", settings)
    assert get_file_mtimes(f"{folder}.classes") == initial_mtimes


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    create_df(spark, FEED_SCHEMA, CHANGES[1], *[CHANGES[2]] * 30_000).write.parquet(
        str(tmp_path / "in")
    )
    feed_df = deduplicate_changes(
        spark.readStream.schema(FEED_SCHEMA).parquet(str(tmp_path / "in"))
    )
    query = feed_df.writeStream.format("noop").trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.lastProgress.sink.numOutputRows == 2
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 300
    )


def test_watermark_evicts_old_ids_from_state(spark, tmp_path):
    create_df(spark, FEED_SCHEMA, *CHANGES.values(), CHANGES[5]).write.parquet(
        str(tmp_path / "in")
    )
    feed_df = spark.readStream.schema(FEED_SCHEMA).parquet(str(tmp_path / "in"))
    watermarked_df = feed_df.selectExpr(
        "*", "timestamp(changed_at) AS at"
    ).withWatermark("at", "30 days")
    query = (
        deduplicate_changes(watermarked_df)
        .writeStream.format("noop")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sum(batch.sink.numOutputRows for batch in query.recentProgress) == len(
        CHANGES
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == len(CHANGES) - 1


def test_late_changes_do_not_restore_deleted_rows_or_overwrite_newer_ones(
    spark, pseudonyms, deliver
):
    anonymizer = Anonymizer(pseudonyms)
    schema = "id bigint, who string, note string"

    def create_job(folder):
        job = ReplicaAnonymizationJob(
            spark, folder, "id", "row", list(TREATMENTS), TREATMENTS, anonymizer
        )
        job.initialize(
            create_df(spark, schema, (1, "Ana", "x"), (2, "Ana", "y"), (3, "Ana", "z"))
        )
        return job

    final_source_df = create_df(
        spark, schema, (2, *CHANGES[4][3:5]), (3, "Ana", "z"), (7, *CHANGES[5][3:5])
    )
    result_df = deliver(create_job)
    assert_same_rows(
        result_df.drop("last_change_id"), anonymizer.table(final_source_df, TREATMENTS)
    )
    assert_same_rows(
        result_df.select("id", "last_change_id"), [(2, 4), (3, None), (7, 5)]
    )


def test_late_change_is_counted_once_on_its_event_date(spark, deliver):
    result_df = deliver(
        lambda folder: DailySpanCountJob(spark, folder, "note", SpanFinder())
    )
    assert_same_rows(
        result_df,
        [(date(2020, 1, 1), "email", 1, 1), (date(2026, 1, 3), "email", 3, 2)],
    )


def test_late_change_backdates_first_seen(spark, pseudonyms, deliver):
    result_df = deliver(
        lambda folder: PseudonymRegistryJob(spark, folder, TREATMENTS, pseudonyms)
    )
    assert_same_rows(
        result_df.drop("pii_type", "pseudonym"),
        [
            ("Eva", CHANGES[1][5], CHANGES[2][5], 2),
            ("Rui", CHANGES[5][5], CHANGES[5][5], 1),
        ],
    )


def test_documents_are_written_or_quarantined_once(spark, settings, deliver, tmp_path):
    valid_json = '{"owner": "Eva"}'
    classifications_path = str(tmp_path / "classes")
    batches = [
        [(1, "a", valid_json)],
        [(2, "a", valid_json), (3, "b", "{}"), (4, "b", "{")],
        [(5, "a", None)],
    ]
    save_field_classifications(
        classifications_path, create_df(spark, LINES_SCHEMA, *batches[0]), settings
    )
    result_df = deliver(
        lambda folder: DocumentAnonymizationJob(
            spark, folder, classifications_path, settings
        ),
        LINES_SCHEMA,
        batches,
    )
    rows = sorted(result_df.collect())
    assert [row.n_replaced for row in rows] == [1, 1, 0, None, None]
    assert (
        json.loads(rows[0].new_body)
        == json.loads(rows[1].new_body)
        != json.loads(valid_json)
    )
    partition_dirs = sorted(
        path.name for path in (tmp_path / "job/collections").iterdir()
    )
    assert partition_dirs == ["collection=a", "collection=b"]


def test_stream_rejects_restart_with_different_secret(spark, pseudonyms, tmp_path):
    PseudonymRegistryJob(spark, str(tmp_path), TREATMENTS, pseudonyms)
    other_pseudonymizer = Pseudonymizer("x", LEXICON.name_words())
    with pytest.raises(ValueError, match="secret"):
        PseudonymRegistryJob(spark, str(tmp_path), TREATMENTS, other_pseudonymizer)
