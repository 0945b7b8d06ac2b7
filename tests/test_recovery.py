"""Tests that jobs recompute shuffle output after executor loss and return the same rows."""

import threading
from contextlib import contextmanager

import pytest

from tests.support.samples import to_multiset
from understudy.queries import documents, people, runs, streams

MAX_LOSSES = 12


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly notify the scheduler that the host holding all shuffle output was lost."""
    context = spark.sparkContext._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    stop_event, losses = threading.Event(), []

    def inject_failures():
        while len(losses) < MAX_LOSSES and not stop_event.wait(0.1 * (len(losses) + 1)):
            context.dagScheduler().workerRemoved("worker", host, "a made-up loss")
            losses.append(host)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield losses
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "query",
    [
        runs.anonymize_database,
        documents.anonymize_document_store,
        people.link_person_records,
        streams.stream_pii_daily_counts,
    ],
)
def test_shuffle_output_loss_does_not_change_results(spark, data_dir, query):
    folder = str(data_dir / "sf0.001")
    expected = to_multiset(query(spark, folder))
    with losing_shuffle_output(spark) as losses:
        assert to_multiset(query(spark, folder)) == expected
    assert losses
