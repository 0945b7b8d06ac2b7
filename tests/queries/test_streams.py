import json
from collections import Counter, defaultdict

import pytest

from tests.support import brute_force as bf
from tests.support.samples import assert_same_rows
from understudy.queries import streams


@pytest.fixture(scope="module")
def changes(model):
    """Return change events deduplicated by ``change_id``, in commit order."""
    changes_by_id = {row["change_id"]: row for row in model.rows("ticket_changes")}
    return [changes_by_id[key] for key in sorted(changes_by_id)]


def test_stream_output_matches_batch(spark, folder, model, changes):
    expected = [
        (
            *map(row.get, ("change_id", "ticket_id", "op", "changed_at")),
            *model.ticket_values(row),
        )
        for row in changes
    ]
    assert_same_rows(streams.anonymize_stream(spark, folder), expected)


def test_replica_upsert_applies_changes_in_order(spark, folder, model, changes):
    latest = {row["id"]: row for row in model.rows("support_tickets")}
    latest |= {row["ticket_id"]: row for row in changes}
    expected = [
        (key, row.get("change_id"), row["status"], *model.ticket_values(row))
        for key, row in latest.items()
        if row.get("op") != "delete"
    ]
    assert_same_rows(streams.stream_replica_upsert(spark, folder), expected)


def test_counts_pii_by_day_and_type(spark, folder, model, changes):
    change_ids = defaultdict(list)
    for row in changes:
        for span in bf.spans(bf.split(row["description"], model.stages)):
            change_ids[row["changed_at"].date(), span.pii_type].append(row["change_id"])
    expected = [(*key, len(ids), len(set(ids))) for key, ids in change_ids.items()]
    assert_same_rows(streams.stream_pii_daily_counts(spark, folder), expected)


def test_tracks_first_and_last_seen_per_original(spark, folder, model, changes):
    columns = {
        "requester_nome": "name",
        "assigned_to_person": "name",
        "requester_correio": "email",
    }
    timestamps = defaultdict(list)
    for row in changes:
        for column, pii_type in columns.items():
            if original := bf.get_replaceable_original(pii_type, row[column]):
                timestamps[pii_type, original].append(row["changed_at"])
    expected = [
        (*key, min(t), max(t), len(t), model.new.of(*key))
        for key, t in timestamps.items()
    ]
    assert_same_rows(streams.stream_first_seen_originals(spark, folder), expected)


def test_document_stream_changes_only_targeted_strings(spark, folder, model):
    expected_strings, n_spans = {}, Counter()
    for cell in model.document_cells:
        expected_strings[cell.row["line_id"], cell.column] = model.new.text(cell.parts)
        n_spans[cell.row["line_id"]] += len(bf.spans(cell.parts))
    rows = streams.stream_documents(spark, folder).collect()
    lines = {line["line_id"]: line for line in model.rows("collection_dump")}
    assert sorted(row.line_id for row in rows) == sorted(lines)
    for line_id, collection, outcome, n_replaced, new_body in rows:
        document = bf.parse_document(lines[line_id]["body"])
        assert collection == lines[line_id]["collection_name"]
        if document is None:
            assert (outcome, n_replaced, new_body) == ("quarantined", None, None)
            continue
        assert (outcome, n_replaced) == ("written", n_spans[line_id])
        assert [leaf[1::2] for leaf in bf.leaves(json.loads(new_body))] == [
            (pointer, expected_strings.get((line_id, pointer), value))
            for _, pointer, _, value in bf.leaves(document)
        ]
