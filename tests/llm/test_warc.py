import gzip
import hashlib
import io
import tracemalloc
from collections import Counter

import pytest

from tests.llm.support import LONG_TEXT, create_df, query_duckdb, collect_row_counts
from understudy.llm import queries, sql, warc
from understudy.llm.warc_format import RecordWriter, stream_chunks

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages. One payload mimics a record boundary, and one URL attempts header injection.
DUPLICATE_PAYLOAD = "é" * 50
FAKE_HEADER_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
ROWS = [
    (7, "http://a.example/", DUPLICATE_PAYLOAD),
    (3, "http://b.example/ü ?\r\nWARC-Type: revisit", DUPLICATE_PAYLOAD),
    (None, None, DUPLICATE_PAYLOAD),
    (7, "http://a.example/", DUPLICATE_PAYLOAD),
    (10, "", "x" * 99),
    (11, None, "x" * 99),
    (12, "http://c.example/", None),
    (13, "http://c.example/", ""),
    (14, "http://c.example/", FAKE_HEADER_PAYLOAD),
    (15, "http://c.example/", LONG_TEXT),
    (15, "http://c.example/", LONG_TEXT),
    (16, "http://d.example/", LONG_TEXT),
]
REFERS_TO = {7: 3, None: 3, 16: 15}


def sha256(payload):
    return hashlib.sha256(payload).hexdigest()


@pytest.fixture(scope="module")
def folder_of_archives(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("archives") / "with space"
    chunks_df = warc.chunk_pages(create_df(spark, ROWS, PAGES_SCHEMA), chunk_bytes=4097)
    return output_dir, warc.write_archives(
        chunks_df, str(output_dir), archive_bytes=1000
    )


def test_round_trip_resolves_revisit_records(folder_of_archives):
    expected = Counter()
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        refers_to = REFERS_TO.get(page_id)
        record_type = "revisit" if refers_to else "response"
        expected[
            page_id, record_type, len(payload), sha256(payload), refers_to, True
        ] += 1
    records_df = warc.summarize_records(warc.read_chunks(folder_of_archives[1]))
    assert collect_row_counts(records_df.drop("url")) == expected


def test_chunks_reassemble_payload_with_running_digests(folder_of_archives):
    chunks = warc.read_chunks(folder_of_archives[1], chunk_bytes=100_000)
    chunks = chunks.filter("page_id = 15").distinct().orderBy("chunk_number").collect()
    payload = b""
    for chunk in chunks:
        payload += chunk.data
        assert len(chunk.data) <= 100_000 and chunk.running_digest == sha256(payload)
        assert chunk.is_last == (chunk is chunks[-1])
    assert payload == LONG_TEXT.encode()


def test_archives_are_valid_warc_and_support_chunked_copy(folder_of_archives, tmp_path):
    archive_dir, archives_df = folder_of_archives
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    n_records = 0
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI"} <= set(
            fields
        )
        content = rest[int(fields["Content-Length"]) :]
        assert content.startswith(b"\r\n\r\n")
        content, n_records = content[4:], n_records + 1
    assert n_records == len(ROWS)

    copies_df = warc.write_archives(warc.read_chunks(archives_df, 5000), str(tmp_path))
    assert collect_row_counts(warc.read_chunks(copies_df)) == collect_row_counts(
        warc.read_chunks(archives_df)
    )


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    header = dict.fromkeys(
        ["page_id", "url", "media_type", "refers_to", "payload_digest"]
    )
    header |= {
        "record_id": "<urn:x:1>",
        "record_type": "response",
        "payload_bytes": 64 << 20,
    }
    tracemalloc.start()
    with open(tmp_path / "large.warc.gz", "wb") as file:
        writer = RecordWriter(file, "2026-01-01T00:00:00Z", 1)
        for n in range(1024):
            writer.write(
                header | {"chunk_number": n, "is_last": n == 1023, "data": bytes(65536)}
            )
    with gzip.open(tmp_path / "large.warc.gz") as file:
        n_bytes = sum(len(chunk["data"]) for chunk in stream_chunks(file, 65536))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 64 << 20 and peak < 4 << 20


def test_rejects_truncated_records_and_out_of_order_chunks():
    # The record is deliberately truncated.
    with pytest.raises(ValueError, match="cut off"):
        list(stream_chunks(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"), 4))
    with pytest.raises(ValueError, match="out of order"):
        RecordWriter(io.BytesIO(), "", 1).write({"record_id": "a", "chunk_number": 1})


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = warc.write_archives(
        warc.chunk_pages(create_df(spark, [], PAGES_SCHEMA)), str(tmp_path)
    )
    assert warc.summarize_records(warc.read_chunks(archives_df)).collect() == []


def test_archive_pages_matches_reference_sql(spark, corpus):
    expected = query_duckdb(sql.load_statement("archived_records"), corpus, "pages")
    assert collect_row_counts(queries.archive_pages(spark, corpus)) == expected


def test_files_round_trip_through_archive_after_chunk_shuffle(spark, tmp_path):
    payloads = {1: LONG_TEXT.encode(), 2: b"", None: bytes(range(256))}
    rows = [(4, None, None, None)]
    for page_id, payload in payloads.items():
        (path := tmp_path / f"file {page_id}").write_bytes(payload)
        rows += [(page_id, "http://a.example/", "video/mp4", path.as_uri())] * 2
    files_df = create_df(
        spark, rows, "page_id long, url string, media_type string, uri string"
    )
    shuffled_df = warc.chunk_files(files_df, chunk_bytes=50_000).repartition(5)
    archives_df = warc.write_archives(
        warc.repartition_by_record(shuffled_df), str(tmp_path / "archives")
    )
    assert collect_row_counts(
        warc.summarize_records(warc.read_chunks(archives_df)).drop("url")
    ) == Counter(
        (page_id, "response", len(payload), sha256(payload), None, True)
        for page_id, payload in (payloads | {4: b""}).items()
    )
    assert warc.repartition_by_record(warc.chunk_files(files_df.limit(0))).isEmpty()


def test_line_breaks_in_media_type_do_not_corrupt_payload():
    # Synthetic media type that attempts to terminate the header early.
    chunk = dict.fromkeys(["page_id", "url", "refers_to", "payload_digest"]) | {
        "record_id": "<urn:x-test>",
        "record_type": "response",
        "media_type": "text/plain;\r\n\r\ncharset=utf-8\n",
        "payload_bytes": 5,
        "chunk_number": 0,
        "is_last": True,
        "data": b"hello",
    }
    RecordWriter(file := io.BytesIO(), "2024-01-01T00:00:00Z", 1).write(chunk)
    (actual,) = stream_chunks(io.BytesIO(gzip.decompress(file.getvalue())), 100)
    assert (actual["media_type"], actual["data"]) == (
        "text/plain; charset=utf-8",
        b"hello",
    )


@pytest.mark.parametrize(
    "damage",
    [{"data": b"jello"}, {"payload_bytes": 6}, {"running_digest": sha256(b"")}],
)
def test_writer_rejects_digest_or_length_mismatch(damage):
    chunk = dict.fromkeys(["page_id", "url", "media_type", "refers_to"])
    chunk |= {"record_id": "<urn:x-test>", "record_type": "response", "chunk_number": 0}
    chunk |= {"is_last": True, "data": b"hello", "payload_bytes": 5}
    chunk |= {"payload_digest": sha256(b"hello")}
    writer = RecordWriter(io.BytesIO(), "", 1)
    writer.write(chunk)
    with pytest.raises(ValueError, match="damaged"):
        writer.write(chunk | damage)


def test_oversized_header_is_rejected_instead_of_read_as_payload():
    # Synthetic response with a single 17 MB header line.
    response = b"HTTP/1.1 200 OK\r\nCookie: " + b"x" * (17 << 20) + b"\r\n\r\nbody"
    header = (
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
        % len(response)
    )
    with pytest.raises(ValueError, match="header is longer"):
        list(stream_chunks(io.BytesIO(header + response), 100))
