"""Read and write WARC archives as DataFrames of chunks, so payloads need not fit in memory.

Each row is one chunk, identified by ``record_id`` and ``chunk_number``, plus the record's header
fields. ``chunk_pages``, ``chunk_files`` and ``read_chunks`` produce this format, and
``write_archives`` consumes it. Tasks open files directly, so the files must be on storage that
Arrow supports: a shared disk, HDFS, S3, Google Cloud Storage or Azure.
"""

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from understudy.functions.expressions import Sql
from understudy.llm.frames import stored
from understudy.llm.task_files import locate, open_file
from understudy.llm.warc_format import (
    RESPONSE,
    REVISIT,
    Chunk,
    RecordWriter,
    read_payload_chunks,
    stream_chunks,
)
from understudy.operators.frames import lookup_join, summarize
from understudy.sources.files import Files
from understudy.sources.workspace import Scratch, store

CHUNK_BYTES = 64 << 10
CHUNK_COLUMNS = """
    record_id string, record_type string, page_id long, url string, media_type string,
    refers_to string, payload_bytes long, payload_digest string,
    chunk_number int, is_last boolean, data binary, running_digest string
"""

_PAGE_STRUCT = "struct(page_id IS NULL AS lacks_id, bigint(page_id) AS page_id, url)"
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_ROW_BYTES = 512


def chunk_pages(
    pages: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = 100,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Convert each page to a chunked WARC record whose payload is the UTF-8 encoded ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` becomes the response, and the rest become revisits that refer to it and have no
    payload. Null IDs sort last and ties are broken by ``url``. Exact duplicate rows produce
    duplicate records, and null HTML produces an empty payload. Extra columns are ignored, and empty
    input produces an empty result. The result depends on a materialized table of duplicate payload
    digests, which is cleaned up with ``scratch`` if one is provided.
    """
    records = pages.selectExpr(
        f"{_PAGE_STRUCT} AS page",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", F.sha2("payload", 256))
    dedup_candidates = records.where(F.length("payload") >= min_revisit_bytes)
    canonical_pages = summarize(
        dedup_candidates, ["digest"], first="min(page)", n_pages="count(*)"
    )
    # Materialize so the join planner knows the table size. If it is small, no payload is shuffled.
    canonical_pages = stored(
        canonical_pages.where("n_pages > 1").drop("n_pages"), "revisited-pages", scratch
    )

    is_revisit = "coalesce(page != first, false)"
    records = records.join(canonical_pages, "digest", "left").selectExpr(
        f"{_record_id('page')} AS record_id",
        f"if({is_revisit}, '{REVISIT}', '{RESPONSE}') AS record_type",
        "page.page_id",
        "page.url",
        "'text/html; charset=utf-8' AS media_type",
        f"if({is_revisit}, {_record_id('first')}, NULL) AS refers_to",
        f"if({is_revisit}, 0L, length(payload)) AS payload_bytes",
        "digest AS payload_digest",
        f"if({is_revisit}, X'', payload) AS payload",
    )
    last_index = f"int(greatest(payload_bytes - 1, 0) DIV {chunk_bytes})"
    exploded = records.selectExpr(
        "*", f"explode_outer(sequence(0, {last_index})) AS chunk_number"
    )
    return exploded.selectExpr(
        "* EXCEPT (payload)",
        f"chunk_number = {last_index} AS is_last",
        f"substring(payload, chunk_number * {chunk_bytes} + 1, {chunk_bytes}) AS data",
    )


def chunk_files(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Convert each file to a chunked response record with schema ``CHUNK_COLUMNS``.

    Use this for payloads too large to store in a column. ``files`` must have ``page_id``, ``url``,
    ``media_type`` and the payload's ``uri``. Each file is streamed twice because the record header
    needs the digest up front; the job fails if the file changes between passes. A null ``uri``
    produces an empty payload, and duplicate rows produce duplicate records. Extra columns are
    ignored, and empty input produces an empty result.
    """
    schema = StructType.fromDDL(CHUNK_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(
            _read_file_chunks(row, chunk_bytes) for row in _rows(batches)
        )
        for chunk_batch in _batch_chunks(chunks):
            yield pa.RecordBatch.from_pylist(chunk_batch, arrow_schema)

    sources = files.selectExpr("bigint(page_id) AS page_id", "url", "media_type", "uri")
    record_id = F.expr(_record_id(_PAGE_STRUCT, "payload_digest"))
    return sources.mapInArrow(read_partition, schema).withColumn("record_id", record_id)


def repartition_by_record(chunks: DataFrame) -> DataFrame:
    """Co-locate and sort each record's chunks, as ``write_archives`` requires after a shuffle.

    Spark's sort spills to disk, so records need not fit in memory. Duplicate chunks are dropped.
    """
    chunk_key = ["record_id", "chunk_number"]
    return (
        chunks.dropDuplicates(chunk_key)
        .repartition("record_id")
        .sortWithinPartitions(chunk_key)
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    archive_bytes: int = 256 << 20,
    compression_level: int = 4,
) -> DataFrame:
    """Write chunks to ``.warc.gz`` files and return each file's ``uri`` and ``n_records``.

    A record's chunks must be contiguous and ordered within one partition. The writer rolls over to
    a new file at the first record boundary after reaching ``archive_bytes``. Characters that are
    invalid in a URI are percent-encoded. The job fails if a response's chunks do not match its
    declared length and digest.

    Each task attempt writes its own files. The result is saved as ``manifest`` in ``output_dir``
    and lists only files from committed attempts. Always read the archives through the manifest,
    because failed or retried tasks may leave orphaned files.
    """
    output_uri = Files(chunks.sparkSession).uri(output_dir)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = locate(output_uri)
        remaining_chunks = _rows(batches)
        for first_chunk in remaining_chunks:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{filename}", None, _BUFFER_BYTES
            ) as file:
                writer = RecordWriter(file, date, compression_level)
                for chunk in chain([first_chunk], remaining_chunks):
                    writer.write(chunk)
                    if chunk["is_last"] and file.tell() >= archive_bytes:
                        break
                writer.finish()
            manifest_entry = {
                "uri": f"{output_uri}/{filename}",
                "n_records": writer.n_records,
            }
            yield pa.RecordBatch.from_pylist([manifest_entry])

    return store(
        chunks.mapInArrow(write_partition, "uri string, n_records long"),
        f"{output_dir}/manifest",
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives listed in the ``uri`` column into ``CHUNK_COLUMNS``, one task per file.

    Files ending in ``.gz`` are decompressed. ``payload_digest`` is the SHA-256 declared in the
    header, and ``running_digest`` is the SHA-256 of the payload bytes read so far. A corrupt file
    fails the job.
    """
    schema = StructType.fromDDL(CHUNK_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in _rows(batches):
            for chunk_batch in _batch_chunks(
                _read_archive_chunks(archive["uri"], chunk_bytes)
            ):
                yield pa.RecordBatch.from_pylist(chunk_batch, arrow_schema)

    uris = archives.select("uri")
    return uris.repartitionByRange(max(uris.count(), 1), "uri").mapInArrow(
        read_partition, schema
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Summarize the output of ``read_chunks`` as one row per response or revisit record.

    Each row has ``page_id``, ``url``, ``record_type``, and the ``payload_bytes`` and
    ``payload_digest`` of the data actually read. A revisit inherits both from its response, whose
    page ID is in ``refers_to``; these are null if the response is missing. ``is_intact`` indicates
    whether the computed digest matches the header.
    """
    last_chunks = chunks.where(
        f"is_last AND record_type IN ('{RESPONSE}', '{REVISIT}')"
    )
    records = stored(last_chunks.drop("data"), "archive-records")
    responses = records.where(f"record_type = '{RESPONSE}'").selectExpr(
        "record_id AS holder_id",
        "struct(page_id, payload_bytes, running_digest) AS holder",
    )
    records = records.withColumn("holder_id", F.coalesce("refers_to", "record_id"))
    return lookup_join(records, responses.distinct(), ["holder_id"], "left").selectExpr(
        "page_id",
        "url",
        "record_type",
        "holder.payload_bytes",
        "holder.running_digest AS payload_digest",
        f"if(record_type = '{REVISIT}', holder.page_id, NULL) AS refers_to",
        "holder.running_digest = payload_digest AS is_intact",
    )


def _record_id(page: Sql, digest: Sql = "digest") -> Sql:
    """Derive a UUIDv8 from a page and its payload digest so revisits can reference the response."""
    hex_digest = f"sha2(to_json({page}) || {digest}, 256)"
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return (
        f"regexp_replace({hex_digest}, '{uuid_pattern}', '<urn:uuid:$1-$2-8$3-8$4-$5>')"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    rows_per_slice = _BATCH_BYTES // CHUNK_BYTES
    for batch in batches:
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _read_archive_chunks(uri: str, chunk_bytes: int) -> Iterator[Chunk]:
    with open_file(uri) as file:
        buffered = io.BufferedReader(file, _BUFFER_BYTES)
        try:
            stream = (
                gzip.GzipFile(fileobj=buffered, mode="rb")
                if uri.endswith(".gz")
                else buffered
            )
            yield from stream_chunks(stream, chunk_bytes)
        except (ValueError, EOFError, gzip.BadGzipFile) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error


def _read_file_chunks(source: dict, chunk_bytes: int) -> Iterator[Chunk]:
    uri = source["uri"]
    with io.BytesIO() if uri is None else open_file(uri) as file:
        digest = hashlib.file_digest(file, "sha256").hexdigest()
        header = {
            "record_type": RESPONSE,
            "payload_bytes": file.tell(),
            "payload_digest": digest,
        }
        file.seek(0)
        for chunk in read_payload_chunks(
            file, source | header | {"record_id": uri}, chunk_bytes
        ):
            if chunk["is_last"] and chunk["running_digest"] != digest:
                raise ValueError(f"{uri} changed while it was read")
            yield chunk


def _batch_chunks(chunks: Iterable[Chunk]) -> Iterator[list[Chunk]]:
    batch, n_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        n_bytes += len(chunk["data"]) + _ROW_BYTES
        if n_bytes >= _BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
