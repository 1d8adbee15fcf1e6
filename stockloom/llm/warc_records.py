"""Read records from WARC archives (ISO 28500) that are uncompressed, gzipped per file or gzipped per record."""

import hashlib
import io
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from stockloom.llm.archive_streams import PlainStream, iter_file_streams, read_raw_lines

BATCH_BYTES = 8 << 20
SUFFIXES = (".warc", ".gz")

# Header fields that are extracted into their own columns, keyed by column name.
NAMED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
}

RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(NAMED_FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "warc_headers": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.gz`` files at ``path`` into one row per record, or no rows if there are no files.

    Each file is streamed through a single task, which buffers a few megabytes, or one record if that is larger.
    The block of an HTTP record is split into ``http_headers`` and ``payload``; any other block is all payload.
    ``payload_bytes`` and ``payload_sha1`` are computed from the bytes read. ``offset`` is the record's seek position
    in its ``archive``, or null if it starts partway through a gzip member. A corrupt archive fails the job with an
    error that names the file.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, contents in iter_file_streams(batches):
            try:
                yield from _iter_record_batches(name, contents)
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(
                    f"{name} is not a whole WARC archive: {error}"
                ) from error

    lines = reduce(
        DataFrame.union, [read_raw_lines(spark, path, suffix) for suffix in SUFFIXES]
    )
    return lines.mapInArrow(parse_archives, from_arrow_schema(RECORD_SCHEMA))


def _iter_record_batches(
    archive: str, contents: PlainStream
) -> Iterator[pa.RecordBatch]:
    stream = io.BufferedReader(contents, 1 << 16)
    records = []
    buffered_bytes = 0
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:20]!r}")
        location = {
            "archive": archive,
            "offset": contents.file_offset(stream.tell() - len(line)),
        }
        records.append(_record(stream) | location)
        buffered_bytes += (
            len(records[-1]["warc_headers"]) + records[-1]["payload_bytes"]
        )
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _record(stream: BinaryIO) -> dict:
    """Parse the record whose version line was just read. Only ``Content-Length`` determines where its block ends."""
    header_lines = []
    for line in stream:
        if line.isspace():
            break
        header_lines.append(line)
    headers = b"".join(header_lines).decode(errors="replace")
    fields, concurrent_to = {}, []
    for line in headers.replace("\r\n ", " ").replace("\r\n\t", " ").split("\n"):
        name, _, value = line.partition(":")
        if (name := name.lower()) == "warc-concurrent-to":
            concurrent_to.append(value.strip())
        fields[name] = value.strip()

    content_length = int(fields.get("content-length", ""))
    payload = stream.read(content_length)
    http_headers = None
    if len(payload) != content_length:
        raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
    if fields.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(b"\r\n\r\n")
        http_headers = raw_http_headers.decode(errors="replace")
    return {column: fields.get(name) for column, name in NAMED_FIELDS.items()} | {
        "concurrent_to": concurrent_to,
        "warc_headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha1": hashlib.sha1(payload).hexdigest(),
    }
