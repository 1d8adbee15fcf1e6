"""Tests for reading and writing WARC archives. All pages and records are synthetic."""

import gzip
import random
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PythonException

from stockloom.llm import queries, sql, warc
from stockloom.llm.archive_streams import gzip_members
from stockloom.llm.warc_records import read_records
from stockloom.sources.scratch import create_local_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows, session_settings

PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_PAGES = [
    (1, None, None),
    (2, "http://example.com/a b\r\nWARC-Type: forged", ""),
    *[(page_id, f"http://example.com/{page_id}", "é" * 500) for page_id in (3, 9, 4)],
    *[(page_id, "http://example.com/short", "x" * 999) for page_id in (5, 6)],
    (
        7,
        "http://example.com/?q=1",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00🙂\r\n\r\n",
    ),
    (8, "not a url", "long " * 400_000),
    *[(10, "http://example.com/twice", "y" * 2000)] * 2,
    (None, "http://example.com/anonymous", "no id"),
]


def record(
    record_type: str, record_id: str, block: bytes, *extra_headers: str
) -> bytes:
    headers = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("source", ["odd", "empty", "generated"])
def test_pages_round_trip_through_archives(
    spark, at_scale, generated_dir, tmp_path, source
):
    pages_df = with_clashing_columns(
        create_local_df(spark, EDGE_PAGES * (source == "odd"), PAGE_SCHEMA)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    input_dir = generated_dir if source == "generated" else str(tmp_path)
    table = spark.read.parquet(f"{input_dir}/pages.parquet").toArrow()
    expected = duckdb.from_arrow(table).query("pages", sql.ARCHIVED_PAGES).fetchall()
    assert_rows(queries.archived_pages(spark, input_dir), expected)


def test_archives_are_well_formed_and_deduplicate_payloads(spark, tmp_path):
    warc.write_warc_files(
        create_local_df(spark, EDGE_PAGES[:5], PAGE_SCHEMA),
        f"{tmp_path}/out",
        "2025-01-02T03:04:05Z",
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("part-*")
    )
    assert content.count(("é" * 500).encode()) == 1
    type_counts = Counter()
    while content:
        raw_headers, content = content.split(b"\r\n\r\n", 1)
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        assert (version, headers["WARC-Date"]) == ("WARC/1.1", "2025-01-02T03:04:05Z")
        assert content[length : length + 4] == b"\r\n\r\n"
        content = content[length + 4 :]
        type_counts[headers["WARC-Type"]] += 1
    n_files = len(list((tmp_path / "out").glob("*.warc.gz")))
    assert type_counts == {
        "warcinfo": n_files,
        "request": 5,
        "metadata": 5,
        "response": 3,
        "revisit": 2,
    }


def test_record_offsets_support_random_access(spark, tmp_path):
    warc.write_warc_files(
        create_local_df(spark, EDGE_PAGES, PAGE_SCHEMA).coalesce(1),
        f"{tmp_path}/out",
        captures_per_file=5,
    )
    records = read_records(spark, f"{tmp_path}/out").collect()
    assert len(records) == 3 * len(EDGE_PAGES) + 3
    for row in records:
        content = (tmp_path / "out" / Path(row.archive).name).read_bytes()
        record_bytes = zlib.decompressobj(31).decompress(content[row.offset :])
        assert record_bytes.startswith(f"WARC/1.1\r\n{row.warc_headers}".encode())
        assert record_bytes.endswith(row.payload + b"\r\n\r\n")
        assert row.archive.endswith(".warc.gz") and (row.offset == 0) == (
            row.record_type == "warcinfo"
        )


def test_separator_byte_completes_gzip_member_of_any_length():
    for block in (b"", b"short", bytes(1 << 24)):
        assert gzip.decompress(gzip_members([block]) + b"\0") == block


def test_streams_files_larger_than_split_size_in_small_batches(spark, tmp_path):
    rng = random.Random(0)
    blocks = [rng.randbytes(rng.randrange(30_000)) + b"\r\r\n\n" for _ in range(60)]
    records = [record("resource", str(i), block) for i, block in enumerate(blocks)]
    (tmp_path / "empty.warc").touch()
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records)) + bytes(9)
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    settings = {
        "spark.sql.files.maxPartitionBytes": "50000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        rows = read_records(spark, str(tmp_path)).collect()
    for filename, n_seekable in {
        "plain.warc": 60,
        "members.warc.gz": 60,
        "whole.warc.gz": 1,
    }.items():
        file_rows = [row for row in rows if row.archive.endswith(filename)]
        assert [row.payload for row in file_rows] == blocks and sum(
            row.offset is not None for row in file_rows
        ) == n_seekable


def test_random_captures_match_reference_implementation(spark, at_scale, tmp_path):
    rng = random.Random(1)
    type_by_id = {
        f"<{i}>": rng.choice(["response", "request", "metadata"]) for i in range(150)
    }
    concurrent_to = {
        record_id: rng.sample([*type_by_id, "<lost>"], rng.randrange(3))
        for record_id in type_by_id
    }
    records = [
        record(
            record_type,
            record_id[1:-1],
            record_id.encode(),
            *[
                f"WARC-Concurrent-To: {target_id}"
                for target_id in concurrent_to[record_id]
            ],
        )
        for record_id, record_type in type_by_id.items()
    ]
    for i in range(3):
        (tmp_path / f"{i}.warc").write_bytes(b"".join(records[i::3]))

    non_response_ids, expected = {
        record_id for record_id in type_by_id if type_by_id[record_id] != "response"
    }, {}
    for capture_id in type_by_id.keys() - non_response_ids:
        linked_ids = {capture_id, *concurrent_to[capture_id]}
        for _ in range(2):
            linked_ids |= {
                record_id
                for record_id in non_response_ids
                if linked_ids.intersection(concurrent_to[record_id])
            }
        expected[capture_id] = linked_ids & non_response_ids
    expected |= {
        record_id: {record_id}
        for record_id in non_response_ids.difference(*expected.values())
    }
    rows = warc.assemble_captures(read_records(spark, str(tmp_path))).collect()
    assert {
        row.capture_id: {rec.record_id for rec in row.requests + row.metadata}
        for row in rows
    } == expected
    assert len(rows) == len(expected)
    assert all(
        row.response.payload == row.capture_id.encode()
        for row in rows
        if row.capture_id not in non_response_ids
    )


def test_assembles_captures_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    content_type_header = "Content-Type: application/http; msgtype=response"
    uncompressed_records = [
        record("warcinfo", "info", b"software: test"),
        record("metadata", "note-a", b"via: seed", "WARC-Concurrent-To: <ask-a>"),
        record("request", "ask-b", b"GET /b"),
        record("revisit", "c", b"", "WARC-Refers-To:\r\n <a>"),
        record("revisit", "d", b"", "WARC-Refers-To: <elsewhere>"),
        record("request", "unanswered", b"GET /x", "WARC-Concurrent-To: <lost>"),
    ]
    gzip_records = [
        record(
            "response", "a", b"HTTP/1.1 200 OK\r\n\r\n\xff\x00body", content_type_header
        ),
        record("request", "ask-a", b"GET /a", "WARC-Concurrent-To: <a>"),
        record(
            "response",
            "b",
            b"HTTP/1.1 404 Not Found\r\n\r\n",
            content_type_header,
            "WARC-Concurrent-To: <ask-b>",
        ),
        record(
            "metadata",
            "note-b",
            b"via: link",
            "WARC-Concurrent-To: <b>",
            "WARC-Concurrent-To: <ask-b>",
        ),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    records_df = with_clashing_columns(read_records(spark, str(tmp_path)))
    rows = warc.assemble_captures(records_df).orderBy("capture_id").collect()
    assert [
        (row.capture_id, [rec.record_id for rec in row.requests + row.metadata])
        for row in rows
    ] == [
        ("<a>", ["<ask-a>", "<note-a>"]),
        ("<b>", ["<ask-b>", "<note-b>"]),
        ("<c>", []),
        ("<d>", []),
        ("<unanswered>", ["<unanswered>"]),
    ]
    a, _, c, d, unanswered = rows
    assert (a.response.http_headers, a.response.payload) == (
        "HTTP/1.1 200 OK",
        b"\xff\x00body",
    )
    assert tuple(c.original) == (a.response, a.metadata)
    assert a.original is None and d.original is None and unanswered.response is None


@pytest.mark.parametrize(
    ("name", "pack"), [("cut.warc", bytes), ("cut.warc.gz", gzip.compress)]
)
def test_truncated_archive_error_includes_filename(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(pack(record("resource", "a", b"0123456789"))[:-9])
    with pytest.raises(PythonException, match=f"{name} is not a whole WARC archive"):
        read_records(spark, str(tmp_path)).collect()
