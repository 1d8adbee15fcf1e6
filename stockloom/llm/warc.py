"""Write pages as WARC transactions, and assemble archive records into one nested row per capture."""

from collections.abc import Iterator, Mapping
from itertools import count
from uuid import NAMESPACE_URL, uuid3

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from stockloom.llm.archive_streams import gzip_members, write_members
from stockloom.llm.arrays import bounded_batches
from stockloom.llm.steps import store
from stockloom.operators.joins import join_dimensions

MIN_REVISIT_BYTES = 1000
CAPTURES_PER_FILE = 50_000
BATCH_BYTES = 4 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URI = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Record types that hold captured content, and the companion types associated with them.
CAPTURE_TYPES = ["response", "revisit", "resource"]
COMPANION_TYPES = ["request", "metadata"]

# Fields of each record struct nested in a capture.
RECORD_FIELDS = "record_id record_type target_uri date warc_headers http_headers payload payload_bytes payload_sha1".split()

_CRLF = "\r\n"


def write_warc_files(
    pages: DataFrame,
    output_dir: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captures_per_file: int = CAPTURES_PER_FILE,
) -> None:
    """Write a request, a response and a metadata record for each row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the largest page id is stored,
    and the others become revisit records that refer to it. The files in the new ``output_dir`` are WARC 1.1 and end in
    ``.warc.gz``. Each starts with a ``warcinfo`` record, and each record is a separate gzip member, so readers can
    seek to it.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and a null id sorts lowest and is omitted
    from the metadata. Pages are never truncated. Duplicate rows produce duplicate records, other columns are
    ignored, and empty input produces no records.
    """
    payload = coalesce("html", lit(""))
    uri = regexp_replace(coalesce("url", lit(UNKNOWN_URI)), r"\p{Cntrl}", "")
    captures = pages.select(
        "page_id",
        replace(uri, lit(" "), lit("%20")).alias("uri"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    ).withColumn("key", md5(to_json(struct("page_id", "uri", "digest"))))
    originals = (
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "key")).alias("latest"),
            F.count("*").alias("copies"),
        )
        .where(col("copies") > 1)
        .select("digest", col("latest.key").alias("original_key"))
    )
    transactions = join_dimensions(
        captures, optional={"digest": store(originals)}, spread_by="key"
    ).select(*_build_capture_records(date))

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        capture_counter = count()
        for batch in bounded_batches(batches, "response", BATCH_BYTES):
            rows = zip(*batch.to_pydict().values())
            rows_with_warcinfo = (
                (
                    row
                    if next(capture_counter) % captures_per_file
                    else (_build_warcinfo_record(row[0], date), *row)
                )
                for row in rows
            )
            yield pa.record_batch(
                {"members": list(map(gzip_members, rows_with_warcinfo))}
            )

    write_members(
        transactions.mapInArrow(compress_batches, "members binary"),
        output_dir,
        ".warc.gz",
        captures_per_file,
    )


def assemble_captures(records: DataFrame, keep_payloads: bool = True) -> DataFrame:
    """Return one row per response, revisit or resource record, with its related records nested.

    The columns are the ``capture_id``, that record as ``response``, the arrays ``requests`` and ``metadata``, and
    for a revisit the ``original`` capture's ``response`` and ``metadata``, or null if it is not in the archives.
    Records are joined on ``WARC-Concurrent-To``, in either direction and across files; metadata may also reference
    a request. Companions that match no capture get a row with a null response, so none is dropped.
    ``archive`` and ``offset`` locate the response. If ``keep_payloads`` is false, the response payload is omitted,
    and only its computed size and digest are retained.

    Duplicate captures produce duplicate rows, while companions are deduplicated. Captures without an id get no
    companions. Other record types, such as ``warcinfo``, and other columns are ignored.
    """
    is_capture = col("record_type").isin(CAPTURE_TYPES).alias("is_capture")
    supported_records = records.where(
        col("record_type").isin(CAPTURE_TYPES + COMPANION_TYPES)
    )
    supported_records = supported_records.withColumn(
        "payload", when(lit(keep_payloads) | ~is_capture, col("payload"))
    )
    record = struct(*RECORD_FIELDS).alias("record")
    location_columns = ["archive", "offset"]
    stored_records = store(
        supported_records.select(
            "record_id",
            "refers_to",
            "concurrent_to",
            record,
            *location_columns,
            is_capture,
        ),
        "is_capture",
    )
    captures = stored_records.where("is_capture")
    companions = stored_records.where("NOT is_capture")

    def collect_records(record_type: str) -> Column:
        return sort_array(
            collect_set(when(col("record.record_type") == record_type, col("record")))
        )

    companions_by_capture = store(
        companions.join(
            _map_companions_to_captures(captures, companions), "record_id", "left"
        )
        .groupBy(
            coalesce("capture_id", "record_id", sha1("record.warc_headers")).alias(
                "capture_id"
            )
        )
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    requests, metadata = (
        coalesce(name, array()).alias(name) for name in ("requests", "metadata")
    )
    responses = captures.selectExpr(
        "record_id AS capture_id", "record AS response", "refers_to", *location_columns
    )

    revisited_ids = {
        "capture_id": store(
            captures.select(col("refers_to").alias("capture_id")).dropna().distinct()
        )
    }
    originals = (
        join_dimensions(responses, required=revisited_ids)
        .dropDuplicates(["capture_id"])
        .join(
            join_dimensions(companions_by_capture, required=revisited_ids),
            "capture_id",
            "left",
        )
        .select(
            col("capture_id").alias("refers_to"),
            struct("response", metadata).alias("original"),
        )
    )
    # Join only revisits to their originals, so the payloads of all other captures go through a single join.
    is_revisit = col("refers_to").isNotNull()
    revisits = join_dimensions(
        responses.where(is_revisit),
        optional={"refers_to": store(originals)},
        spread_by="capture_id",
    )
    resolved = revisits.unionByName(
        responses.where(~is_revisit), allowMissingColumns=True
    )
    joined = resolved.join(companions_by_capture, "capture_id", "full")
    return joined.select(
        "capture_id", "response", requests, metadata, "original", *location_columns
    )


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the value of field ``name`` from the first of a capture's metadata records that contains it."""
    blocks = array_join(
        transform(metadata, lambda record: record["payload"].cast("string")), "\n"
    )
    return nullif(regexp_extract(blocks, rf"(?im)^\Q{name}\E:[ \t]*(.*)$", 1), lit(""))


def _map_companions_to_captures(
    captures: DataFrame, companions: DataFrame
) -> DataFrame:
    """Map each companion's ``record_id`` to its ``capture_id``, linked directly or through one other companion."""
    references = companions.select(
        "record_id", explode("concurrent_to").alias("named")
    ).distinct()
    capture_links = captures.select(
        explode(array_append("concurrent_to", col("record_id"))).alias("record_id"),
        col("record_id").alias("capture_id"),
    )

    def find_referrers(links: DataFrame) -> DataFrame:
        targets = links.withColumnRenamed("record_id", "named").distinct()
        return references.join(targets, "named").select("record_id", "capture_id")

    return store(
        capture_links.union(
            find_referrers(capture_links.union(find_referrers(capture_links)))
        ).distinct()
    )


def _build_warcinfo_record(first_record: bytes, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a file. Its id is derived from the record that follows it."""
    block = f"software: stockloom{_CRLF}format: WARC File Format 1.1{_CRLF}"
    headers = [
        "WARC/1.1",
        "WARC-Type: warcinfo",
        f"WARC-Record-ID: <{uuid3(NAMESPACE_URL, first_record.hex()).urn}>",
        f"WARC-Date: {date}",
        "Content-Type: application/warc-fields",
        f"Content-Length: {len(block)}",
    ]
    return _CRLF.join([*headers, "", block, "", ""]).encode()


def _build_capture_records(date: str) -> list[Column]:
    """Build binary columns for a page's ``request``, ``response`` and ``metadata`` records."""

    def build_record(
        role: str,
        record_type: Column,
        content_type: str,
        block: Column,
        extra_headers: Mapping[str, Column],
    ) -> Column:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _generate_record_id(col("key"), role),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("uri"),
            **extra_headers,
            "Content-Type": lit(content_type),
            "Content-Length": octet_length(block),
        }
        text = concat(
            lit(f"WARC/1.1{_CRLF}"), _fields(headers), lit(_CRLF), block, lit(_CRLF * 2)
        )
        return text.cast("binary").alias(role)

    is_revisit = col("original_key") != col("key")
    path = regexp_extract("uri", r"^[^/]*//[^/?#]*/?([^#]*)", 1)
    host_header = _fields(
        {"Host": regexp_extract("uri", r"^[^/]*//(?:[^/?#@]*@)?([^/?#]*)", 1)}
    )
    request = concat(
        lit("GET /"), path, lit(f" HTTP/1.1{_CRLF}"), host_header, lit(_CRLF)
    )
    entity_headers = _fields(
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("payload"),
        }
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    response = concat(lit(f"HTTP/1.1 200 OK{_CRLF}"), entity_headers, lit(_CRLF), body)
    payload_headers = {
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _generate_record_id(col("original_key"), "response")
        ),
    }
    concurrent_to_header = {
        "WARC-Concurrent-To": _generate_record_id(col("key"), "response")
    }
    response_type = when(is_revisit, "revisit").otherwise("response")
    return [
        build_record(
            "request",
            lit("request"),
            "application/http; msgtype=request",
            request,
            concurrent_to_header,
        ),
        build_record(
            "response",
            response_type,
            "application/http; msgtype=response",
            response,
            payload_headers,
        ),
        build_record(
            "metadata",
            lit("metadata"),
            "application/warc-fields",
            _fields({"page-id": col("page_id")}),
            concurrent_to_header,
        ),
    ]


def _fields(values: Mapping[str, Column]) -> Column:
    """Format fields as ``Name: value`` lines, skipping null values."""
    return concat_ws(
        "",
        *[
            concat(lit(f"{name}: "), value, lit(_CRLF))
            for name, value in values.items()
        ],
    )


def _generate_record_id(key: Column, role: str) -> Column:
    """Generate a deterministic name-based UUID, so that a retried task writes the same ids."""
    hex_digest = md5(concat(key, lit(role)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
