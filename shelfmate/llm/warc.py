"""Write pages to WARC 1.1 archives and read individual records back.

Each record is a separate gzip member, so it can be read by offset and length. A *capture* stores
the location of a page's record and, for a revisit, the location of the original payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    sha2,
    shiftright,
    split,
    transform,
    when,
)

from shelfmate.llm.columns import utf8
from shelfmate.llm.files import (
    AtomicFileWriter,
    create_folder,
    folder_uri,
    range_reader,
)
from shelfmate.llm.workers import map_rows
from shelfmate.operators.skew import lookup_small
from shelfmate.sources.scratch import materialize

_LOCATION_SCHEMA = "struct<file: string, offset: long, length: long>"
CAPTURE_SCHEMA = f"page_id long, url string, timestamp string, record {_LOCATION_SCHEMA}, original {_LOCATION_SCHEMA}"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)

NO_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = r"[\x00-\x20\x7F]"
# Records that start in the same 2**22-byte range of a file are read by the same task.
_BUCKET_BITS = 22


class CorruptRecordError(ValueError):
    """Raised when a record does not match its headers or its capture."""


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for writing WARC archives.

    Attributes:
        min_revisit_bytes: minimum payload size for deduplication through revisit records.
        file_bytes: file size at which a task rolls over to a new file.
        file_records: record count at which a task rolls over to a new file.
        compression: gzip compression level.
    """

    min_revisit_bytes: int = 1000
    file_bytes: int = 1_000_000_000
    file_records: int = 100_000
    compression: int = 1


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    options: ArchiveOptions = ArchiveOptions(),
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder and return the captures.

    The payload is the full ``html`` in UTF-8, or empty if it is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets a ``response`` record
    and the others get ``revisit`` records. Duplicate rows each get a record of the same type. A
    null id is omitted from the headers and sorts lowest. URLs are escaped by :func:`target_uri`.
    Extra columns are ignored, and empty input writes no files.

    The captures serve as the archive's file manifest. A lost task may leave an orphan file that
    they don't reference.
    """
    uri = create_folder(pages.sparkSession, folder)
    captured_utc = captured_at.astimezone(timezone.utc)
    payload = utf8("html")
    content_hash = when(
        F.length(payload) >= options.min_revisit_bytes, sha2(payload, 256)
    )
    hashed_pages = pages.select(
        col("page_id").cast("long"), target_uri("url"), payload, content_hash
    ).toDF("page_id", "url", "payload", "content")
    duplicate_hashes = materialize(
        hashed_pages.groupBy("content")
        .agg(F.max("page_id").alias("holder"), count("content").alias("copies"))
        .where(col("copies") > 1)
    )
    refers_to = when(~col("holder").eqNullSafe(col("page_id")), col("holder"))
    records = lookup_small(hashed_pages, duplicate_hashes, "content", "left").select(
        "page_id", "url", refers_to, "payload", when(col("copies") > 1, col("content"))
    )
    written = materialize(
        map_rows(
            records,
            lambda partition: _write_files(
                partition, uri, f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}", options
            ),
            f"page_id long, url string, is_revisit boolean, content string, record {_LOCATION_SCHEMA}",
        )
    )
    originals = materialize(
        written.where(~col("is_revisit") & col("content").isNotNull())
        .groupBy("content")
        .agg(F.min("record").alias("original"))
    )
    revisits = lookup_small(written.where("is_revisit"), originals, "content")
    captures = revisits.unionByName(
        written.where(~col("is_revisit")), allowMissingColumns=True
    )
    timestamp = lit(f"{captured_utc:%Y%m%d%H%M%S}").alias("timestamp")
    return captures.select("page_id", "url", timestamp, "record", "original")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Load each capture's record using range reads and return rows in ``RECORD_SCHEMA``.

    All values come from the archive. A revisit resolves to the payload of the response it refers
    to. The job fails if a payload does not match its record's digest.
    """
    spark = captures.sparkSession
    uri = folder_uri(spark, folder)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    locations = (
        captures.select("record", "original")
        .repartition(
            n_partitions, "record.file", shiftright("record.offset", _BUCKET_BITS)
        )
        .sortWithinPartitions("record.file", "record.offset")
    )
    return map_rows(
        locations, lambda partition: _read_locations(partition, uri), RECORD_SCHEMA
    )


def target_uri(col_name: str) -> Column:
    """Percent-encode spaces and control characters so that a URL is safe to use in a header.

    A null or empty URL becomes ``about:blank``.
    """

    def escape_char(char: Column) -> Column:
        percent_encoded = concat(lit("%"), F.hex(char))
        return when(char.rlike(_UNSAFE_IN_HEADER), percent_encoded).otherwise(char)

    url = coalesce(nullif(col(col_name), lit("")), lit(NO_URL))
    encoded = array_join(transform(split(url, ""), escape_char), "")
    return when(url.rlike(_UNSAFE_IN_HEADER), encoded).otherwise(url)


def format_record(
    page_id: int | None, url: str, refers_to: int | None, payload: bytes, date: str
) -> bytes:
    """Serialise a response record, or a revisit record if ``refers_to`` gives a page id."""
    digest = _payload_digest(payload)
    block = _HTTP_HEAD % len(payload) + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(refers_to, digest)
        headers["Refers-To-Page-ID"] = refers_to
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *fields]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP message body."""
    head, _, rest = record.partition(_BLANK_LINE)
    version, *fields = head.decode().split("\r\n")
    headers = dict(field.split(": ", 1) for field in fields)
    length = int(headers.get("Content-Length", -1))
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise CorruptRecordError(f"not one whole record: {head[:200]!r}")
    return headers, rest[:length].partition(_BLANK_LINE)[2]


def _write_files(
    rows: Iterator[tuple], uri: str, date: str, options: ArchiveOptions
) -> Iterator[tuple]:
    for first_row in rows:
        writer, entries = AtomicFileWriter(uri), []
        for page_id, url, refers_to, payload, content_hash in chain([first_row], rows):
            record = format_record(page_id, url, refers_to, payload, date)
            byte_range = writer.append(
                gzip.compress(record, options.compression, mtime=0)
            )
            entries.append(
                ((page_id, url, refers_to is not None, content_hash), byte_range)
            )
            if (
                writer.size >= options.file_bytes
                or len(entries) >= options.file_records
            ):
                break
        filename = writer.publish(".warc.gz")
        yield from ((*entry, (filename, *byte_range)) for entry, byte_range in entries)


def _read_locations(locations: Iterator[tuple], uri: str) -> Iterator[tuple]:
    with range_reader(uri) as read_range:

        def load_record(location: dict) -> tuple[dict[str, str], bytes]:
            member = read_range(
                location["file"], location["offset"], location["length"]
            )
            return parse_record(gzip.decompress(member))

        for record, original in locations:
            headers, payload = load_record(record)
            if original is not None:
                _, payload = load_record(original)
            if _payload_digest(payload) != headers["WARC-Payload-Digest"]:
                raise CorruptRecordError(
                    f"the payload of {headers['WARC-Record-ID']} has changed"
                )
            page_id, refers_to = (
                int(headers[name]) if name in headers else None
                for name in ("Page-ID", "Refers-To-Page-ID")
            )
            yield page_id, headers["WARC-Target-URI"], headers[
                "WARC-Type"
            ], refers_to, payload


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"
