"""Write web pages as WARC 1.1 archives (ISO 28500), and read archives back.

Each record is a separate gzip member, so it can be fetched by offset and length. Tasks stream
records to and from the archive folder one at a time through PyArrow filesystems.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    nullif,
    sha1,
    struct,
    unix_seconds,
)

from plantlake.folders import FileSystems
from plantlake.operators.joins import lookup_join
from plantlake.staging import stage

RESPONSE, REVISIT = "response", "revisit"
_GZIP, _COMPRESSION_LEVEL = 31, 3
_READ_BYTES, _INFLATE_BYTES = 1 << 20, 1 << 13
# WARC profile for a revisit record whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class Record(NamedTuple):
    """A WARC record: its header fields, keyed by lowercase name, and its content block."""

    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(b"\r\n\r\n")[2] if is_http else self.block


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one WARC record per row from its ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` is written as a
    response and the others as revisit records. Tied rows are all responses, and null ids sort
    lowest. A missing URL defaults to ``urn:page:<id>``, and a missing time to the Unix epoch.

    Each archive is committed by renaming it to its content hash, so a retried task writes the same
    file, or an extra one if its row order changed. Returns each ``archive`` from the successful
    task attempts, with its number of ``records``.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    epoch_seconds = coalesce(unix_seconds(lit(captured_at).cast("timestamp")), lit(0))
    url = coalesce(nullif("url", lit("")), format_string("urn:page:%s", "page_id"))
    page_id = col("page_id").cast("long").alias("page_id")
    page = struct(page_id, url.alias("url"), epoch_seconds.alias("time"))
    hashed_pages = pages.select(
        page.alias("page"), payload.alias("payload"), sha1(payload).alias("digest")
    )
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), count(lit(1)).alias("copies"))
        .filter(col("copies") > 1)
    )
    folder_uri = FileSystems(pages.sparkSession).uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            zlib.compress(_serialize_record(row), _COMPRESSION_LEVEL, _GZIP)
            for batch in batches
            for start in range(0, len(batch), 64)
            for row in batch[start : start + 64].to_pylist()
        )
        for first_record in records:
            yield pa.RecordBatch.from_pylist(
                [_write_archive(folder_uri, first_record, records, archive_bytes)]
            )

    with_originals = lookup_join(
        hashed_pages, stage(originals.drop("copies")).rows, "digest"
    )
    return stage(
        with_originals.mapInArrow(write_partition, "archive string, records long")
    ).rows


def read_records(archive: str) -> Iterator[tuple[int, int, Record]]:
    """Yield each record's offset, compressed length and content. Raise on a corrupt archive."""
    fs, path = FileSystem.from_uri(archive)
    with fs.open_input_stream(
        path, compression=None, buffer_size=_READ_BYTES
    ) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_INFLATE_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP), [], 0
            while not decompressor.eof:
                if not (buffer := buffer or stream.read(_INFLATE_BYTES)):
                    raise ValueError(f"{archive} ends within the record at {offset}.")
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data
            yield offset, length, _parse_record(b"".join(chunks))
            offset += length


def fetch_record(archive: str, offset: int, length: int) -> Record:
    """Read a single record using the offset and length from its index entry."""
    fs, path = FileSystem.from_uri(archive)
    with fs.open_input_file(path) as file:
        return _parse_record(zlib.decompress(file.read_at(length, offset), _GZIP))


def _write_archive(
    folder: str, first_record: bytes, records: Iterable[bytes], size: int
) -> dict:
    """Write until the archive reaches ``size`` bytes, leaving remaining ``records`` unconsumed."""
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.open"
    hasher = hashlib.sha1(first_record)
    record_count = 1
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as stream:
        size -= stream.write(first_record)
        while size > 0 and (record := next(records, None)):
            size -= stream.write(record)
            hasher.update(record)
            record_count += 1
    filename = f"{hasher.hexdigest()}.warc.gz"
    fs.move(temp_path, f"{path}/{filename}")
    return {"archive": f"{folder.rstrip('/')}/{filename}", "records": record_count}


def _record_identity(page: dict, digest: str) -> tuple[str, str, str]:
    """Return the WARC record id, target URI and date for a page."""
    url = quote(page["url"], safe=_URL_SAFE_CHARS)
    date = datetime.fromtimestamp(page["time"], UTC).isoformat().replace("+00:00", "Z")
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {date} {page['page_id']} {digest}"
    )
    return f"<urn:uuid:{record_uuid}>", url, date


def _serialize_record(row: dict) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    digest = row["digest"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%b"
    ) % (len(payload), b"" if is_revisit else payload)

    fields = {"WARC-Type": REVISIT if is_revisit else RESPONSE}
    field_names = "WARC-Record-ID", "WARC-Target-URI", "WARC-Date"
    fields.update(zip(field_names, _record_identity(page, digest), strict=True))
    if is_revisit:
        field_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields.update(zip(field_names, _record_identity(original, digest), strict=True))
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    fields["WARC-Payload-Digest"] = (
        "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    )
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _parse_record(record: bytes) -> Record:
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    entries = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in entries}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != b"\r\n\r\n":
        raise ValueError("A gzip member does not hold exactly one WARC record.")
    return Record(fields, body[:length])
