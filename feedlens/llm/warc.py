"""Web pages as WARC archives, and a sequential reader for them.

An archive is a row of gzip members, one for each record, so a reader may start at any
record.  The reader inflates a file piece by piece, frames each record by its
Content-Length, and verifies its digests; it never holds more than one record.

Pages with equal payloads are stored once: one of them is a ``response`` record, the
others are ``revisit`` records that refer to it and hold the HTTP header only.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_corpus, stored
from feedlens.session import fresh_folder

ARCHIVE_BYTES = 64 << 20  # compressed; a task begins a new file beyond this
_READ_BYTES = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"


class BadRecord(ValueError):
    """An archive that breaks off, or a record that isn't what its header says."""


@dataclass
class Record:
    """A record's named fields, lower-cased, and its block."""

    fields: dict[str, str]
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """The HTTP header's fields, lower-cased, and the payload after it."""
        header, _, payload = self.block.partition(_END)
        return _fields(header.split(b"\r\n")[1:]), payload


def _fields(lines: list[bytes]) -> dict[str, str]:
    named = (line.decode().partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in named}


def digest(data: bytes) -> str:
    """The bare base32 SHA-1, in upper case."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(fields: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member; its length and block digest are added."""
    fields = fields | {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
    return squeeze.compress(header.encode()) + squeeze.compress(block) + squeeze.compress(_END) + squeeze.flush()


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order, each checked against its length and digests.

    Raises :class:`BadRecord` at the first that fails.
    """
    rest = archive.read(_READ_BYTES)
    while rest:
        inflate, held = zlib.decompressobj(31), bytearray()
        fields, start, length = None, 0, 0
        while not inflate.eof:
            try:
                held += inflate.decompress(rest)
            except zlib.error as error:
                raise BadRecord(f"not a gzip member: {error}") from error
            rest = inflate.unused_data if inflate.eof else archive.read(_READ_BYTES)
            if fields is None and (end := held.find(_END)) >= 0:
                lines = bytes(held[:end]).split(b"\r\n")
                fields, start = _fields(lines[1:]), end + 4
                if not lines[0].startswith(b"WARC/") or not fields.get("content-length", "").isdigit():
                    raise BadRecord("no WARC header with a length")
                length = int(fields["content-length"])
            if fields is not None and len(held) > start + length + 4:
                raise BadRecord("the record is longer than its header says")
            if not inflate.eof and not rest:
                raise BadRecord("the archive breaks off within a record")
        if fields is None or len(held) != start + length + 4 or not held.endswith(_END):
            raise BadRecord("the record's length isn't what its header says")
        record = Record(fields, bytes(held[start : start + length]))
        if (said := fields.get("warc-block-digest")) and said != f"sha1:{digest(record.block)}":
            raise BadRecord("the block's digest isn't what its header says")
        if fields.get("warc-type") == "response" and (said := fields.get("warc-payload-digest")) and said != f"sha1:{digest(record.http()[1])}":
            raise BadRecord("the payload's digest isn't what its header says")
        yield record
        rest = rest or archive.read(_READ_BYTES)


def _page_record(page_id: int | None, url: str | None, html: str, payload_digest: str, refers_to: int | None, at: str) -> bytes:
    payload = html.encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": at,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return write_record(fields, http + payload if refers_to is None else http)


def write_archives(pages: DataFrame, folder: str, at: dt.datetime, least_bytes: int = 0) -> DataFrame:
    """Write a record for each of ``pages`` (``page_id, url, html``) to archives in ``folder``; returns ``(path, records)``.

    ``folder`` is one that all executors share, as a path or an address that Arrow's file systems know.  Of pages with equal
    payloads of ``least_bytes`` or more, that with the smallest ``page_id`` is a response and the others revisit it;
    all rows with that smallest number, and payloads whose pages have no number, are responses.  A null ``html`` is an
    empty payload.  Other columns don't matter.  Only archives in the returned table count: those that a lost or repeated task left are not in it.
    """
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.unhex(F.sha1("html")))
    large = F.octet_length("html") >= least_bytes
    repeated = page.where(large).groupBy("sha1").agg(F.count("*").alias("n"), F.min("page_id").alias("first")).where("n > 1").select("sha1", "first")
    refers_to = F.when(large & (F.coalesce("page_id", F.col("first") + 1) != F.col("first")), F.col("first"))
    linked = page.join(repeated, "sha1", "left").select("page_id", "url", "html", "sha1", refers_to.alias("refers_to"))
    when = at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pa.fs.FileSystem.from_uri(folder)
        out, name, size, records = None, "", 0, 0
        for rows in batches:
            for page_id, url, html, sha1, first in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                if out is None:
                    name, size, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                member = _page_record(page_id, url, html, base64.b32encode(sha1).decode(), first, when)
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return stored(linked.mapInArrow(write, "path string, records long"), "archive-list")


def _page_number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives in ``archives`` (``path, records``), a task for each file.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload; ``html`` is null for revisits.  Fails on a
    record that its length or digests don't match, and on an archive with fewer records than were written.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for path, expected in zip(rows.column("path").to_pylist(), rows.column("records").to_pylist(), strict=True):
                system, name = pa.fs.FileSystem.from_uri(path)
                with system.open_input_stream(name, compression=None) as archive:
                    out, size, seen = [], 0, 0
                    for record in read_records(archive):
                        header, payload = record.http()
                        whole = record.fields["warc-type"] == "response"
                        out.append(
                            {
                                "page_id": _page_number(record.fields["warc-record-id"]), "url": record.fields["warc-target-uri"], "html": payload.decode() if whole else None,
                                "payload_bytes": int(header["content-length"]), "payload_digest": record.fields["warc-payload-digest"].removeprefix("sha1:"),
                                "record_type": record.fields["warc-type"], "refers_to": _page_number(record.fields.get("warc-refers-to")),
                            }
                        )
                        size, seen = size + len(payload), seen + 1
                        if size >= 4 << 20 or len(out) == 5000:
                            yield pa.RecordBatch.from_pylist(out, kinds)
                            out, size = [], 0
                    if out:
                        yield pa.RecordBatch.from_pylist(out, kinds)
                    if seen != expected:
                        raise BadRecord(f"{path} has {seen} records, but {expected} were written")

    kinds = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )
    schema = "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.repartition(max(archives.count(), 1)).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives in the shared work folder and read back: its record's type, payload size and digest."""
    pages = read_corpus(spark, tables_dir, "pages")
    archives = write_archives(pages, fresh_folder(spark, "archives"), dt.datetime.now(dt.timezone.utc))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
