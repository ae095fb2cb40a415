"""Write web pages as WARC archives and read archives back record by record.

Every record is a gzip member of its own.  The reader goes through an archive
once, decompressing as it reads, so memory does not depend on the size of an
archive or of a record.  Of pages with the same payload one is stored in full;
the others become short ``revisit`` records that refer to it.

Tasks write archives straight to a folder that all of them share, through
Arrow's file systems (local, HDFS, S3, GCS).  A repeated task writes a new file
and only finished tasks are listed, so files of lost tasks are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.session import checkpoint_dir

CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A record as read; ``intact`` tells whether its digests match what was read."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    intact: bool
    payload: bytes | None


RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "intact boolean, payload binary")


def _sha1(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
                  date: str) -> bytes:
    """One gzip member; a revisit keeps the HTTP header, with the length of the payload, but no payload."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
             + (b"" if revisit else payload))
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Refers-To": _urn(refers_to) if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class _Member(io.RawIOBase):
    """The decompressed bytes of one gzip member; ``rest`` is what was read beyond its end."""

    def __init__(self, file: BinaryIO, rest: bytes):
        self.file, self.rest, self.inflate = file, rest, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        while not self.inflate.eof:
            data = self.rest or self.file.read(CHUNK)
            if not data:
                raise EOFError("the archive ends inside a record")
            piece = self.inflate.decompress(data, len(out))
            self.rest = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if piece:
                out[:len(piece)] = piece
                return len(piece)
        return 0


def _header(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    """The named fields up to a blank line, after a first line, and the bytes read."""
    raw = [stream.readline()]
    while raw[-1].strip():
        raw.append(stream.readline())
    fields = (line.decode().partition(":") for line in raw[1:-1])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, b"".join(raw)


def read_records(file: BinaryIO, with_payload: bool = False) -> Iterator[Record]:
    """The records of an archive, in order.

    Raises ``ValueError`` where a record is not framed by its ``Content-Length``
    and ``EOFError`` where an archive is cut off.
    """
    rest = b""
    while rest := rest or file.read(CHUNK):
        member = _Member(file, rest)
        stream = io.BufferedReader(member, CHUNK)
        fields, _ = _header(stream)
        http, head = _header(stream)
        block, payload, kept = hashlib.sha1(head), hashlib.sha1(), []
        left = int(fields["content-length"]) - len(head)
        length = left
        while left > 0 and (piece := stream.read(min(left, CHUNK))):
            block.update(piece)
            payload.update(piece)
            left -= len(piece)
            if with_payload:
                kept.append(piece)
        if left or stream.read() != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} does not match its Content-Length")
        rest = member.rest
        revisit = fields["warc-type"] == "revisit"
        named = fields["warc-payload-digest"].removeprefix("sha1:")
        intact = fields["warc-block-digest"] == f"sha1:{b32encode(block.digest()).decode()}"
        yield Record(_page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                     _page_id(fields.get("warc-refers-to")), int(http["content-length"]) if revisit else length, named,
                     intact and (revisit or named == b32encode(payload.digest()).decode()),
                     b"".join(kept) if with_payload and not revisit else None)


def with_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """(``page_id``, ``url``, ``payload``, ``refers_to``, ``revisit``) of ``pages`` (page_id, url, html).

    Of equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest ``page_id`` is kept in full.  Only digests and ids are grouped.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumn("_digest", F.sha1("payload"))
    first = (sized.groupBy("_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1).drop("_n"))
    revisit = (F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
               & (F.length("payload") >= min_revisit_bytes))
    return (sized.join(first, "_digest", "left").withColumn("revisit", revisit)
            .select("page_id", "url", "payload", F.when(F.col("revisit"), F.col("refers_to")).alias("refers_to"),
                    "revisit"))


def write_archives(pages: DataFrame, folder: str, *, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` as ``.warc.gz`` files of about ``archive_bytes`` and list them (``path``, ``records``).

    A null page is an empty payload, a page without a URL has no target field,
    and rows that share the smallest page_id of a payload are all kept in full.
    """
    checkpoint_dir(pages.sparkSession)

    def write(batches):
        out, path, records = None, "", 0
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)

        def finished():
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    path, records = f"{root}/{uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                out.write(encode_record(*row, date))
                records += 1
                if out.tell() >= archive_bytes:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return with_revisits(pages, min_revisit_bytes).mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The records of all ``archives`` (``path`` within the store of ``folder``), one task per archive."""

    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as file:
                    rows, held = [], 0
                    for record in read_records(file, with_payload):
                        rows.append(record._asdict())
                        held += len(record.payload or b"") + 200
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("intact", pa.bool_()), ("payload", pa.binary())])
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORD)
