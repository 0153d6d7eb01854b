"""Web archives as seekable Zstandard bundles.

WARC records are grouped into frames that decompress on their own.  The file ends with the seek
table of the Zstandard seekable format: a skippable frame with both sizes of each frame.  A record
is found by its file, frame and offset within the frame.

Of pages with the same payload, one is a ``response`` record and the others are ``revisit`` records,
which hold headers alone and refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.llm import files
from opslens.llm.common import clean_column, stored, with_lookup
from opslens.session import new_work_dir

#: Bytes of records in a frame, before compression; a longer record has a frame of its own.
FRAME_BYTES = 1 << 20
#: Frames that a task reads.
FRAMES_PER_TASK = 16
#: A task starts a new file when one has this many bytes.
FILE_BYTES = 1 << 30
#: Rows of the index that a task holds before it hands them on.
INDEX_ROWS = 10_000

# The seek table's skippable-frame mark, its footer's mark, and the revisit profile of the WARC standard.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FOOTER = struct.Struct("<IBI")

_INDEX = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("path", T.StringType()),
                       T.StructField("frame", T.LongType()), T.StructField("offset", T.LongType())])
_FRAMES = T.StructType([T.StructField("path", T.StringType()), T.StructField("start", T.LongType()),
                        T.StructField("length", T.LongType())])
_RECORDS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("refers_to", T.LongType()), T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload_digest", T.StringType()), T.StructField("payload", T.BinaryType()),
])


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    number = name[len("<urn:page:"):-1] if name else ""
    return int(number) if number else None


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, revisit: bool, date: str) -> bytes:
    """A response with its payload, or a revisit with the response's HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url)
        lines.append(f"WARC-Target-URI: {safe}")
    lines.append(f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}")
    if revisit:
        lines += [f"WARC-Profile: {_REVISIT_PROFILE}", f"WARC-Refers-To: {_name(first)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def _parse(frame: bytes, offset: int = 0):
    """The records of a frame from ``offset`` on, as tuples of the columns of ``_RECORDS``."""
    while offset < len(frame):
        end = frame.index(b"\r\n\r\n", offset)
        head = _headers(frame[offset:end])
        body = end + 4
        offset = body + int(head["Content-Length"])
        http_end = frame.index(b"\r\n\r\n", body)
        url = head.get("WARC-Target-URI")
        url = url if url is None else re.sub(r"%([01][0-9A-F]|2[05]|7F)", lambda m: chr(int(m[1], 16)), url)
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        length = int(_headers(frame[body:http_end])["Content-Length"])
        payload = frame[http_end + 4:offset] if head["WARC-Type"] == "response" else None
        if payload is not None and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
            raise ValueError(f"the payload of {head['WARC-Record-ID']} does not match its digest")
        yield _page_id(head["WARC-Record-ID"]), url, head["WARC-Type"], _page_id(head.get("WARC-Refers-To")), length, digest, payload
        offset += 4


class _Archive:
    """A file under construction: an open frame of records, and the sizes of the frames before."""

    def __init__(self, folder: str):
        import zstandard

        self.out, self.path = files.create(folder, ".warc.zst")
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frame, self.sizes, self.index, self.written = bytearray(), [], [], 0

    def add(self, page_id: int | None, record: bytes) -> None:
        if self.frame and len(self.frame) + len(record) > FRAME_BYTES:
            self.close_frame()
        self.index.append((page_id, self.path, len(self.sizes), len(self.frame)))
        self.frame += record

    def close_frame(self) -> None:
        data = self.compressor.compress(bytes(self.frame))
        self.out.write(data)
        self.sizes.append((len(data), len(self.frame)))
        self.written += len(data)
        self.frame = bytearray()

    def take_index(self) -> pa.RecordBatch:
        """The places of the records since the last call, so that a task holds few of them."""
        types, index = [pa.int64(), pa.string(), pa.int64(), pa.int64()], self.index
        self.index = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), types)], names=_INDEX.names)

    def close(self) -> None:
        if self.frame:
            self.close_frame()
        entries = b"".join(struct.pack("<II", *s) for s in self.sizes)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(entries) + _FOOTER.size) + entries + _FOOTER.pack(len(self.sizes), 0, _SEEKABLE))
        self.out.close()


def seek_table(path: str) -> list[tuple[int, int, int]]:
    """Start, compressed size and full size of each frame of an archive."""
    with files.open_for_reading(path) as f:
        size = f.size()
        n, _, mark = _FOOTER.unpack(f.read_at(_FOOTER.size, size - _FOOTER.size))
        if mark != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        entries = f.read_at(8 * n, size - _FOOTER.size - 8 * n)
    out, start = [], 0
    for packed, full in struct.iter_unpack("<II", entries):
        out.append((start, packed, full))
        start += packed
    return out


def _frame(path: str, start: int, length: int) -> bytes:
    import zstandard

    with files.open_for_reading(path) as f:
        return zstandard.ZstdDecompressor().decompress(f.read_at(length, start))


def read_record(path: str, frame: int, offset: int) -> dict:
    """One record, by its place in the index that :func:`write_archives` returns."""
    start, length, _ = seek_table(path)[frame]
    return dict(zip(_RECORDS.names, next(_parse(_frame(path, start, length), offset))))


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per page and returns the index: ``page_id``, ``path``, ``frame``, ``offset``.

    Of payloads that are equal and have at least ``min_revisit_bytes``, the
    page with the smallest id holds the content, and the others revisit it.
    ``date`` is the time of capture that all records name.

    A null html counts as empty, and a null url leaves its header out.  A
    page without an id revisits one that has an id; if none has, all hold
    the content.  Rows that repeat the smallest id hold it too.  An empty
    table gives no file.
    """
    folder = folder or new_work_dir(pages.sparkSession, "archives")
    files.make_folder(folder)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    repeated = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    roles = with_lookup(rows, stored(repeated, "repeated_payloads"), "digest").select("id", "url", "html", "first", revisit.alias("revisit"))

    def write(batches):
        archive = None
        for batch in batches:
            for page_id, url, text, first, again in zip(*(c.to_pylist() for c in batch.columns)):
                archive = archive or _Archive(folder)
                archive.add(page_id, _record(page_id, url, text.encode(), first, again, date))
                full = archive.written >= FILE_BYTES
                if full or len(archive.index) >= INDEX_ROWS:
                    yield archive.take_index()
                if full:
                    archive.close()
                    archive = None
        if archive:
            if archive.index:
                yield archive.take_index()
            archive.close()

    return stored(roles.mapInArrow(write, _INDEX), "archive_index")


def read_archives(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Reads all records of the archives that an index names.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, and of the
    full payload ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32);
    ``payload`` is null for revisits, and left out unless ``payloads``.  A
    response whose payload does not match its digest fails the job.
    """
    def frames(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                found = [(path, start, length) for start, length, _ in seek_table(path)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.int64()))],
                                                 names=_FRAMES.names)

    schema = _RECORDS if payloads else T.StructType(_RECORDS.fields[:-1])
    types = [pa.binary() if f.dataType == T.BinaryType() else pa.int64() if f.dataType == T.LongType() else pa.string() for f in schema]

    def records(batches):
        for batch in batches:
            for place in zip(*(c.to_pylist() for c in batch.columns)):
                columns = zip(*_parse(_frame(*place)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    found = stored(index.select("path").distinct().mapInArrow(frames, _FRAMES), "archive_frames")
    # A row stands for a whole frame, so the number of tasks follows the frames and not the size of these rows.
    return found.repartition(1 + found.count() // FRAMES_PER_TASK).mapInArrow(records, schema)
