"""Web archives (WARC 1.1): write pages as gzip members, and read archives that may be damaged.

Each record is a gzip member of its own.  A page whose payload equals that of another page with a
smaller id is written as a revisit that names it.  The reader checks every member and record; where
a check fails it searches for the next valid member or version line, goes on from there and
returns the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

log = logging.getLogger(__name__)

#: Bytes read from an archive at a time.
CHUNK = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")

RECORDS = (
    "file string, offset long, size long, record_type string, record_id string, uri string, refers_to string,"
    " payload_digest string, payload_bytes long, payload binary, damage string"
)
_ARROW = pa.schema(
    [("file", pa.string()), ("offset", pa.int64()), ("size", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()), ("uri", pa.string())]
    + [("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("damage", pa.string())]
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; ``refers_to`` makes it a revisit, which keeps the HTTP head and leaves out the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]+", "%20", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode("utf-8", "replace") + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the list of files.

    Null html is an empty payload.  Of equal payloads of at least ``min_revisit_bytes`` bytes, the
    smallest ``page_id`` is the response and the others revisit it; rows that share this id are all
    responses, as is any row without a ``page_id``.  A repeated task writes a file of its own name
    and only listed files count.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"), F.coalesce(pages["html"].cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    firsts = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(firsts, "digest", "left").select("page_id", "url", "html", F.expr("nullif(first_id, page_id)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid4().hex}.warc.gz"
        files, place = FileSystem.from_uri(uri)
        files.create_dir(place.rpartition("/")[0])
        n = 0
        with files.open_output_stream(place, compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(c.to_numpy(zero_copy_only=False) if pa.types.is_string(c.type) else c.to_pylist() for c in batch.columns)):
                    record = page_record(page_id, url, html.encode(), refers_to if page_id is not None else None, date)
                    packer = zlib.compressobj(6, wbits=31)
                    out.write(packer.compress(record) + packer.flush())
                    n += 1
        yield pa.RecordBatch.from_pydict({"file": [uri], "records": pa.array([n], pa.int64())})

    return stored(rows.mapInArrow(write, "file string, records long"), f"{folder}/files.parquet")


class Damaged(ValueError):
    """A member or record fails a check."""


class _Bytes:
    """A file of ``size`` bytes read in chunks, of which only the part from ``start`` on is held."""

    def __init__(self, file: pa.NativeFile, size: int):
        self._file, self.size, self.start, self.held = file, size, 0, bytearray()

    def more(self) -> bool:
        data = self._file.read(CHUNK)
        self.held += data
        return bool(data)

    def at_least(self, n: int) -> bool:
        while len(self.held) < n:
            if not self.more():
                return False
        return True

    def drop(self, n: int) -> None:
        del self.held[:n]
        self.start += n


def _member(source: _Bytes) -> tuple[bytes, int]:
    """The content of the gzip member at the source's start, and its size there."""
    unpacker, parts, used = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            if used == len(source.held) and not source.more():
                raise Damaged("gzip member is cut short")
            part = source.held[used : used + CHUNK]
            used += len(part)
            parts.append(unpacker.decompress(part))
    except zlib.error as e:
        raise Damaged(f"gzip: {e}") from e
    return b"".join(parts), used - len(unpacker.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if v}


def _plain(source: _Bytes) -> tuple[bytes, int]:
    """The uncompressed record at the source's start, and its size there."""
    while (end := source.held.find(b"\r\n\r\n")) < 0:
        if not source.more():
            raise Damaged("record head is cut short")
    length = _fields(source.held[:end]).get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("no Content-Length")
    size = end + 4 + int(length) + 4
    if source.start + size > source.size or not source.at_least(size):
        raise Damaged("record is cut short")
    if source.held[size - 4 : size] != b"\r\n\r\n":
        raise Damaged("Content-Length does not fit")
    return bytes(source.held[:size]), size


def parse_record(data: bytes) -> dict:
    """The fields of one whole record; raises ``Damaged`` where it contradicts itself."""
    if not _VERSION.match(data):
        raise Damaged("no version line")
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    if not length.isdecimal() or rest[int(length) :] != b"\r\n\r\n":
        raise Damaged("Content-Length does not fit")
    block = rest[: int(length)]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != sha1_base32(block):
        raise Damaged("block digest differs")
    kind, payload, n = fields.get("warc-type"), block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        n = len(payload)
        if kind == "revisit":
            n = int(_fields(http).get("content-length", 0))
    known = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return {
        "record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>"), "uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload_bytes": n,
        "payload_digest": known if kind == "revisit" else sha1_base32(payload), "payload": None if kind == "revisit" else payload,
    }


def salvage(file: pa.NativeFile, size: int) -> Iterator[dict]:
    """Every record that can be read in a file of ``size`` bytes, and a row with ``damage`` for every range of bytes that can't.

    After a failed check the search goes on one byte later, so no valid record behind it is lost.
    """
    source = _Bytes(file, size)
    gap, reason = None, ""
    while source.at_least(1):
        try:
            if source.at_least(3) and source.held.startswith(_GZIP):
                data, size = _member(source)
            elif source.at_least(10) and _VERSION.match(source.held):
                data, size = _plain(source)
            else:
                raise Damaged("neither a gzip member nor a version line")
            record = parse_record(data)
        except Damaged as e:
            if gap is None:
                gap, reason = source.start, str(e)
            _skip(source)
            continue
        if gap is not None:
            yield {"offset": gap, "size": source.start - gap, "damage": reason}
            gap = None
        yield {"offset": source.start, "size": size} | record
        source.drop(size)
    if gap is not None:
        yield {"offset": gap, "size": source.start - gap, "damage": reason}


def _skip(source: _Bytes) -> None:
    """Drop bytes up to the next place where a member or record may begin."""
    source.drop(1)
    while True:
        marks = [i for i in (source.held.find(_GZIP), source.held.find(b"WARC/1.")) if i >= 0]
        if marks:
            return source.drop(min(marks))
        source.drop(max(0, len(source.held) - 6))
        if not source.more():
            return source.drop(len(source.held))


def read_archives(files: DataFrame) -> DataFrame:
    """The records and gaps (``damage`` says why) of the archives in column ``file``, one task per archive at most.

    Gaps are logged by the task that finds them.  An empty file has no rows; a missing one fails.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (u for b in batches for u in b.column("file").to_pylist()):
            system, path = FileSystem.from_uri(uri)
            info = system.get_file_info(path)
            if info.type != FileType.File:
                raise FileNotFoundError(uri)
            rows, held = [], 0
            with system.open_input_stream(path, compression=None) as file:
                for row in salvage(file, info.size):
                    if "damage" in row:
                        log.warning("%s: %d bytes at %d set aside: %s", uri, row["size"], row["offset"], row["damage"])
                    rows.append(row | {"file": uri})
                    held += len(row.get("payload") or b"")
                    if held > 8 * CHUNK or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file").repartition(n, "file").mapInArrow(read, RECORDS)
