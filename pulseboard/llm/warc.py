"""Write web pages as WARC archives, and read any gzipped WARC files in parallel.

Archives hold one gzip member per record. Equal payloads are stored once: one
record is the response, the others refer to it as revisits.

The reader needs no index. It cuts the files into byte ranges; a task looks for
the gzip magic number in its range, decodes the first bytes found there, and
takes the place for a record only if they are a WARC header. A record belongs
to the range it starts in, and is read on past the end of it.
"""

from __future__ import annotations

import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.stored import stored
from pulseboard.session import storage_root

#: Payloads from this size on are stored once.
LEAST_SHARED_BYTES = 100
#: A new archive file begins after this many compressed bytes.
FILE_BYTES = 1 << 30
#: Bytes of an archive that one task scans.
RANGE_BYTES = 32 << 20
#: Decoded bytes that the reader hands on at once.
BATCH_BYTES = 8 << 20
#: Repeated payloads that are looked up by broadcast (about 100 bytes each); more are joined by shuffle.
BROADCAST_PAYLOADS = 200_000
#: Parts that a repeated payload's pages are dealt into for that shuffle.
SALTS = 32

_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/"
_BLOCK = 1 << 18
#: Compressed bytes that surely hold the first ones of a record.
_HEAD = 1 << 12
_RECORD = "<urn:x-record:%s>"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "record_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _file_system(path: str) -> tuple[FileSystem, str]:
    """The store that holds a Hadoop path, and the path in it."""
    if path.startswith("file:"):
        path = urllib.parse.unquote(path.removeprefix("file:"))
        path = "/" + path.lstrip("/")
    return FileSystem.from_uri(path)


def with_first_copy(pages: DataFrame) -> DataFrame:
    """Add ``digest`` (SHA-256 of ``payload``) and ``first``: the smallest id with the same payload, null if it is short or single.

    Payloads are not shuffled while the table of repeated digests is small.
    """
    keyed = pages.withColumn("digest", F.sha2("payload", 256))
    repeated = stored(
        keyed.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("record_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first"),
        "repeated-payloads",
    )
    if repeated.count() <= BROADCAST_PAYLOADS:
        return keyed.join(F.broadcast(repeated), "digest", "left")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    salt = F.pmod(F.xxhash64("record_id"), F.lit(SALTS)).cast("int")
    return keyed.withColumn("salt", salt).join(repeated.select("*", salts), ["digest", "salt"], "left").drop("salt")


def record_bytes(record_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record, not compressed; a revisit carries the page's headers without the page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_RECORD % ('' if record_id is None else record_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(urllib.parse.quote(c) if c <= " " or c == "\x7f" else c for c in url))
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_RECORD % refers_to}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _file_system(folder)
        out, name, size, records = None, "", 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size], "records": [records]})

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    # Every attempt writes files of its own; those of a lost one are never listed.
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = member.compress(record_bytes(*(v.as_py() for v in row), date)) + member.flush()
                out.write(data)
                size, records = size + len(data), records + 1
                if size >= FILE_BYTES:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    return run


def write_archives(pages: DataFrame, folder: str | None = None, date: datetime | None = None) -> DataFrame:
    """Write ``pages`` (record_id, url, payload) as archives; return their list (path, bytes, records).

    Of equal payloads of at least ``LEAST_SHARED_BYTES`` bytes the one with
    the smallest ``record_id`` is stored, the others refer to it; rows that
    share that id are all stored. A null payload is empty. A null id or url is
    left out of the header; control characters of a url are percent-encoded.
    Only files on the returned list count: a task that ran twice leaves one
    that is not. ``folder`` is a new folder below ``spark.checkpoint.dir``
    unless given, and every executor must reach it.
    """
    spark = pages.sparkSession
    folder = folder or f"{storage_root(spark)}/corpus/archives-{uuid.uuid4().hex}"
    store, base = _file_system(folder)
    store.create_dir(base)
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("record_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload")
    )
    first = F.when(~F.col("record_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    return stored(
        with_first_copy(rows)
        .select("record_id", "url", "payload", "digest", first)
        .mapInArrow(_write(folder, stamp), "path string, bytes long, records long"),
        "archive-list",
    )


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> tuple | None:
    """A row of ``RECORD_SCHEMA`` from one decoded member; None if it is neither a response nor a revisit."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    body = body[: int(fields.get("content-length", len(body)))]
    number = lambda name: int(n) if (n := fields.get(name, "").removesuffix(">").rpartition(":")[2]).lstrip("-").isdecimal() else None
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    http, _, payload = body.partition(b"\r\n\r\n")
    if kind == "revisit":
        size = _fields(http).get("content-length")
        return number("warc-record-id"), fields.get("warc-target-uri"), kind, number("warc-refers-to"), size and int(size), digest, None
    return number("warc-record-id"), fields.get("warc-target-uri"), kind, None, len(payload), hashlib.sha256(payload).hexdigest(), payload


def _member(source, at: int, data: bytes) -> tuple[bytes, int] | None:
    """(decoded member, its compressed length) if a whole WARC record starts at ``at``; ``data`` holds its first bytes."""
    source.seek(at + len(data))
    if len(data) < _HEAD:
        data += source.read(_BLOCK)
    member, fed = zlib.decompressobj(31), len(data)
    try:
        parts = [member.decompress(data, len(_VERSION))]
        if parts != [_VERSION]:
            return None
        parts.append(member.decompress(member.unconsumed_tail))
        while not member.eof:
            data = source.read(_BLOCK)
            if not data:
                return None
            fed += len(data)
            parts.append(member.decompress(data))
    except zlib.error:
        return None
    return b"".join(parts), fed - len(member.unused_data)


def records_in_range(source, start: int, end: int) -> Iterator[bytes]:
    """Decoded records whose first byte lies in ``start`` to ``end`` of a seekable gzipped file."""
    while start < end:
        source.seek(start)
        block = source.read(_BLOCK)
        starts = min(len(block) - len(_MAGIC) + 1, end - start)  # places of this block where a record may begin
        if starts <= 0:
            return
        done = 0
        while 0 <= (here := block.find(_MAGIC, done)) < starts:
            found = _member(source, start + here, block[here:])
            if found:
                yield found[0]
            done = here + (found[1] if found else 1)
        start += max(done, starts)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for path, start, end in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "end"))):
            store, name = _file_system(path)
            rows, size = [], 0
            with store.open_input_file(name) as source:
                for data in records_in_range(source, start, end):
                    if row := parse_record(data):
                        rows.append(row)
                        size += len(data)
                    if size >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)


def archive_list(spark: SparkSession, path: str) -> DataFrame:
    """(path, bytes) of all files that a path or pattern names, without reading them."""
    return spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("bytes"))


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The response and revisit records of gzipped archives (path, bytes), one row each.

    Records of other kinds are left out, as are files or members that are cut
    off or no WARC. ``payload_bytes`` and ``payload_digest`` of a revisit are
    those of the page it refers to; its ``payload`` is null. An empty list
    gives no rows. A record is held in memory whole.
    """
    begin = F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("start")
    ranges = archives.where("bytes > 0").select("path", "bytes", begin)
    ranges = ranges.select("path", F.col("start").cast("long"), F.least(F.col("start") + range_bytes, "bytes").alias("end"))
    tasks = archives.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0] or 1
    return ranges.repartition(int(tasks), "path", "start").mapInArrow(_read, RECORD_SCHEMA)
