"""Write web pages to WARC files and read such files by byte ranges.

Writing: each record is a gzip member of its own. Of records with equal
payloads the one with the largest id is stored as a response; the others
become revisits that refer to it.

Reading: archives are cut into byte ranges, one for each task to scan. A task
searches its range for the gzip magic, validates each candidate by decoding
its first bytes to a WARC header, and owns the records that start inside its
range, reading past its end where the last one does.

Files are opened through pyarrow's file systems, so paths may be local, shared
or in an object store. A task writes under a name of its own attempt; only
files that the successful attempts report are read, so a lost executor or a
repeated task leaves nothing behind that counts.

Defined results: a null page text is an empty payload; rows that repeat the
largest id of a payload are all responses; a null id is smaller than any
other; an empty table writes no file; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.llm.text import cut_lineage, setting

MAGIC = b"\x1f\x8b\x08"
RECORD_ID = "urn:page:"
BATCH_BYTES = 4 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member: a response with its payload, or a
    revisit that keeps only the HTTP header and names the response."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
             f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, html and `refers_to`: the page that holds the payload of a
    revisit, null for responses. Payloads under `least_bytes` are all stored."""
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).alias("html")) \
        .withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Only payloads that occur twice are looked up: the groups add up before the shuffle.
    repeated = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").select("digest", "holder")
    return rows.join(repeated, "digest", "left") \
        .select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
                .alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (page_id, url, html, refers_to) as WARC files under
    `folder`, one for each task; returns their paths and sizes."""
    def run(batches):
        path = f"{folder}/{uuid4().hex}.warc.gz"
        out, size = None, 0
        for b in batches:
            for page_id, url, html, refers_to in zip(*(b.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    system, inner = _open(path)
                    system.create_dir(inner.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(inner, compression=None)
                data = record(page_id.as_py(), url.as_py(), html.as_py().encode("utf-8", "replace"), refers_to.as_py())
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": pa.array([size], pa.int64())})

    # Whole pages go to Python in batches of a few megabytes, however long they are.
    with setting(pages.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)):
        return cut_lineage(pages.mapInArrow(run, "path string, size long"))


def _members(path: str, start: int, end: int, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The decoded records of an archive that start in bytes `start` to `end`."""
    system, inner = _open(path)
    with system.open_input_file(inner) as f:
        at, end = start, min(end, f.size())
        while at < end:
            length, data = _decode(f, at, chunk)
            if length:  # the next record follows at once
                yield data
                at += length
                continue
            at += 1
            while at < end:
                f.seek(at)
                window = f.read(chunk)
                found = window.find(MAGIC)
                if found >= 0:
                    at += found
                    break
                at += max(1, len(window) - len(MAGIC) + 1)


def _decode(f, at: int, chunk: int) -> tuple[int, bytes]:
    """Length and content of the record at `at`; length 0 if none starts there."""
    f.seek(at)
    unpack, out, read = zlib.decompressobj(31), bytearray(), 0
    try:
        while not unpack.eof:
            data = f.read(chunk if read else 1 << 14)
            if not data:
                return 0, b""
            read += len(data)
            out += unpack.decompress(data)
            if not out.startswith(b"WARC/") and len(out) >= 5:
                return 0, b""
    except zlib.error:
        return 0, b""
    return (read - len(unpack.unused_data), bytes(out)) if out.startswith(b"WARC/") else (0, b"")


def parse_record(data: bytes) -> dict:
    """Headers and payload of a decoded record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return {"headers": headers, "http": http.decode("latin-1"), "payload": payload}


def _page_id(value: str | None) -> int | None:
    m = re.fullmatch(rf"<{RECORD_ID}(-?\d+)>", value or "")
    return int(m[1]) if m else None


def read_archives(files: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """One row for each record of `files` (path, size): page_id, url,
    payload_bytes, payload_digest, record_type, refers_to and html (null for
    revisits). Sizes and digests of revisits are those of the full payload."""
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)),
                                                       F.lit(range_bytes).cast("long"))).alias("start")) \
        .withColumn("end", F.col("start") + range_bytes)

    def run(batches):
        for b in batches:
            for path, start, end in zip(*(b.column(c).to_pylist() for c in ("path", "start", "end"))):
                held, size = [], 0
                for data in _members(path, start, end):
                    r = parse_record(data)
                    h, stored = r["headers"], r["headers"]["WARC-Type"] == "response"
                    declared = re.search(r"(?im)^content-length: *(\d+)", r["http"])
                    held.append({
                        "page_id": _page_id(h["WARC-Record-ID"]), "url": unquote(h["WARC-Target-URI"]),
                        "payload_bytes": len(r["payload"]) if stored else int(declared[1]),
                        "payload_digest": payload_digest(r["payload"]) if stored
                        else h["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "record_type": h["WARC-Type"], "refers_to": _page_id(h.get("WARC-Refers-To")),
                        "html": r["payload"].decode("utf-8", "replace") if stored else None})
                    size += len(data)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, _RECORDS)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, _RECORDS)

    spread = files.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(max(spread, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
                              "path", "start") \
        .mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                         "refers_to long, html string")


_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("html", pa.string())])
