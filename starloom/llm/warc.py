"""WARC archives: a writer with revisit records, and a reader that splits archives by byte range.

Every record is its own gzip member.  The reader needs no index: each task
takes a byte range, looks for gzip's magic bytes, accepts a candidate only if
it inflates to a WARC header, and reads the records that start in its range,
also where they end behind it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.folders import new_folder
from starloom.session import materialize

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
ARCHIVE_BYTES = 256 << 20
SPLIT_BYTES = 16 << 20
MOST_TASKS = 50_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:x-page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\r\n]+", " ", url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages whose payload another page has too: (page_id, refers_to), the latter the largest such page_id.

    Payloads under ``least_bytes`` are never revisits, nor are rows without a
    page_id.  Only digests are compared and moved, and only repeated ones joined.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digests = (pages.where(F.col("page_id").isNotNull() & (F.octet_length(payload) >= least_bytes))
               .select("page_id", F.sha1(payload).alias("digest")))
    last = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_first"))
            .where("_first < refers_to").drop("_first"))
    return (digests.join(last, "digest").where("page_id < refers_to")
            .groupBy("page_id").agg(F.max("refers_to").alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files under ``folder``; return the list of files (path, bytes).

    A null html is an empty payload.  Further columns are not stored.  Every
    task attempt writes files of its own and only files of successful attempts
    get into the list, so lost executors leave no doubled records.  ``folder``
    is a place all executors reach.
    """
    revisits = materialize(find_revisits(pages, least_bytes), "warc-revisits")
    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, out, size = "", None, 0
        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    out, size = store.open_output_stream(path, compression=None), 0
                page_id, url, html, refers_to = row
                size += out.write(record(page_id, url, (html or "").encode(), refers_to, date))
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    return materialize(rows.mapInArrow(run, "path string, bytes long"), "warc-files")


def _inflate(file: BinaryIO, at: int, data: bytes) -> tuple[bytes, int] | None:
    """The member at offset ``at``, and where it ends; None if no WARC record starts there.

    ``data`` is what has been read of the file from ``at`` on.
    """
    inflater, found, end = zlib.decompressobj(31), [], at
    try:
        while not inflater.eof:
            if not data:
                return None
            found.append(inflater.decompress(data))
            end += len(data)
            if len(found) == 1 and not found[0].startswith(b"WARC/"[:len(found[0])]):
                return None
            if not inflater.eof:
                file.seek(end)
                data = file.read(BLOCK)
    except zlib.error:
        return None
    whole = b"".join(found)
    return (whole, end - len(inflater.unused_data)) if whole.startswith(b"WARC/") else None


def read_range(file: BinaryIO, start: int, stop: int) -> Iterator[bytes]:
    """The inflated records that start in bytes ``start`` to ``stop - 1``."""
    at, data = start, b""
    while at < stop:
        if len(data) < len(MAGIC):
            file.seek(at)
            data = file.read(BLOCK)
            if len(data) < len(MAGIC):
                return
        hit = data.find(MAGIC)
        if hit < 0:
            at, data = at + len(data) - len(MAGIC) + 1, b""
            continue
        at, data = at + hit, data[hit:]
        if at >= stop:
            return
        member = _inflate(file, at, data)
        if member is None:
            at, data = at + 1, data[1:]
        else:
            yield member[0]
            data = data[member[1] - at:]
            at = member[1]


def parse_record(whole: bytes) -> tuple:
    """A record's fields in the order of ``RECORDS``."""
    head, _, block = whole.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    kind = headers["WARC-Type"]
    if kind == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(f"damaged payload of {headers['WARC-Record-ID']}")
    else:
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest, payload = headers["WARC-Payload-Digest"].removeprefix("sha1:"), None
    return (_page_id(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), kind, size, digest,
            _page_id(headers.get("WARC-Refers-To")), payload)


def read_archives(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """Read the records of the listed files (path, bytes) of the file system that ``folder`` is in.

    Files are cut into ranges of ``split_bytes``, spread over the cluster.
    Revisit records have no payload; their size and digest are those of the
    page they refer to.  Without ``payloads`` that column is null everywhere.
    """
    steps = F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))
    ranges = files.where("bytes > 0").select("path", F.explode(steps).alias("start"))
    names = [part.split()[0] for part in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for whole in read_range(file, start, start + split_bytes):
                        row = parse_record(whole)
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(row[-1] or b"") if payloads else 100
                        if held > 4 * BLOCK:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    # A fixed number of tasks: going by the size of this short list, all ranges would fall to one.
    tasks = min(max(1, ranges.count()), MOST_TASKS)
    return ranges.repartition(tasks).mapInArrow(run, RECORDS)


def run_page_archives(spark, data_root: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back and report every record."""
    folder = new_folder(spark, "warc")
    files = write_archives(spark.read.parquet(f"{data_root}/pages.parquet"), folder)
    return read_archives(files, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
