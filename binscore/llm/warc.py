"""WARC archives written and read as chunks, so that no task holds a whole payload.

A payload travels as rows of one chunk each. Writing appends them to the task's
archive; reading yields them again, with the SHA-1 of the payload so far carried from
chunk to chunk. Payloads that equal an earlier one become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
#: A reading task gets a stretch of an archive of about this size.
STRETCH_BYTES = 32 << 20

_VERSION = b"WARC/1.1\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SEGMENTS = "path string, start long, end long"
_CHUNKS = "page_id long, record_type string, refers_to long, payload_bytes long, chunk int, data binary, payload_digest string"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _head(page: int, first: int, url: str | None, size: int, digest: str, date: str) -> bytes:
    """The WARC and HTTP headers of a page's record, up to its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = page != first
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="/:?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": _REVISIT}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(http) + (0 if revisit else size))}
    return _VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http


def _writer(folder: str, date: str):
    """For mapInArrow over a record's chunks in order: write them, yield stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        path = f"{root}/{uuid.uuid4().hex}.warc"  # an attempt that is lost leaves a file that nobody lists
        stretches, begun, at, out = [], 0, 0, None
        for batch in batches:
            out = out or files.open_output_stream(path)
            for page, first, url, size, sha1, chunk, data in zip(*(c.to_pylist() for c in batch.columns)):
                if chunk == 0:
                    if at - begun >= STRETCH_BYTES:
                        stretches.append((begun, at))
                        begun = at
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    head = _head(page, first, url, size, digest, date)
                    out.write(head)
                    at += len(head)
                    left = size if page == first else 0
                out.write(data)
                left -= len(data)
                at += len(data)
                if not left:
                    out.write(b"\r\n\r\n")
                    at += 4
        if out:
            out.close()
            stretches.append((begun, at))
            starts, ends = zip(*stretches)
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(starts)), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=["path", "start", "end"])

    return run


def write_warc(pages: DataFrame, folder: str, date: str, least_bytes: int = 0, key: str = "page_id", payload: str = "html", url: str | None = "url") -> DataFrame:
    """Write a record for each page below ``folder``; return the written table of archives.

    Among equal payloads of at least ``least_bytes`` the smallest key gets the response
    record and the others revisit it. Keys are unique integers. A null payload is empty.
    ``folder`` must be new and shared by all executors. The table, stored in its folder
    ``archives``, lists stretches of archives that begin and end with a record; archives
    that it doesn't list come from lost tasks and don't count.
    """
    spark = pages.sparkSession
    files, root = _open(folder)
    files.create_dir(f"{root}/data", recursive=True)
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).cast("long").alias("page"), (F.col(url) if url else F.lit(None)).cast("string").alias("url"), body.alias("body"))
    rows = rows.withColumns({"size": F.octet_length("body").cast("long"), "sha1": F.sha1("body")})
    firsts = rows.filter(F.col("size") >= least_bytes).groupBy("sha1", "size").agg(F.min("page").alias("first"))
    typed = rows.join(firsts.hint("shuffle_hash"), ["sha1", "size"], "left").withColumn("first", F.coalesce("first", "page"))
    own = F.when(F.col("page") == F.col("first"), F.col("size")).otherwise(0)
    chunk = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(own / CHUNK_BYTES) - 1, F.lit(0)).cast("int")))
    chunks = typed.select("page", "first", "url", "size", "sha1", chunk.alias("chunk"), "body")
    cut = F.when(F.col("page") == F.col("first"), F.substring("body", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))).otherwise(F.lit(b""))
    written = chunks.select("page", "first", "url", "size", "sha1", "chunk", cut.alias("data")).mapInArrow(_writer(f"{folder}/data", date), _SEGMENTS)
    written.write.parquet(f"{folder}/archives")
    return spark.read.parquet(f"{folder}/archives")


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the empty one."""
    out = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def _page(record_id: str | None) -> int | None:
    return int(record_id.strip("<>").rpartition(":")[2]) if record_id else None


def read_stretch(stream: io.BufferedReader, start: int, end: int) -> Iterator[tuple]:
    """The chunks of all records between two positions, as in :func:`read_warc`."""
    stream.seek(start)
    while stream.tell() < end:
        if stream.readline() != _VERSION:
            raise ValueError(f"no WARC record at {stream.tell()}")
        fields = _fields(stream)
        block = stream.tell() + int(fields["content-length"])
        stream.readline()
        size = int(_fields(stream)["content-length"])
        told, digest = fields["warc-payload-digest"].removeprefix("sha1:"), hashlib.sha1()
        record = (_page(fields["warc-record-id"]), fields["warc-type"], _page(fields.get("warc-refers-to")), size)
        if fields["warc-type"] == "revisit":
            yield *record, 0, b"", told
        else:
            chunk = 0
            while (left := block - stream.tell()) or not chunk:
                data = stream.read(min(left, CHUNK_BYTES))
                if len(data) < min(left, CHUNK_BYTES):
                    raise ValueError(f"record {record[0]} ends early")
                digest.update(data)
                so_far = base64.b32encode(digest.digest()).decode()
                if left == len(data) and so_far != told:
                    raise ValueError(f"the payload of record {record[0]} doesn't match its digest")
                yield *record, chunk, data, so_far
                chunk += 1
        stream.seek(block + 4)


def _reader(folder: str, with_data: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _open(folder)
        names = ["page_id", "record_type", "refers_to", "payload_bytes", "chunk", "data", "payload_digest"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.string()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held = [], 0
                with io.BufferedReader(files.open_input_file(path), 1 << 16) as stream:
                    for row in read_stretch(stream, start, end):
                        rows.append(row if with_data else (*row[:5], None, row[6]))
                        held += len(row[5]) if with_data else 0
                        if len(rows) >= 5000 or held >= 4 * CHUNK_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return run


def read_warc(spark: SparkSession, folder: str, with_data: bool = True) -> DataFrame:
    """The records below ``folder`` in chunks: one row for each record and chunk number.

    Columns: page_id, record_type, refers_to (the page whose payload a revisit
    repeats), payload_bytes (of the whole payload), chunk, data and payload_digest
    (base32 SHA-1 of the payload up to and with this chunk). A revisit or an empty
    payload has one empty chunk. Payloads are checked against their digests.
    ``with_data=False`` leaves ``data`` null but still reads all of it.
    """
    archives = spark.read.parquet(f"{folder}/archives")
    spread = archives.repartition(max(1, archives.count()), F.xxhash64("path", "start"))
    return spread.mapInArrow(_reader(f"{folder}/data", with_data), _CHUNKS)
