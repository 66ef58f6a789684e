"""Web archives (WARC 1.1) written in shards, deterministically, and read back.

Records are range-partitioned and sorted by page id and payload digest.  Each task writes its
range as gzip members, one per record, and starts a new file when the current
one has reached its compressed size.  Digests and lengths are computed from
the payload, so headers never come from the input.  A file is written under a
temporary name and renamed when whole; the manifest, written last, lists the
files that count.  A task that runs again replaces its files with equal ones.

Of records with equal payloads, the one with the largest page id is stored in
full as ``response``; the others become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.session import shared_dir

ROLL_BYTES = 64 << 20
_EPOCH = "1970-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
               "refers_to long, url string, payload binary")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit has the digest and length of its payload but not the payload."""
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", _EPOCH),
               ("WARC-Target-URI", " ".join((url or "").split())),
               ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}"), ("X-Payload-Length", len(payload)),
               ("Content-Type", "text/html; charset=utf-8")]
    body = payload
    if refers_to is not None:
        headers += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
        body = b""
    headers.append(("Content-Length", len(body)))
    head = "".join(f"{k}: {v}\r\n" for k, v in headers)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


class _Rolling:
    """Writes gzip members to files of a bounded compressed size."""

    def __init__(self, folder: str, shard: int, roll_bytes: int):
        self._store, self._root = fs.FileSystem.from_uri(folder)
        self._shard, self._roll, self._part = shard, roll_bytes, 0
        self._out = None

    def write(self, member: bytes) -> dict | None:
        if self._out is None:
            self._name = f"pages-{self._shard:06d}-{self._part:05d}.warc.gz"
            self._temporary = f"{self._root}/.{self._name}.{uuid.uuid4().hex}"
            self._out, self._size, self._records = self._store.open_output_stream(self._temporary, compression=None), 0, 0
            self._part += 1
        self._out.write(member)
        self._size += len(member)
        self._records += 1
        return self.close() if self._size >= self._roll else None

    def close(self) -> dict | None:
        if self._out is None:
            return None
        self._out.close()
        self._out = None
        self._store.move(self._temporary, f"{self._root}/{self._name}")
        return {"file": self._name, "records": self._records, "bytes": self._size}


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """page_id, digest and refers_to of the payloads that another, later page holds as well."""
    digests = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("n"))
    last = digests.where(F.col("n") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"), F.count("*").alias("copies"))
    shared = last.where("copies > 1 and refers_to is not null").drop("copies", "first")
    return (digests.where(F.col("n") >= min_bytes).join(shared, "digest")
            .where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, min_bytes: int = 0) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) to a new ``folder``; returns the manifest.

    A null html is an empty payload.  A row without page_id is written as a
    response that nothing refers to.  Rows that repeat a page id are all
    written, each judged by its own payload; those that share the largest id
    of a payload are all responses.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    empty = F.lit(None)
    # A payload's verdict sorts before its rows, so one range shuffle brings both together.
    verdicts = mark_revisits(pages, min_bytes).select("page_id", "digest", "refers_to", empty.cast("string").alias("url"),
                                                      empty.cast("binary").alias("payload"))
    rows = (verdicts.unionByName(pages.select("page_id", F.sha1("payload").alias("digest"),
                                              empty.cast("long").alias("refers_to"), "url", "payload"))
            .repartitionByRange("page_id", "digest")
            .sortWithinPartitions("page_id", "digest", F.col("payload").isNotNull(), "url"))

    def run(batches) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        out, files, verdict = _Rolling(folder, TaskContext.get().partitionId(), roll_bytes), [], (None, None, None)
        for batch in batches:
            for row in zip(*[c if name == "payload" else c.to_pylist()
                             for name, c in zip(batch.schema.names, batch.columns)]):
                page_id, digest, refers_to, url, payload = row
                payload = payload.as_py()
                if payload is None:
                    verdict = (page_id, digest, refers_to)
                    continue
                target = verdict[2] if page_id is not None and (page_id, digest) == verdict[:2] else None
                member = gzip.compress(record(page_id, url, payload, target), compresslevel=6, mtime=0)
                files.append(out.write(member))
        files.append(out.close())
        yield pa.RecordBatch.from_pylist([f for f in files if f], schema=pa.schema(
            [("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    rows.mapInArrow(run, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def members(stream) -> Iterator[bytes]:
    """The records of an archive, unpacked one gzip member at a time."""
    unpack, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts = zlib.decompressobj(31), []
    if any(parts):
        raise EOFError("the archive ends inside a record")


def parse(raw: bytes) -> dict:
    """A record's fields; a stored payload is checked against its digest."""
    stream = BytesIO(raw)
    if stream.readline() != b"WARC/1.1\r\n":
        raise ValueError("not a WARC 1.1 record")
    head = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
    body = stream.read(int(head["Content-Length"]))
    digest, revisit = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "revisit"
    if not revisit and base32_sha1(body) != digest:
        raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(v) if (v := head[name][len("<urn:page:"):-1]) else None
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": int(head["X-Payload-Length"]),
            "payload_digest": digest, "record_type": head["WARC-Type"],
            "refers_to": number("WARC-Refers-To") if revisit else None,
            "url": head["WARC-Target-URI"], "payload": None if revisit else body}


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """All records of the archives that a manifest lists; revisits have a null payload."""
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip([f.split()[0] for f in PAGE_SCHEMA.split(", ")], types)))

    def run(batches) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows, size = [], 0
                    for raw in members(stream):
                        rows.append(parse(raw))
                        size += len(raw)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    spread = manifest.select("file").repartition(manifest.sparkSession.sparkContext.defaultParallelism, "file")
    return spread.mapInArrow(run, PAGE_SCHEMA)


def archive_corpus(spark: SparkSession, tables_dir: str, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Writes the whole ``pages`` table of a folder to new archives and reads them back."""
    folder = f"{shared_dir(spark)}/web-archives/{uuid.uuid4().hex}"
    folder = folder if "://" in folder else folder.replace("file:", "", 1)
    folder = folder if "://" in folder else f"file://{folder}"
    manifest = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder, roll_bytes)
    return read_archives(manifest, folder).drop("payload")
