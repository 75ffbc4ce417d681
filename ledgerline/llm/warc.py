"""Web archives: write pages as WARC files, normalise their compression, read them back.

Some crawlers compress a whole archive as one gzip stream, which can only be
read from the start.  ``normalise`` inflates such a file once, rewrites every
record as a gzip member of its own and writes an index of offsets beside it,
so that any record can then be read alone.

Pages with the same payload are stored once: the page with the largest id is a
``response`` record, the others are ``revisit`` records that refer to it and
keep only the HTTP header with the payload's length.

Archives lie on shared storage.  Each attempt of a task writes files of its own
name, and only those of finished tasks are listed, so a lost executor leaves no
half-written archive in the result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from io import BufferedReader, BytesIO
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.session import fresh_dir

#: Payload bytes after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file such as ``file:/data/x`` or ``s3://bucket/x``."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """A WARC record; ``original`` is the page that holds the same payload, if another does."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if original is None else b"")
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        head["WARC-Refers-To"] = f"<urn:page:{original}>"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an inflated archive."""
    while stream.readline():
        head = {}
        while (line := stream.readline().decode().rstrip("\r\n")) != "":
            name, _, value = line.partition(":")
            head[name] = value.strip()
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        yield head, block


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``(page_id, url, payload, original)`` rows as archives of one gzip stream each; return their paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = open_storage(folder)
        storage.create_dir(path)
        out, name, size = None, "", 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "original")), strict=True):
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = gzip.GzipFile("", "wb", 3, storage.open_output_stream(f"{path}/{name}", compression=None))
                page_id, url, payload, original = (x.as_py() for x in row)
                out.write(record(page_id, url, payload, original))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    _close(out)
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})
        if out is not None:
            _close(out)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return stage(pages.mapInArrow(run, "archive string"), "archives")


def _close(out: gzip.GzipFile) -> None:
    file = out.fileobj
    out.close()
    file.close()


def normalise(archive: str) -> str:
    """Rewrite an archive with one gzip member per record and an index beside it; return the new path.

    The index has a line per record with its offset and compressed length.
    """
    storage, path = open_storage(archive)
    tag = uuid.uuid4().hex
    to = path.removesuffix(".warc.gz") + f"-{tag}"
    offset = 0
    with (
        storage.open_input_stream(path, compression=None) as packed,
        BufferedReader(gzip.GzipFile(fileobj=packed), 1 << 20) as whole,
        storage.open_output_stream(f"{to}.warc.gz", compression=None) as members,
        storage.open_output_stream(f"{to}.idx", compression=None) as index,
    ):
        for head, block in read_records(whole):
            lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
            member = gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 3)
            members.write(member)
            index.write(f"{offset} {len(member)}\n".encode())
            offset += len(member)
    return archive.removesuffix(".warc.gz") + f"-{tag}.warc.gz"


def read_archive(archive: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of a normalised archive, each read by its place in the index."""
    storage, path = open_storage(archive)
    with (
        storage.open_input_stream(path.removesuffix(".warc.gz") + ".idx", compression=None) as index,
        storage.open_input_file(path) as members,
    ):
        for line in BufferedReader(index):
            offset, length = map(int, line.split())
            members.seek(offset)
            yield from read_records(BytesIO(gzip.decompress(members.read(length))))


def _page(urn: str | None) -> int | None:
    return int(urn[len("<urn:page:") : -1]) if urn and urn != "<urn:page:>" else None


def archived_pages(archives: DataFrame) -> DataFrame:
    """Normalise archives and return what their records say about each page.

    The payload of a response is checked against the digest in its header.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                yield pa.RecordBatch.from_pydict({"archive": [normalise(archive)]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for batch in batches for a in batch["archive"].to_pylist()):
            rows = []
            for head, block in read_archive(archive):
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                if head["WARC-Type"] == "response":
                    found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if found != digest:
                        raise ValueError(f"{archive}: payload of {head['WARC-Record-ID']} doesn't match its digest")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                rows.append((_page(head["WARC-Record-ID"]), size, digest, head["WARC-Type"], _page(head.get("WARC-Refers-To"))))
            for at in range(0, len(rows), 10_000):
                columns = zip(*rows[at : at + 10_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    spread = archives.repartition(max(1, archives.count()))
    ready = stage(spread.mapInArrow(members, "archive string"), "normalised-archives")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return ready.repartition(max(1, ready.count())).mapInArrow(read, schema)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(page_id, url, payload, original)``: the page to refer to, NULL for those stored in full.

    Payloads under ``min_bytes`` are always stored.  A NULL page counts as
    empty; pages without an id are stored in full.
    """
    stored = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    hashed = stored.withColumn("hash", F.sha2("payload", 256))
    last = hashed.filter(F.length("payload") >= min_bytes).groupBy("hash").agg(F.max("page_id").alias("last"))
    original = F.when(F.col("last") != F.col("page_id"), F.col("last"))
    return hashed.join(last, "hash", "left").select("page_id", "url", "payload", original.alias("original"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and return what the archives hold."""
    pages = mark_revisits(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return archived_pages(write_archives(pages, fresh_dir(spark, "warc")))
