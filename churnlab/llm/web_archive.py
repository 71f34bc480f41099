"""WARC archives of web pages with a two-level capture index.

Every page becomes one gzip member in an archive file. Of pages with the same payload only the one
with the smallest id stores it; the others are revisit records that refer to it. The index sorts
captures by reversed-host URL key and keeps them in compressed blocks; each index file ends with a
sparse directory of its blocks. A lookup searches the list of index files (one entry per partition),
then a directory, then a block by bisection, and reads just that block and the record's bytes.

Null payloads and URLs count as empty; a null id is written as an empty one. Rows that repeat both id
and payload of the stored page are stored again. A retried task writes new files; those of the failed
attempt stay behind unused.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.corpus import map_rows, read, saved, work_folder

BLOCK_LINES = 3000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
TRAILER = 20


def url_key(url: Column) -> Column:
    """Reversed host and path, so that pages of one domain sort together: ``com,example)/path``."""
    clean = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "_")
    host = F.regexp_extract(clean, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#:]*)", 1)
    rest = F.regexp_extract(clean, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*(.*)$", 1)
    return F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), rest)


def capture_key(url: Column, page_id: Column) -> Column:
    """URL key and padded id: unique per page, so captures of one URL spread over blocks."""
    return F.concat(url_key(url), F.lit(" "), F.lpad(F.coalesce(page_id.cast("string"), F.lit("")), 20, "0"))


def record(page_id: object, url: str | None, payload: bytes | None, size: int, sha1: str, source: object, date: str):
    """One WARC record; ``payload`` is None for a revisit of page ``source``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "urn:unknown")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if payload is not None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if payload is None:
        head += [f"WARC-Refers-To: <urn:page:{source}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one record. A response's size and digest come from its payload, not from its header."""
    head, block = data[:-4].split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block.split(b"\r\n\r\n", 1)
    found = {
        "page_id": fields["WARC-Record-ID"][len("<urn:page:") : -1],
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http.rsplit(b": ", 1)[1]),
        "payload": None,
        "refers_to": None,
    }
    if found["record_type"] == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest != found["payload_digest"]:
            raise ValueError(f"payload of page {found['page_id']} does not match its digest")
        found |= {"payload": payload, "payload_bytes": len(payload)}
    else:
        found["refers_to"] = fields["WARC-Refers-To"][len("<urn:page:") : -1]
    return found


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``; one row per record written.

    Payloads of fewer than ``least_bytes`` bytes are always stored.
    """
    rows = pages.select(
        "page_id",
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        capture_key(F.col("url"), F.col("page_id")).alias("key"),
    ).withColumn("sha1", F.sha1("payload"))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    stored = F.col("page_id").eqNullSafe(F.col("first_id"))
    small = F.octet_length("payload") < least_bytes
    rows = rows.join(first, "sha1").select(
        "key",
        "page_id",
        "url",
        "sha1",
        "first_id",
        F.octet_length("payload").alias("size"),
        F.when(stored | small, F.col("payload")).alias("payload"),
    )

    schema = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, at = None, 0
        for batch in batches:
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            lines = []
            for key, page_id, url, sha1, first_id, size, payload in zip(*[c.to_pylist() for c in batch.columns]):
                data = gzip.compress(record(page_id, url, payload, size, sha1, first_id, date), 1)
                out.write(data)
                lines.append((key, name, at, len(data)))
                at += len(data)
            if lines:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*lines), schema)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
        if out is not None:
            out.close()

    return saved(rows.mapInArrow(run, "key string, file string, offset long, length long"), "captures")


@dataclass
class CaptureIndex:
    """Where the archives and index files lie, and the first key of each index file in order."""

    folder: str
    first_keys: list[str]
    files: list[str]


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Write the captures as sorted index files of compressed blocks, each with its block directory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.index"
        out, at, directory, lines = None, 0, [], []

        def flush() -> None:
            nonlocal at
            data = zlib.compress("\n".join(lines).encode())
            out.write(data)
            directory.append((lines[0].split("\t")[0], at, len(data)))
            at += len(data)
            lines.clear()

        for batch in batches:
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                lines.append("\t".join(map(str, row)))
                if len(lines) == BLOCK_LINES:
                    flush()
        if out is not None:
            if lines:
                flush()
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + f"{len(data):0{TRAILER}d}".encode())
            out.close()
            yield pa.RecordBatch.from_pydict({"first_key": [directory[0][0]], "file": [name]})

    ordered = captures.select("key", "file", "offset", "length").repartitionByRange("key").sortWithinPartitions("key")
    shards = saved(ordered.mapInArrow(run, "first_key string, file string"), "index").collect()
    shards.sort()
    return CaptureIndex(folder, [s["first_key"] for s in shards], [s["file"] for s in shards])


class Reader:
    """Reads records by key within one task; keeps the last directory and block, as keys come in order."""

    def __init__(self, index: CaptureIndex):
        self.index = index
        self.store, self.path = fs.FileSystem.from_uri(index.folder)
        self.opened: dict[str, pa.NativeFile] = {}
        self.shard = self.block = None

    def _read(self, name: str, offset: int, length: int) -> bytes:
        if name not in self.opened:
            if len(self.opened) >= 256:
                self.opened.pop(next(iter(self.opened))).close()
            self.opened[name] = self.store.open_input_file(f"{self.path}/{name}")
        return self.opened[name].read_at(length, offset)

    def _directory(self, name: str) -> None:
        size = self.store.get_file_info(f"{self.path}/{name}").size
        length = int(self._read(name, size - TRAILER, TRAILER))
        self.blocks = json.loads(zlib.decompress(self._read(name, size - TRAILER - length, length)))
        self.firsts = [first for first, _, _ in self.blocks]
        self.shard = name

    def captures(self, key: str) -> Iterator[bytes]:
        """The records stored under ``key``. Equal keys may run on over blocks and index files."""
        shard = max(bisect_left(self.index.first_keys, key) - 1, 0)
        for name in self.index.files[shard:]:
            if name != self.shard:
                self._directory(name)
            for number in range(max(bisect_left(self.firsts, key) - 1, 0), len(self.blocks)):
                first, offset, length = self.blocks[number]
                if first > key:
                    return
                if self.block != (name, number):
                    block = zlib.decompress(self._read(name, offset, length)).decode()
                    self.lines = [line.split("\t") for line in block.split("\n")]
                    self.keys = [x[0] for x in self.lines]
                    self.block = name, number
                for _, file, at, size in self.lines[bisect_left(self.keys, key) : bisect_right(self.keys, key)]:
                    yield gzip.decompress(self._read(file, int(at), int(size)))


def fetch(keys: DataFrame, index: CaptureIndex, payloads: bool = True) -> DataFrame:
    """The records stored under each distinct ``key`` of ``keys``; sorted, so that blocks are read once."""

    def rows(columns: list[list]) -> Iterator[tuple]:
        reader = Reader(index)
        for key in columns[0]:
            for data in reader.captures(key):
                r = parse(data)
                page_id = int(r["page_id"]) if r["page_id"] else None
                refers_to = int(r["refers_to"]) if r["refers_to"] else None
                body = r["payload"] if payloads else None
                yield page_id, r["payload_bytes"], r["payload_digest"], r["record_type"], refers_to, body

    schema = (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )
    ordered = keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key")
    return map_rows(ordered, ["key"], schema, rows, batch=200 if payloads else 20_000)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the archives, and read every page's record back through the index."""
    pages = read(spark, data_dir, "pages")
    folder = work_folder(spark, "archive")
    index = build_index(write_archives(pages, folder, "2024-01-01T00:00:00Z"), folder)
    keys = pages.select(capture_key(F.col("url"), F.col("page_id")).alias("key"))
    return fetch(keys, index, payloads=False).drop("payload")
