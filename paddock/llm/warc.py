"""Web archives with a two-level capture index.

Pages become WARC records, one compressed member each, in archive files on the
shared storage.  Captures are sorted by their URL with the host reversed and
packed into compressed blocks; each index file ends with a sparse directory of
its blocks' first keys.  A lookup searches the files' first keys, then the
directory, reads one block, and reads just the record's range of its archive.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import new_folder, spark_type, stored, struct_array, table, text_function

#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED_BYTES = 100

#: Captures in a compressed block of the index.
BLOCK_CAPTURES = 1000

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = pa.struct([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
RECORD = pa.struct([("page", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary())])


def url_key(url: str | None) -> str:
    """A URL with its host's parts reversed, so that a site's captures sort together.

    The scheme, the fragment and a leading ``www`` are dropped and white space
    is escaped.  What can't be parsed stays as it is.
    """
    url = quote((url or "").strip(), safe="!#$%&'()*+,/:;=?@[]~|{}^\"<>`\\")
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    if not host:
        return url
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def capture_key(url: str | None, page: str | None) -> str:
    """The URL key followed by the page's id, which tells captures of one URL apart."""
    return f"{url_key(url)} {page or '-'}"


def page_uri(page: str | None) -> str:
    return f"<urn:page:{quote(page or '')}>"


def record_bytes(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                 revisit: bool, date: str) -> bytes:
    """A compressed WARC record; a revisit has the page's HTTP header but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", page_uri(page)),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"\s", lambda m: quote(m[0]), url or "")),
        *([("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", page_uri(refers_to))] if revisit else []),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    return gzip.compress(b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(raw: bytes) -> dict:
    """The fields of RECORD from one compressed record; raises ValueError if its payload was altered."""
    data = gzip.decompress(raw)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    page = lambda name: _unquoted(fields[name]) if name in fields else None
    return {"page": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": digest, "payload": None if revisit else payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1])}


def _unquoted(uri: str) -> str | None:
    return unquote(uri.removeprefix("<urn:page:").removesuffix(">")) or None


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _batch(kind: pa.StructType, rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(struct_array(kind, {f.name: [r[f.name] for r in rows] for f in kind}).flatten(),
                                      schema=pa.schema(list(kind)))


def _ddl(kind: pa.StructType) -> str:
    return ", ".join(f"`{f.name}` {spark_type(f.type)}" for f in kind)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` and return the captures: key, file, offset and length.

    ``pages`` has ``page_id``, ``url`` and ``html``, whose UTF-8 bytes are the
    payload.  Of equal payloads of LEAST_SHARED_BYTES or more, the smallest
    page_id (null last) has the payload and the others refer to it; rows that
    repeat that id keep theirs.  Each task writes one file under a name of its
    own, and only the files of tasks that ended well appear in the captures.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    shared = pages.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
    shared = stored(shared.select("page_id", "digest"), "payloads")
    firsts = shared.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    firsts = stored(firsts.where("copies > 1").select("digest", "first"), "first-payloads")
    again = shared.join(firsts, "digest").where("page_id IS DISTINCT FROM first")
    again = stored(again.distinct(), "revisits").withColumnsRenamed({"page_id": "again_id", "digest": "again"})
    same = F.col("page_id").eqNullSafe(F.col("again_id")) & (F.col("digest") == F.col("again"))
    records = pages.join(again, same, "left").select(
        F.col("page_id").cast("string").alias("page"), "url", "payload", "digest",
        F.col("first").cast("string").alias("refers_to"), F.col("again").isNotNull().alias("revisit"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        storage.create_dir(path, recursive=True)
        file, at, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                captures = []
                for row in batch.to_pylist():
                    out = out or storage.open_output_stream(f"{path}/{file}", compression=None)
                    raw = record_bytes(**row, date=date)
                    out.write(raw)
                    captures.append({"key": capture_key(row["url"], row["page"]), "file": file, "offset": at,
                                     "length": len(raw)})
                    at += len(raw)
                yield _batch(CAPTURE, captures)
        finally:
            if out:
                out.close()

    return stored(records.mapInArrow(write, _ddl(CAPTURE)), "captures")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the sorted captures as index files; returns each file's first key and name, in order.

    There are at most as many files as shuffle partitions.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        storage.create_dir(path, recursive=True)
        file, at, directory = f"index-{uuid.uuid4().hex}.cdx.z", 0, []
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        with storage.open_output_stream(f"{path}/{file}", compression=None) as out:
            for block in batched(chain([first], rows), BLOCK_CAPTURES):
                lines = (f"{row['key']}\t{row['file']}\t{row['offset']}\t{row['length']}" for row in block)
                raw = zlib.compress("\n".join(lines).encode())
                out.write(raw)
                directory.append([block[0]["key"], at, len(raw)])
                at += len(raw)
            raw = zlib.compress(json.dumps(directory).encode())
            out.write(raw + len(raw).to_bytes(8, "big"))
        yield pa.RecordBatch.from_pydict({"first": [first["key"]], "file": [file]})

    sorted_captures = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    files = stored(sorted_captures.mapInArrow(write, "first string, file string"), "index-files")
    return sorted((r.first_key, r.file) for r in files.select(F.col("first").alias("first_key"), "file").collect())


class CaptureIndex:
    """Finds captures by key in the files that ``write_index`` has written.

    Keeps the last file's directory and the last block, so lookups in the order
    of the keys read each of them once.
    """

    def __init__(self, folder: str, files: list[tuple[str, str]]):
        self.storage, self.path = _storage(folder)
        self.firsts, self.files = [f[0] for f in files], [f[1] for f in files]
        self.file = self.block = None

    def _open(self, file: str) -> None:
        if self.file != file:
            self.file, self.source = file, self.storage.open_input_file(f"{self.path}/{file}")
            end = self.source.size()
            size = int.from_bytes(self.source.read_at(8, end - 8), "big")
            self.directory = json.loads(zlib.decompress(self.source.read_at(size, end - 8 - size)))
            self.keys = [entry[0] for entry in self.directory]

    def _read(self, entry: list) -> None:
        if self.block != (self.file, entry[1]):
            self.block = self.file, entry[1]
            lines = zlib.decompress(self.source.read_at(entry[2], entry[1])).decode().split("\n")
            self.lines = [line.split("\t") for line in lines]
            self.line_keys = [line[0] for line in self.lines]

    def find(self, key: str) -> Iterator[dict]:
        """Every capture with this key; they may run on into the next block or file."""
        for f in range(max(0, bisect_left(self.firsts, key) - 1), len(self.files)):
            if self.firsts[f] > key:
                return
            self._open(self.files[f])
            for b in range(max(0, bisect_left(self.keys, key) - 1), len(self.keys)):
                if self.keys[b] > key:
                    return
                self._read(self.directory[b])
                for i in range(bisect_left(self.line_keys, key), len(self.lines)):
                    if self.line_keys[i] != key:
                        return
                    _, file, offset, length = self.lines[i]
                    yield {"key": key, "file": file, "offset": int(offset), "length": int(length)}


def look_up(keys: DataFrame, folder: str, files: list[tuple[str, str]]) -> DataFrame:
    """The captures of every distinct value of the column ``key``.

    Keys are sorted over the tasks, so that each reads a stretch of the index.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, files)
        for batch in batches:
            yield _batch(CAPTURE, [c for key in batch.column(0).to_pylist() for c in index.find(key)])

    keys = keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key")
    return keys.mapInArrow(find, _ddl(CAPTURE))


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The fields of RECORD for every capture, read by its range; tasks go through archives in order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        name = source = None
        for batch in batches:
            rows = batch.to_pylist()
            for i in range(0, len(rows), 256):
                records = []
                for row in rows[i:i + 256]:
                    if row["file"] != name:
                        name, source = row["file"], storage.open_input_file(f"{path}/{row['file']}")
                    records.append(parse_record(source.read_at(row["length"], row["offset"])))
                yield _batch(RECORD, records)

    captures = captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return captures.mapInArrow(read, _ddl(RECORD))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, look every one up in the index and describe the record that is read back."""
    pages = table(spark, base_dir, "pages").select("page_id", "url", "html")
    folder = new_folder(spark, "archives")
    files = write_index(write_archives(pages, folder), folder)
    keys = text_function(lambda: lambda rows: pa.array([capture_key(r["url"], r["page"]) for r in rows], pa.string()),
                         pa.string())
    wanted = pages.select(keys(F.struct("url", F.col("page_id").cast("string").alias("page"))).alias("key"))
    kind = pages.schema["page_id"].dataType
    return read_records(look_up(wanted, folder, files), folder).select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url")
