"""WARC archives as chunked record tables.

Payloads are written and read as (record, chunk number) rows of bounded size.  The
reader carries a digest along the chunks, so neither side ever holds a large record
whole, and the last chunk of a record has the digest of all of it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import checkpoint_dir, write_and_read

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 28
MIN_REVISIT_BYTES = 100
BATCH_BYTES = 16 << 20
URN = "urn:record:"
DATE = "1970-01-01T00:00:00Z"

CHUNKS = ("record_id string, chunk_no bigint, payload binary, bytes_so_far bigint, digest_so_far string, last boolean, "
          "record_type string, refers_to string")


def record_uri(record_id: str | None) -> str:
    """A record's identifier as a URI; a missing one has no text after the colon."""
    return f"<{URN}{'' if record_id is None else '=' + quote(record_id, safe='')}>"


def record_id(uri: str | None) -> str | None:
    name = (uri or "").strip("<>").removeprefix(URN)
    return unquote(name[1:]) if name else None


def with_revisits(records: DataFrame, id_col: str, payload: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(id, payload binary, size, digest, refers_to): the record each copy refers to, null for firsts.

    Of equal payloads of at least ``min_bytes`` the smallest id is the first.  Records
    whose ids are all null are not told apart, so each is stored in full.
    """
    sized = records.select(F.col(id_col).alias("id"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    hashed = sized.select("id", "payload", F.octet_length("payload").cast("bigint").alias("size"),
                          F.sha2("payload", 256).alias("digest"))
    firsts = hashed.where(F.col("size") >= min_bytes).groupBy(F.col("digest").alias("same")).agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null").drop("n")
    firsts, _ = write_and_read(firsts)
    copy = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    return hashed.join(firsts, F.col("digest") == F.col("same"), "left").select(
        "id", "payload", "size", "digest", copy.alias("refers_to"))


def write_archives(records: DataFrame, id_col: str, payload: str, folder: str | None = None,
                   chunk_bytes: int = CHUNK_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes one WARC record per row and returns the archives as (path, records).

    Copies of an earlier payload become revisit records without a body.  Each task writes
    its own gzip archives under new names in a shared ``folder`` (by default in the
    checkpoint folder) and starts another once one is large enough.  Only archives of
    tasks that finished are listed, so retried tasks leave no doubles.
    """
    folder = folder or f"{checkpoint_dir(records.sparkSession).rstrip('/')}/warc-{uuid.uuid4().hex}"
    rows = with_revisits(records, id_col, payload)
    stored = F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(F.lit(0))
    last = F.greatest(F.ceil(stored / F.lit(chunk_bytes)) - 1, F.lit(0)).cast("int")
    numbered = rows.select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"))
    body = F.when(F.col("refers_to").isNull(), F.expr(f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})"))
    chunks = numbered.select(F.col("id").cast("string").alias("id"), "size", "digest",
                             F.col("refers_to").cast("string").alias("refers_to"), "chunk_no", body.alias("chunk"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[4] == 0 and (archive is None or archive.size >= archive_bytes):
                    if archive:
                        yield archive.close()
                    archive = Archive(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                archive.add(*row)
        if archive:
            yield archive.close()

    return write_and_read(chunks.mapInArrow(run, "path string, records bigint"))[0]


class Archive:
    """One archive being written: every record is a gzip member of its own."""

    def __init__(self, path: str):
        self.path, self.size, self.records, self.member = path, 0, 0, None
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(name, compression=None)

    def put(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def end_record(self) -> None:
        if self.member:
            self.put(self.member.compress(b"\r\n\r\n") + self.member.flush())

    def add(self, key: str | None, size: int, digest: str, refers_to: str | None, chunk_no: int,
            chunk: bytes | None) -> None:
        if chunk_no == 0:
            self.end_record()
            self.records += 1
            self.member = zlib.compressobj(4, zlib.DEFLATED, 31)
            http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
            length = len(http) + (size if refers_to is None else 0)
            kind = "WARC-Type: response\r\n" if refers_to is None else (
                "WARC-Type: revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                f"WARC-Refers-To: {record_uri(refers_to)}\r\n")
            self.put(self.member.compress((
                f"WARC/1.1\r\n{kind}WARC-Record-ID: {record_uri(key)}\r\nWARC-Date: {DATE}\r\n"
                f"WARC-Payload-Digest: sha256:{digest}\r\nContent-Type: application/http; msgtype=response\r\n"
                f"Content-Length: {length}\r\n\r\n{http}").encode()))
        self.put(self.member.compress(chunk or b""))

    def close(self) -> pa.RecordBatch:
        self.end_record()
        self.out.close()
        return pa.RecordBatch.from_pydict({"path": [self.path], "records": [self.records]})


def _headers(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header fields up to the blank line, names in lower case, and the bytes they took."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if line == b"\r\n":
            break
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def record_chunks(stream: io.BufferedIOBase, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The rows of the chunked record table for one decompressed archive."""
    while stream.readline():  # the version line
        head, _ = _headers(stream)
        http, skipped = _headers(stream)
        left, digest, done, number = int(head["content-length"]) - skipped, hashlib.sha256(), 0, 0
        kind, key, first = head["warc-type"], record_id(head["warc-record-id"]), record_id(head.get("warc-refers-to"))
        if kind == "revisit":
            yield (key, 0, None, int(http["content-length"]), head["warc-payload-digest"].partition(":")[2], True, kind, first)
        while kind != "revisit" and (left or number == 0):
            chunk = stream.read(min(left, chunk_bytes))
            if len(chunk) < min(left, chunk_bytes):
                raise EOFError(f"record {key} ends early")
            digest.update(chunk)
            left, done = left - len(chunk), done + len(chunk)
            yield (key, number, chunk, done, digest.hexdigest(), left == 0, kind, first)
            number += 1
        stream.read(4)  # the blank lines after a record


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of the archives in column ``path``.

    One row per chunk: record_id, chunk_no, payload, the bytes and SHA-256 digest up to and
    with it, whether it is the record's last, record_type and refers_to.  An empty payload
    is one empty chunk.  A revisit has no payload here; its size and digest are those of the
    payload it refers to, as its headers say.
    """
    schema = T.StructType.fromDDL(CHUNKS)
    kinds = pa.schema([(f.name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(),
                                 "boolean": pa.bool_()}[f.dataType.simpleString()]) for f in schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as plain:
                    rows, held = [], 0
                    for row in record_chunks(io.BufferedReader(plain, 1 << 16), chunk_bytes):
                        rows.append(row)
                        held += len(row[2] or b"") + 200
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(run, schema)
