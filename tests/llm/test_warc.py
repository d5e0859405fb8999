import gzip
import hashlib
import io
import os
from urllib.parse import urlparse

from vitrine.llm import warc


def _payloads():
    big = "<p>é</p>" * 400_000
    return [(5, big), (3, big), (9, "x" * 100), (8, "x" * 100), (7, "x" * 99), (6, "x" * 99), (1, ""), (2, None),
            (4, "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n" * 9), (None, "x" * 100), (10, "y" * 100), (10, "y" * 100)]


def test_round_trip_in_chunks(spark, scratch):
    pages = spark.createDataFrame(_payloads(), "page_id bigint, html string")
    archives = warc.write_archives(pages, "page_id", "html", folder=f"file://{scratch}/a", chunk_bytes=1000_003)
    chunks = warc.read_chunks(archives, chunk_bytes=700_001).collect()
    assert max(len(c.payload or b"") for c in chunks) <= 700_001
    want = {}
    for key, html in _payloads():
        want.setdefault(None if key is None else str(key), []).append((html or "").encode())
    bodies = {}
    for c in sorted((c for c in chunks if c.record_type == "response" and c.record_id != "10"), key=lambda c: (str(c.record_id), c.chunk_no)):
        bodies[c.record_id] = bodies.get(c.record_id, b"") + bytes(c.payload)
        assert c.digest_so_far == hashlib.sha256(bodies[c.record_id]).hexdigest()
    assert bodies == {k: v[0] for k, v in want.items() if k in ("3", "8", "7", "6", "1", "2", "4")}
    ends = {(c.record_id, c.record_type, c.refers_to): (c.bytes_so_far, c.digest_so_far) for c in chunks if c.last}
    assert {k for k in ends if k[1] == "revisit"} == {("5", "revisit", "3"), ("9", "revisit", "8"), (None, "revisit", "8")}
    for (key, _, _), (size, digest) in ends.items():
        assert (size, digest) == (len(want[key][0]), hashlib.sha256(want[key][0]).hexdigest())
    assert sum(c.last for c in chunks) == len(_payloads())  # rows repeated whole are both responses


def test_archives_are_plain_warc(spark, scratch):
    pages = spark.createDataFrame([(1, "hello")], "page_id bigint, html string")
    path = warc.write_archives(pages, "page_id", "html", folder=f"{scratch}/b").first().path
    with gzip.open(urlparse(path).path) as f:
        lines = f.read().split(b"\r\n")
    assert lines[0] == b"WARC/1.1" and lines[-3:] == [b"hello", b"", b""]
    assert os.path.dirname(urlparse(path).path) == f"{scratch}/b"


def test_empty_table_and_cut_archive(spark, scratch):
    none = spark.createDataFrame([], "page_id bigint, html string")
    assert warc.read_chunks(warc.write_archives(none, "page_id", "html", folder=f"{scratch}/c")).count() == 0
    cut = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:=1>\r\nContent-Length: 30\r\n\r\nHTTP/1.1 200 OK\r\n\r\nabc"
    try:
        list(warc.record_chunks(io.BytesIO(cut)))
    except EOFError:
        return
    raise AssertionError("a cut record must fail")
