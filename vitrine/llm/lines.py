"""Lines that many documents share, dropped from all but one of them.

An index of the distinct lines' hashes is cut into shards.  Each shard is a minimal
perfect hash, which gives every line a place of its own in plain arrays of fingerprints,
document counts and keepers: some 20 bytes a line, whatever the line's length.  Documents
look their lines up in these arrays.  Lines so common that one shard would be asked for
them by a large part of the corpus go into one small index that travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import write_and_read

MIN_LENGTH = 20
MIN_DOCS = 3
BLANKS = b" \t\n\x0b\x0c\r"
# Lines of all documents in a shard; bounds the memory of the task that builds or asks it.
SHARD_LINES = 500_000
# A line is common if it makes up more than one in this many of all rows, so there are
# never more common lines than this.
COMMON = 100_000
SLICE_ROWS = 512
INDEX = "levels array<bigint>, bits binary, prints binary, counts binary, keepers binary"


def line_key(line: bytes, min_length: int) -> bytes | None:
    """The line without outer ASCII white space and with a-z for A-Z; None if too short."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_length or (len(key) < 4 * min_length and len(key.decode("utf-8", "replace")) < min_length):
        return None
    return key


def key_hashes(lines: list[bytes], min_length: int) -> np.ndarray:
    """Signed 64-bit hash of each line's key; 0 for lines that are too short to count."""
    keys = (line_key(line, min_length) for line in lines)
    return np.fromiter((0 if k is None else xxhash.xxh64_intdigest(k) or 1 for k in keys),
                       np.uint64, len(lines)).view(np.int64)


def _spots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)


class LineIndex:
    """Arrays over a set of distinct hashes, addressed by a minimal perfect hash.

    Each level is a bit array twice as long as the number of hashes left; a hash that has
    a bit to itself stays there and the others go on to the next level.  The number of set
    bits before its own is a hash's place in the arrays.
    """

    def __init__(self, levels, bits, prints, counts, keepers):
        self.levels = list(levels)
        self.bits = np.frombuffer(bits, np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])
        self.prints, self.counts = np.frombuffer(prints, np.int64), np.frombuffer(counts, np.uint8)
        self.keepers = np.frombuffer(keepers, np.int64)

    @staticmethod
    def build(hashes: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> dict:
        """The stored form of an index over distinct ``hashes`` (columns of ``INDEX``)."""
        left, levels, bits = hashes.view(np.uint64), [], []
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            spots = _spots(left, len(levels), size)
            alone = np.bincount(spots, minlength=size) == 1
            levels.append(size)
            bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[spots]]
        whole = np.concatenate([*bits, np.zeros(0, np.uint64)]).tobytes()
        order = np.argsort(LineIndex(levels, whole, b"", b"", b"").places(hashes))
        return {"levels": levels, "bits": whole, "prints": hashes[order].tobytes(),
                "counts": np.minimum(counts[order], 255).astype(np.uint8).tobytes(), "keepers": keepers[order].tobytes()}

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's place in the arrays; -1, or any place, for hashes not indexed."""
        found, open_, first = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for level, size in enumerate(self.levels):
            at = _spots(hashes[open_].view(np.uint64), level, size) + np.uint64(first)
            word, bit = at >> np.uint64(6), at & np.uint64(63)
            held = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_[held]] = (self.before[word] + np.bitwise_count(below))[held]
            open_, first = open_[~held], first + size
        return found

    def surplus(self, hashes: np.ndarray, ids: np.ndarray, named: np.ndarray, min_docs: int) -> np.ndarray:
        """True where at least ``min_docs`` documents hold the line and another one than ``ids`` keeps it."""
        if not len(self.prints):
            return np.zeros(len(hashes), bool)
        at = self.places(hashes)
        return ((at >= 0) & (self.prints[at] == hashes) & (self.counts[at] >= min_docs)
                & ~(named & (self.keepers[at] == ids)))


def _id_arrays(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False)


def document_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """(id, text_key, line): the distinct line hashes of each row of (id, text_key, body)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                found = [np.unique(key_hashes((t or b"").split(b"\n"), min_length)) for t in part.column(2).to_pylist()]
                rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
                lines = np.concatenate(found)
                rows = pa.array(rows[lines != 0])
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows), part.column(1).take(rows),
                                                  pa.array(lines[lines != 0])], names=["id", "text_key", "line"])

    return docs.mapInArrow(run, "id bigint, text_key bigint, line bigint")


def _index(shard: pa.Table) -> dict:
    return LineIndex.build(*(shard.column(c).to_numpy() for c in ("line", "n", "keeper")))


def drop_shared_lines(docs: DataFrame, id_col: str, text: str, min_length: int = MIN_LENGTH, min_docs: int = MIN_DOCS,
                      shard_lines: int = SHARD_LINES, common: int = COMMON) -> DataFrame:
    """(id, n_lines, n_dropped, kept_text) of every row: its text without lines kept elsewhere.

    Lines are told apart by their text without outer white space, in lower case.  One of at
    least ``min_length`` characters that at least ``min_docs`` rows hold stays only in the
    row with the largest id, every time it occurs there; all other lines stay.

    Ids are whole numbers.  Null and empty texts are one empty line.  Rows without an id
    count as holders and lose the line to any row with one; if no holder has an id, all
    keep it.  Rows repeated whole count once each, and those with the largest id all keep
    the line.  An empty table gives an empty result.  ``min_docs`` is at most 255.
    """
    keyed = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text).alias("text_key"),
                        F.col(text).cast("string").cast("binary").alias("body"))
    found, _ = write_and_read(document_lines(keyed, min_length))
    # Lines of one document are never dropped, so only the others are indexed.
    held, _ = write_and_read(found.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
                             .where("n > 1 and keeper is not null"))
    rows = found.count()
    often = F.col("n") > max(rows // common, 1)
    everywhere = _index(held.where(often).toArrow())
    rare = held.where(~often)
    shards = rows // shard_lines + 1
    shard = F.pmod(F.xxhash64("line"), F.lit(shards)).alias("shard")

    def build(table: pa.Table) -> pa.Table:
        made = _index(table)
        return pa.table({"shard": table.column("shard")[:1], **{k: [v] for k, v in made.items()}}, schema=stored)

    stored = pa.schema([("shard", pa.int64()), ("levels", pa.list_(pa.int64())),
                        *((c, pa.binary()) for c in ("bits", "prints", "counts", "keepers"))])
    index = rare.select(shard, "line", "n", "keeper").groupBy("shard").applyInArrow(build, f"shard bigint, {INDEX}")

    def ask(asked: pa.Table, shard: pa.Table) -> pa.Table:
        lines = asked.column("line").to_numpy()
        drop = np.zeros(len(lines), bool)
        for row in shard.drop_columns("shard").to_pylist():
            drop = LineIndex(**row).surplus(lines, *_id_arrays(asked.column("id").combine_chunks()), min_docs)
        return asked.filter(pa.array(drop)).select(["id", "text_key", "line"])

    # At most ``common`` rows, so this side is small enough to send to all tasks.
    others = found.join(F.broadcast(held.where(often).select("line")), "line", "left_anti")
    surplus = (others.select(shard, "id", "text_key", "line").groupBy("shard").cogroup(index.groupBy("shard"))
               .applyInArrow(ask, "id bigint, text_key bigint, line bigint"))
    # Copies without ids share a row here; their lines are the same.
    per_row = surplus.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set("line").alias("surplus"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    joined = keyed.join(per_row.hint("merge"), same, "left").select("id", "body", "surplus")
    return _keep_lines(joined, everywhere, min_length, min_docs).withColumnRenamed("id", id_col)


def _keep_lines(docs: DataFrame, everywhere: dict, min_length: int, min_docs: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex(**everywhere)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                parted = [(t or b"").split(b"\n") for t in part.column("body").to_pylist()]
                sizes = np.array([len(p) for p in parted])
                hashes = key_hashes([line for p in parted for line in p], min_length)
                drop = index.surplus(hashes, *(np.repeat(a, sizes) for a in _id_arrays(part.column("id"))), min_docs)
                out, at = [], 0
                for lines, extra in zip(parted, part.column("surplus")):
                    own = slice(at, at := at + len(lines))
                    gone = drop[own]
                    if extra.is_valid:
                        gone = gone | np.isin(hashes[own], extra.values.to_numpy())
                    out.append(b"\n".join(x for x, g in zip(lines, gone.tolist()) if not g) if gone.any() else b"\n".join(lines))
                    sizes[len(out) - 1] = gone.sum()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(p) for p in parted], pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(out, pa.binary()).cast(pa.string())], names=names)

    schema = T.StructType.fromDDL("id bigint, n_lines bigint, n_dropped bigint, kept_text string")
    names = schema.names
    return docs.mapInArrow(run, schema)
