"""Passages that occur more than once in a corpus, cut out of every text that holds them.

Seed and extend: winnowing picks anchors from each text such that equal passages over
the length threshold share one at the same place.  Texts are joined on anchors, each
shared anchor is extended both ways, and the words of every repeat that reaches the
threshold are removed.  Occurrences are compared by hashes of their surroundings, grouped
by key, so a passage found in a third of all texts costs one row per occurrence, never a
row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import remove_made_here, write_and_read

LENGTH = 35
SEED = 12
CACHED_WORDS = 200_000
STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BACK = pow(STEP, -1, 1 << 64)
SLICE_ROWS = 256


class WordHashes(dict):
    """64-bit hash of a word's bytes, remembered; starts afresh when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def split_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Passages:
    """Hashes of any stretch of a text's words, from running sums of scaled word hashes."""

    scales = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, words: list[bytes], known: WordHashes):
        n = len(words)
        if len(Passages.scales) <= n:
            size = max(4096, 2 * n)
            for name, factor in (("scales", STEP), ("inverses", BACK)):
                powers = np.full(size, factor, np.uint64)
                powers[0] = 1
                setattr(Passages, name, np.multiply.accumulate(powers))
        self.sums = np.zeros(n + 1, np.uint64)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, n)
        np.cumsum(hashes * self.scales[:n], out=self.sums[1:])

    def hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.inverses[begin])


def sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each stretch of ``width`` values."""
    span = 1
    while 2 * span <= width:
        x, span = pick(x[:-span], x[span:]), 2 * span
    return pick(x[:span - width], x[width - span:]) if span < width else x


def anchors(passages: Passages, words: int, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, anchor hash, surroundings hash) of the winnowed anchors of one text.

    An anchor is the least hash of a run of ``seed`` words among all runs inside some
    window of ``length`` words.  Its surroundings are all windows that contain it.
    """
    at = np.arange(words - seed + 1)
    hashes = passages.hash(at, at + seed)
    width = length - seed + 1
    least = np.pad(sliding(np.minimum, hashes, width), width - 1)
    place = np.flatnonzero(sliding(np.maximum, least, width) == hashes)
    begin, end = np.maximum(place + seed - length, 0), np.minimum(place + length, words)
    around = mixed(passages.hash(begin, end) + (place - begin).astype(np.uint64) * np.uint64(length + 1)
                   + (end - place).astype(np.uint64))
    return place, hashes[place], around


def _map_rows(docs: DataFrame, columns: str, per_row) -> DataFrame:
    """Rows of (id, text_key, *columns); ``per_row(text, *more)`` gives each column's numpy array."""
    added = T.StructType.fromDDL(columns)
    schema = T.StructType([*docs.schema.fields[:2], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                made = [per_row(known, *row) for row in zip(*(c.to_pylist() for c in part.columns[2:]))]
                rows = pa.array(np.repeat(np.arange(len(made)), [len(m[0]) for m in made]))
                if len(rows):
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(rows) for c in part.columns[:2]),
                         *(pa.array(np.concatenate(c)) for c in zip(*made))], names=schema.names)

    return docs.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, id_col: str, text: str, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """(id, n_words, n_removed, kept_text) of every row: its text without repeated passages.

    A word goes if some window of ``length`` consecutive words around it also starts
    anywhere else, in another text or the same one; all occurrences lose it.  The words
    kept are joined by single spaces.  Null and empty texts have no words; texts shorter
    than ``length`` keep all; null ids are fine; rows repeated whole are copies of each
    other, so they lose all words if they are long enough.
    """
    def find_anchors(known, body):
        words = split_words(body)
        if len(words) < length:
            return [np.zeros(0, np.int32), *[np.zeros(0, np.int64)] * 2]
        place, anchor, around = anchors(Passages(words, known), len(words), length, seed)
        return place.astype(np.int32), anchor.view(np.int64), around.view(np.int64)

    def windows_to_check(known, body, places):
        if not places:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        words = split_words(body)
        starts = np.unique(np.add.outer(np.array(places), np.arange(seed - length, 1)))
        starts = starts[(starts >= 0) & (starts <= len(words) - length)]
        return starts.astype(np.int32), Passages(words, known).hash(starts, starts + length).view(np.int64)

    keyed = docs.select(F.col(id_col), F.xxhash64(text).alias("text_key"), F.col(text).cast("string").alias("_text"))
    own = [id_col, "text_key"]
    found, found_path = write_and_read(_map_rows(keyed, "place int, anchor bigint, around bigint", find_anchors))
    # The keys found twice are written before they are joined, so that the join can split a
    # hot key over several tasks.  An anchor seen twice with equal surroundings everywhere is repeated in all its windows;
    # with differing ones, its windows are compared one by one.
    shared, _ = write_and_read(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("low"),
                                         F.max("around").alias("high")).where("n > 1").select(
        F.col("anchor").alias("shared"), (F.col("low") == F.col("high")).alias("alike")))
    seeds, _ = write_and_read(found.join(shared, F.col("anchor") == F.col("shared")).select(*own, "place", "alike"))
    remove_made_here(docs.sparkSession, found_path)

    def with_places(places: DataFrame, value: str) -> DataFrame:
        grouped = places.groupBy(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).agg(
            F.collect_set(value).alias("_places"))  # copies without an id share one row
        same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
        return keyed.join(grouped, same, "left").select(*own, "_text", "_places")

    checked, _ = write_and_read(_map_rows(with_places(seeds.where("not alike"), "place"),
                                          "place int, window bigint", windows_to_check))
    twice, _ = write_and_read(checked.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        F.col("window").alias("twice")))
    repeats = checked.join(twice, F.col("window") == F.col("twice")).select(
        *own, F.struct("place", F.lit(0).alias("before"), F.lit(length).alias("after")).alias("range")).union(
        seeds.where("alike").select(*own, F.struct("place", F.lit(length - seed).alias("before"), F.lit(length).alias("after"))))
    return _cut(with_places(repeats, "range"), id_col)


def _cut(docs: DataFrame, id_col: str) -> DataFrame:
    schema = T.StructType([docs.schema[id_col], *T.StructType.fromDDL(
        "n_words bigint, n_removed bigint, kept_text string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                out = [cut_ranges(split_words(t.as_py()), r) for t, r in zip(part.column("_text"), part.column("_places"))]
                counts, left, kept = zip(*((n, n - len(k), b" ".join(k)) for n, k in out))
                yield pa.RecordBatch.from_arrays(
                    [part.columns[0], pa.array(counts, pa.int64()), pa.array(left, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=schema.names)

    return docs.mapInArrow(run, schema)


def cut_ranges(words: list[bytes], ranges: pa.ListScalar) -> tuple[int, list[bytes]]:
    """The number of words, and those outside all ranges of place - before to place + after."""
    if ranges.values is None or not len(ranges.values):
        return len(words), words
    place, before, after = (ranges.values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.maximum(place - before, 0), 1)
    np.add.at(edges, np.minimum(place + after, len(words)), -1)
    return len(words), [w for w, covered in zip(words, np.cumsum(edges[:-1]).tolist()) if not covered]
