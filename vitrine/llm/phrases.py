"""Collocations: words that stand together more often than chance would have it.

Phrases are counted in two passes.  In the first, the corpus is cut into shards that one
task can mine completely, at a support lowered in proportion to the shard's size: a phrase
that is frequent in the corpus is frequent in at least one shard.  What the shards found is
brought together by hash, and the phrases that can still reach the support become the
candidates.  The second pass counts all candidates exactly, by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import write_and_read

LONGEST = 3
# Bytes of text in one shard.
SHARD_BYTES = 8 << 20
# Bytes of text whose phrase hashes are brought together in one group.
RANGE_BYTES = 8 << 20
# The candidates' marks: one bit per value of a hash's leading bits, 32 MB in all.
MARK_BITS = 28
# Parts in which a language's phrases are ranked before the last ranking.
LANGUAGE_PARTS = 256
BREAKS = b".,;:!?\n\x0b\x0c\r"
TO_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class Vocabulary(dict):
    """Numbers words in order of appearance and holds their hashes; number 0 is a break."""

    def __init__(self):
        super().__init__({b".": 0})
        self.hashes = [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.hashes)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return number


class Shard:
    """The texts of one shard as word numbers, by language, with a break after every piece."""

    def __init__(self):
        self.known, self.texts, self.size = Vocabulary(), {}, 0

    def add(self, lang: str, text: bytes) -> None:
        words = text.lower().translate(TO_BREAK).replace(b".", b" . ").split()
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))
        self.texts.setdefault(lang, []).extend([numbers, np.zeros(1, np.int32)])
        self.size += len(text)

    def phrases(self) -> Iterator[tuple[str, int, np.ndarray, np.ndarray, np.ndarray]]:
        """(lang, length, all word numbers, starts, hashes) of every phrase occurrence."""
        hashes = np.array(self.known.hashes, np.uint64)
        for lang, parts in self.texts.items():
            numbers = np.concatenate(parts)
            starts, total = np.flatnonzero(numbers), np.uint64(xxhash.xxh64_intdigest(lang))
            for n in range(LONGEST):
                if n:
                    on = starts + n < len(numbers)
                    on[on] = numbers[starts[on] + n] > 0
                    starts, total = starts[on], total[on]
                total = (total ^ hashes[numbers[starts + n]]) * MIX[n]
                total = total ^ (total >> np.uint64(31))
                yield lang, n + 1, numbers, starts, total * MIX[0]


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Shard]:
    shard = Shard()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            shard.add(lang, text.as_py())
            if shard.size >= size:
                yield shard
                shard = Shard()
    if shard.size:
        yield shard


def frequent_marks(texts: DataFrame, min_count: int, total: int, shard_bytes: int) -> np.ndarray:
    """One bit per leading hash bits, set wherever a phrase may occur ``min_count`` times.

    A shard of a share s of the text reports its phrases found at least ceil(s * min_count)
    times.  One it does not report may still occur once less than that; this is what it
    withholds, and a phrase is dropped only if its reported and withheld counts fall short.
    """
    parts = 1 << max(0, ceil(log2(max(total, 1) / RANGE_BYTES)))
    parts = min(parts, 1 << (MARK_BITS - 3))
    shift = np.uint64(64 - MARK_BITS)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_bytes):
            support = max(1, ceil(min_count * min(shard.size / total, 1.0)))
            for lang, size, *_, found in shard.phrases():
                hashes, counts = np.unique(found, return_counts=True)
                hashes, counts = hashes[counts >= support], np.minimum(counts[counts >= support], 2**31 - 1).astype(np.int32)
                ends = np.searchsorted(hashes >> shift, (np.arange(parts + 1) * ((1 << MARK_BITS) // parts)).astype(np.uint64))
                for part in np.flatnonzero((ends[1:] > ends[:-1]) | (support > 1)).tolist():
                    own = slice(ends[part], ends[part + 1])
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part], pa.int32()), "kind": [f"{size} {lang}"], "withheld": pa.array([support - 1], pa.int64()),
                        "hashes": [hashes[own].tobytes()], "counts": [counts[own].tobytes()]})

    def unite(found: pa.Table) -> pa.Table:
        withheld = found.column("withheld").to_numpy()
        kind = found.column("kind").combine_chunks().dictionary_encode().indices.to_numpy()
        read = [[np.frombuffer(b.as_buffer(), kind) for b in found.column(c)] for c, kind in (("hashes", np.uint64), ("counts", np.int32))]
        hashes = np.concatenate(read[0])
        sizes = [len(h) for h in read[0]]
        counts = np.concatenate(read[1]).astype(np.int64) - np.repeat(withheld, sizes)
        order = np.argsort(hashes)
        hashes, counts, kinds = hashes[order], counts[order], np.repeat(kind, sizes)[order]
        firsts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
        # What a shard withholds of one language and length can't belong to another.
        most = np.add.reduceat(counts, firsts) + np.bincount(kind, withheld)[kinds[firsts]] if len(firsts) else counts
        part, size = found.column("part")[0].as_py(), (1 << MARK_BITS) // parts
        marks = np.zeros(size, bool)
        marks[(hashes[firsts[most >= min_count]] >> shift).astype(np.int64) - part * size] = True
        return pa.table({"part": pa.array([part], pa.int32()), "marks": [np.packbits(marks).tobytes()]})

    mined = texts.mapInArrow(mine, "part int, kind string, withheld bigint, hashes binary, counts binary")
    marks = np.zeros((parts, (1 << MARK_BITS) // parts // 8), np.uint8)
    for row in mined.groupBy("part").applyInArrow(unite, "part int, marks binary").toArrow().to_pylist():
        marks[row["part"]] = np.frombuffer(row["marks"], np.uint8)
    return marks.ravel()


def phrase_counts(docs: DataFrame, text: str, lang: str, min_count: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(lang, size, phrase, n): every phrase of up to three words found ``min_count`` times
    or more in its language, and per language a row of size 0 with the number of all words."""
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    # A fixed 32 MB, whatever the size of the corpus; Spark keeps one copy per executor.
    marks = docs.sparkSession.sparkContext.broadcast(frequent_marks(texts, min_count, total, shard_bytes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, names = marks.value, ["lang", "size", "phrase", "n"]
        for shard in _shards(batches, shard_bytes):
            words = pa.array(list(shard.known), pa.binary())
            for language, size, numbers, starts, hashes in shard.phrases():
                if size == 1:
                    yield pa.RecordBatch.from_arrays([pa.array([language]), pa.array([0], pa.int32()), pa.array([""]),
                                                      pa.array([len(starts)], pa.int64())], names=names)
                spot = hashes >> np.uint64(64 - MARK_BITS)
                on = (marked[spot >> np.uint64(3)] >> (np.uint64(7) - (spot & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
                _, first, counts = np.unique(hashes[on], return_index=True, return_counts=True)
                first = starts[on][first]
                for at in range(0, len(first), 100_000):
                    own = first[at:at + 100_000]
                    phrase = pc.binary_join_element_wise(*(words.take(pa.array(numbers[own + k])) for k in range(size)), b" ")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language]).take(pa.array(np.zeros(len(own), np.int32))), pa.array(np.full(len(own), size, np.int32)),
                         phrase.cast(pa.string()), pa.array(counts[at:at + 100_000])], names=names)

    counted = texts.mapInArrow(count, "lang string, size int, phrase string, n bigint")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 0))


def top_phrases(docs: DataFrame, text: str, lang: str, min_count: int = 10, top: int = 2000,
                shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's first ``top`` collocations.

    A phrase of two or three words found a times, ``min_count`` or more, is cut in two where
    its parts, found l and r times, make a * a / (l * r) least; its score is that in
    millionths, rounded down.  Equal scores are cut at the earliest word.  Phrases that
    occur at least half of the time inside a longer one are left out.  n counts the
    language's words.  Order: score, a, phrase.

    Null texts are empty, a null language counts as ``und``, and repeated rows count each
    time.  An empty table gives an empty result.
    """
    counts, _ = write_and_read(phrase_counts(docs, text, lang, min_count, shard_bytes))
    parts = counts.where("size between 1 and 2").select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("n").alias("_n"))

    def word(first: int, last: int) -> F.Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")

    longer = counts.where("size = 3").select("lang", F.explode(F.array_distinct(F.array(word(1, 2), word(2, 3)))).alias("phrase"),
                                             F.col("n").alias("around"))
    around = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    whole = (counts.where("size >= 2").join(around, ["lang", "phrase"], "left")
             .where("around is null or size = 3 or 100 * around < 50 * n").select("lang", "size", "phrase", F.col("n").alias("a")))
    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", F.array_join(F.slice(F.split("phrase", " "), F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice(F.split("phrase", " "), F.col("k") + 1, F.col("size")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts, (F.col("lang") == F.col("_lang")) & (F.col(side) == F.col("_part"))).drop(
            "_lang", "_part", side).withColumnRenamed("_n", name)
    # a <= l and a <= r, so the score is at most a million; its terms may pass 64 bits.
    score = F.expr("cast(1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0))) as bigint)")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # The first of each of many parts come first, so that no task has to sort a whole language.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(LANGUAGE_PARTS))
    first = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                             F.col("words").alias("n"), "cut.score")
