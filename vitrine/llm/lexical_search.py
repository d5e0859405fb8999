"""Ranked search: the documents that best match each of a set of questions.

Every task indexes a block of documents, as lists of (document, term frequency) for the
questions' terms only, and answers all questions on it.  The lists of a question's rarer
terms are short; they are added up at once into accumulators (a term at a time).  The
accumulators then act as one more list, with the largest sum as its bound, next to the
long lists of common terms, which are read a document at a time and skipped wherever the
bounds show that no document there can reach the best ones found so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOP = 10
# Words of all documents in one block.
BLOCK_WORDS = 4_000_000
# Postings of one question that are added up at once, as a share of the block's documents.
SHORT_SHARE = 0.5
# Documents looked at between two updates of the bound that decides what to skip.
STRIDE = 256
# Questions answered in one pass over the documents.
QUESTIONS = 2000
TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def split_terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    return (text or b"").translate(TO_TERMS).split()


def term_weight(docs: int, holders: int) -> int:
    return floor(1000 * log((2 * docs + 2) / (2 * holders + 1)))


class Postings:
    """One list: ascending documents, their scores, and the largest of these."""

    def __init__(self, docs: np.ndarray, scores: np.ndarray):
        self.docs, self.scores, self.bound = docs, scores, int(scores.max(initial=0))

    def scores_of(self, docs: np.ndarray) -> np.ndarray:
        """The score of each of some documents; 0 for those not in the list."""
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        return np.where(self.docs[at] == docs, self.scores[at], 0)


def summed(lists: list[Postings]) -> Postings:
    """The accumulators of some lists, as one list."""
    docs, at = np.unique(np.concatenate([p.docs for p in lists]), return_inverse=True)
    scores = np.zeros(len(docs), np.int64)
    np.add.at(scores, at, np.concatenate([p.scores for p in lists]))
    return Postings(docs, scores)


def best_documents(lists: list[Postings], short: int, top: int, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of all that may be among the ``top``: those below the last one's score are left out.

    Documents are numbered in the order that decides between equal scores.
    """
    lists = sorted((p for p in lists if len(p.docs)), key=lambda p: len(p.docs))
    sizes = np.cumsum([len(p.docs) for p in lists])
    few = max(1, int(np.searchsorted(sizes, short, side="right")))
    if not lists:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cursors = sorted([summed(lists[:few]), *lists[few:]], key=lambda p: p.bound)
    reach = np.cumsum([p.bound for p in cursors])
    # Sums only grow, so the accumulators alone give a first bound.
    sums = summed(lists[:few]).scores
    least = int(np.partition(sums, -top)[-top]) if len(sums) >= top else 1
    docs, scores, after = np.zeros(0, np.int64), np.zeros(0, np.int64), -1
    while True:
        # Documents found only in the first lists, which together stay below the bound, are skipped.
        needed = int(np.searchsorted(reach, least))
        ahead = [p.docs[i:i + stride] for p in cursors[needed:] for i in [np.searchsorted(p.docs, after, side="right")]]
        ahead = [a for a in ahead if len(a)]
        if not ahead:
            return docs, scores
        # Up to the nearest end of a full stride every needed list has been read.
        stop = min((a[-1] for a in ahead if len(a) == stride), default=max(a[-1] for a in ahead))
        block = np.unique(np.concatenate(ahead))
        block, after = block[block <= stop], stop
        found = sum((p.scores_of(block) for p in cursors[needed:]), np.zeros(len(block), np.int64))
        for i in range(needed - 1, -1, -1):
            able = found + reach[i] >= least
            block, found = block[able], found[able]
            found = found + cursors[i].scores_of(block)
        docs, scores = np.concatenate([docs, block]), np.concatenate([scores, found])
        order = np.lexsort((docs, -scores))[:top]
        docs, scores = docs[order], scores[order]
        if len(docs) == top:
            least = max(least, int(scores[-1]))


class Block:
    """An index of some documents, for the terms of a set of questions."""

    def __init__(self, known: dict[bytes, int]):
        self.known, self.ids, self.lengths, self.terms = known, [], [], []

    def add(self, doc_id, text: bytes | None) -> int:
        terms = split_terms(text)
        if terms:
            self.ids.append(doc_id)
            self.lengths.append(len(terms))
            self.terms.append(np.array([t for t in map(self.known.get, terms) if t is not None], np.int64))
        return len(terms)

    def lists(self, docs: int, words: int) -> dict[int, Postings]:
        """Per term the scores before weighting, over documents in ascending order of their ids."""
        order = sorted(range(len(self.ids)), key=lambda i: (self.ids[i] is None, self.ids[i]))
        self.ids = [self.ids[i] for i in order]
        length = np.array([8 * (25 + 75 * self.lengths[i] * docs // words) for i in order], np.int64)
        place = np.repeat(np.arange(len(order)), [len(self.terms[i]) for i in order])
        keys, often = np.unique(np.concatenate([self.terms[i] for i in order]) * len(order) + place, return_counts=True)
        term, doc = keys // len(order), keys % len(order)
        scores = 1_000_000_000 * often // (1000 * often + length[doc])
        ends = np.searchsorted(term, np.arange(len(self.known) + 1))
        return {t: Postings(doc[a:b], scores[a:b]) for t, (a, b) in enumerate(zip(ends, ends[1:])) if b > a}


def corpus_counts(texts: DataFrame, known: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and the documents that hold each known term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, words, holders = 0, 0, Counter()
        for batch in batches:
            for text in batch.column("text"):
                terms = split_terms(text.as_py())
                docs, words = docs + bool(terms), words + len(terms)
                holders.update(known.keys() & set(terms))
        yield pa.RecordBatch.from_pydict({"term": pa.array([-2, -1, *(known[t] for t in holders)], pa.int64()),
                                          "n": pa.array([docs, words, *holders.values()], pa.int64())})

    found = texts.mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    held = {r.term: r.n for r in found}
    return held.pop(-2, 0), held.pop(-1, 0), held


def search(docs: DataFrame, id_col: str, text: str, questions: DataFrame, question_id: str, question_text: str,
           top: int = TOP, block_words: int = BLOCK_WORDS, short_share: float = SHORT_SHARE) -> DataFrame:
    """(question id, rank, id, score): each question's ``top`` best documents with a score above 0.

    A document scores, for each term of the question (repeats included), the term's weight
    times a factor that grows with its frequency in the document and falls with the
    document's length.  Equal scores go by ascending id; a null id comes last.

    Null and empty texts have no terms: as documents they are never found, as questions
    they find nothing.  Questions repeated whole are asked once; repeated documents are
    ranked each.  Empty tables give an empty result.  The questions are read by the Spark
    driver, in groups of a fixed number; documents never are.
    """
    asked = questions.select(F.col(question_id).alias("question"), F.col(question_text).cast("string").cast("binary").alias("text")).distinct()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text).cast("string").cast("binary").alias("text"))
    schema = T.StructType([T.StructField("asked", T.LongType()), asked.schema["question"], texts.schema["doc"], T.StructField("score", T.LongType())])
    answers, group = docs.sparkSession.createDataFrame([], schema), []
    for number, row in enumerate(asked.toLocalIterator()):
        group.append((number, row.question, split_terms(row.text)))
        if len(group) == QUESTIONS:
            answers, group = answers.union(_answers(texts, group, schema, top, block_words, short_share)), []
    if group:
        answers = answers.union(_answers(texts, group, schema, top, block_words, short_share))
    order = Window.partitionBy("asked").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("question").alias(question_id), "rank", F.col("doc").alias(id_col), "score")


def _answers(texts: DataFrame, group: list[tuple], schema: T.StructType, top: int, block_words: int, short_share: float) -> DataFrame:
    """(asked, question, doc, score): the best documents of each block for a group of questions."""
    known = {t: i for i, t in enumerate(sorted({t for *_, terms in group for t in terms}))}
    n, words, holders = corpus_counts(texts, known)
    weights = {t: term_weight(n, held) for t, held in holders.items()}
    wanted = [(number, question, Counter(known[t] for t in terms)) for number, question, terms in group]
    kinds = texts.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = Block(known), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                size += block.add(doc_id, text.as_py())
                if size >= block_words:
                    yield from answer(block)
                    block, size = Block(known), 0
        if size:
            yield from answer(block)

    def answer(block: Block) -> Iterator[pa.RecordBatch]:
        lists, rows = block.lists(n, words), []
        for number, question, terms in wanted:
            weighted = [Postings(lists[t].docs, lists[t].scores * (weights[t] * often)) for t, often in terms.items() if t in lists]
            found = best_documents(weighted, int(short_share * len(block.ids)), top)
            rows += [(number, question, block.ids[d], s) for d, s in zip(*(x.tolist() for x in found)) if s > 0]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)

    return texts.mapInArrow(run, schema)
