import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import ODD, documents, rows
from vitrine.llm import lexical_search


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _plain(found, questions, top=10):
    docs = [(r[0], Counter(_terms(r[1]))) for r in found if _terms(r[1])]
    n, words = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in set(questions):
        scored = []
        for doc_id, c in docs:
            m = 25 + 75 * sum(c.values()) * n // words
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                    for t in _terms(text) if t in c)
            if s > 0:
                scored.append((-s, doc_id is None, doc_id))
        out += [(item, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_words, short_share", [(lexical_search.BLOCK_WORDS, 0.5), (900, 0.5), (5000, 0.0), (5000, 9.0)])
def test_matches_plain_version(spark, block_words, short_share):
    draw = random.Random(3)
    known = [f"t{i}" for i in range(60)] + ["The", "Élan", "中文", "x-ray", "it's"]
    odds = [1 / (i + 1) for i in range(len(known))]

    def text(size):
        return " ".join(draw.choices(known, odds, k=size))

    found = rows([text(draw.randrange(0, 60)) for _ in range(700)]) + ODD
    found += [(5000 + i, *found[7][1:]) for i in range(15)]
    questions = [(i, text(draw.randrange(1, 25))) for i in range(40)] + [(3, "t1 t1 t2"), (3, "t1 t1 t2"), (90, None), (91, "?!"), (92, "unseen"), (None, "long")]
    got = lexical_search.search(documents(spark, found).repartition(3), "doc_id", "text", spark.createDataFrame(questions, "item_id int, text string"),
                                "item_id", "text", block_words=block_words, short_share=short_share)
    assert sorted(map(tuple, got.collect()), key=str) == _plain(found, questions)


def test_long_lists_are_skipped():
    docs = np.arange(100_000)
    reads = []

    class Watched(lexical_search.Postings):
        def scores_of(self, some):
            reads.append(len(some))
            return super().scores_of(some)

    common = Watched(docs, np.full(len(docs), 3))
    rare = lexical_search.Postings(np.arange(20) * 5000, np.full(20, 100))
    found, scores = lexical_search.best_documents([common, rare], 1000, 10)
    assert found.tolist() == (np.arange(10) * 5000).tolist() and set(scores.tolist()) == {103}
    assert sum(reads) <= 20


def test_empty_tables(spark):
    none, one = documents(spark, []), documents(spark, rows(["a b c"]))
    assert lexical_search.search(none, "doc_id", "text", one.select("place", "text"), "place", "text").count() == 0
    assert lexical_search.search(one, "doc_id", "text", none.select("place", "text"), "place", "text").count() == 0
