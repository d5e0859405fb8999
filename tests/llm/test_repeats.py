import random
from collections import Counter

from tests.llm.corpus import ODD, documents, rows, words
from vitrine.llm import repeats


def _plain(texts, length=35):
    parted = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in parted for i in range(len(w) - length + 1))
    out = []
    for w in parted:
        gone = {i + k for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for k in range(length)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_matches_plain_version(spark):
    draw = random.Random(2)
    shared = [words(n, 300 + n) for n in (34, 35, 36, 50, 90, 200)]
    texts = []
    for s in range(60):
        body = words(draw.randrange(0, 120), 1000 + s)
        for passage in draw.sample(shared, draw.randrange(0, 4)):
            at, cut = draw.randrange(len(body) + 1), draw.randrange(0, 20)
            body = body[:at] + passage[cut:] + body[at:]
        texts.append(" ".join(body))
    texts += [texts[0], "no " * 34, "no " * 35, "yes " * 36, " ".join(words(40, 5) * 2), " ".join(words(7, 6) * 30)]
    found = rows(texts) + ODD
    got = repeats.remove_repeats(documents(spark, found), "doc_id", "text").collect()
    want = [(str(r[0]), *p) for r, p in zip(found, _plain([r[1] for r in found]))]
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in got) == sorted(want)


def test_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, []), "doc_id", "text").count() == 0
