import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import ODD, documents, rows
from vitrine.llm import phrases


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _plain(found, min_count=10, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in found:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", _lower(text or "")):
            w = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(w)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    out = []
    for lang, f in counts.items():
        listed = []
        for p, a in f.items():
            if len(p) == 1 or a < min_count:
                continue
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and n >= min_count and 100 * n >= 50 * a for q, n in f.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            listed.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(listed)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [phrases.SHARD_BYTES, 30_000, 1000])
def test_matches_plain_version(spark, shard_bytes):
    draw = random.Random(8)
    known = ["of", "the", "New", "york", "times", "Straße", "中文", "a.b", "it's", "x\x1cy"] + [f"w{i}" for i in range(30)]
    fixed = ["new york times", "San  francisco", "in\tspite of", "No, no", "rio de janeiro"]
    texts = ["".join(draw.choice([draw.choice(known), draw.choice(fixed)]) + draw.choice([" "] * 8 + [". ", "\n", "\r", " ! "])
                     for _ in range(draw.randrange(0, 80))) for _ in range(300)]
    found = [(i, t, draw.choice(["en", "en", "de", None, "und"]), *r[3:]) for r in rows(texts) for i, t in [r[:2]]] + ODD
    got = phrases.top_phrases(documents(spark, found).repartition(7), "text", "lang", top=150, shard_bytes=shard_bytes)
    assert sorted(map(tuple, got.collect())) == _plain(found, top=150)


def test_counts_beyond_64_bits(spark):
    found = documents(spark, rows(["a b. " * 3_000_000]))
    assert [tuple(r)[3:] for r in phrases.top_phrases(found, "text", "lang").collect()] == [(3_000_000, 3_000_000, 3_000_000, 6_000_000, 1_000_000)]


def test_empty_table(spark):
    assert phrases.top_phrases(documents(spark, []), "text", "lang").count() == 0
