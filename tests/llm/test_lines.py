import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import ODD, documents, rows, words
from vitrine.llm import lines

BLANKS = " \t\n\x0b\x0c\r"


def _key(line):
    key = "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    return key if len(key) >= 20 else None


def _plain(found):
    holders = defaultdict(list)
    for doc_id, text, *_ in found:
        for key in {_key(x) for x in (text or "").split("\n")}:
            holders[key].append(doc_id)
    keeper = {k: max((i for i in ids if i is not None), default=None) for k, ids in holders.items() if len(ids) >= 3}
    out = []
    for doc_id, text, *_ in found:
        parted = (text or "").split("\n")
        kept = [x for x in parted if _key(x) is None or keeper.get(_key(x)) is None or keeper[_key(x)] == doc_id]
        out.append((str(doc_id), len(parted), len(parted) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize("common", [lines.COMMON, 20, 1])
def test_matches_plain_version(spark, common):
    draw = random.Random(4)
    shared = [" ".join(words(n, 50 + n)) for n in range(1, 12)] + ["É" * 19, "é" * 20, "x" * 19, "y" * 20]
    texts = []
    for s in range(120):
        picked = [draw.choice(shared) for _ in range(draw.randrange(0, 9))] + [" ".join(words(5, 900 + s))]
        draw.shuffle(picked)
        texts.append("\n".join(draw.choice(["{}", " {}\t", "{}\r", "\x0b{}"]).format(draw.choice([x, x.upper() if x.isascii() else x]))
                               for x in picked))
    found = rows(texts) + ODD + [(None, texts[0], "en", "s", 1, "x", 1)] * 3 + [(None, "only without an identifier", *[None] * 5)] * 4
    got = lines.drop_shared_lines(documents(spark, found), "doc_id", "text", shard_lines=7, common=common).collect()
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.kept_text) for r in got) == _plain(found)


def test_empty_table(spark):
    assert lines.drop_shared_lines(documents(spark, []), "doc_id", "text").count() == 0


def test_every_hash_has_a_place_of_its_own():
    hashes = np.unique(np.random.default_rng(1).integers(-2**63, 2**63, 50_000))
    index = lines.LineIndex(**lines.LineIndex.build(hashes, np.arange(len(hashes)), hashes // 2))
    places = index.places(hashes)
    assert sorted(places) == list(range(len(hashes)))
    assert (index.prints[places] == hashes).all() and (index.keepers[places] == hashes // 2).all()
    assert not index.surplus(hashes + 1, hashes, hashes == hashes, 0)[~np.isin(hashes + 1, hashes)].any()
