import random

import numpy as np
import xxhash

from tests.llm.corpus import ODD, documents, rows, words
from vitrine.llm import simhash


def _plain(text):
    found = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace(
        "\t", " ").split(" ") if w]
    runs = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _classes(prints, ids):
    """Classes by comparing all pairs; smallest id of each."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                root[find(i)] = find(j)
    least = {}
    for i, key in enumerate(ids):
        if key is not None:
            least[find(i)] = min(least.get(find(i), key), key)
    return [least.get(find(i)) for i in range(len(ids))]


def test_classes_match_all_pairs(spark):
    base = [" ".join(words(200, s)) for s in range(25)]
    near = [" ".join(w if (i + s) % 97 else w + "q" for i, w in enumerate(base[s % 25].split())) for s in range(60)]
    found = rows(base + near + base[:5] + ["One two", "one TWO", "", "İ two three four"]) + ODD
    got = simhash.near_duplicates(documents(spark, found), "doc_id", "text").collect()
    prints = [_plain(r[1]) for r in found]
    want = sorted(zip([str(r[0]) for r in found], prints, map(str, _classes(prints, [r[0] for r in found]))))
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in got) == want


def test_links_lose_no_pair_whatever_the_plan(spark):
    draw = random.Random(4)
    seeds = [draw.getrandbits(64) for _ in range(40)]
    values = sorted({s ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(5))) for s in seeds for _ in range(12)})
    table = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint bigint")
    want = {frozenset((a, b)) for i, a in enumerate(values) for b in values[:i] if (a ^ b).bit_count() <= 3}
    got = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash.links(table).collect()}
    assert got == want


def test_thresholds_add_up_for_small_and_huge_tables():
    sample = np.random.default_rng(1).integers(0, 2**63, 500).astype(np.uint64)
    for count in (10, 10**6, 10**10):
        plan = simhash.probe_plan(sample, count, 3)
        used = [b for group, _ in plan for b in group]
        assert len(used) == len(set(used))
    small, huge = simhash.probe_plan(sample, 1000, 3), simhash.probe_plan(sample, 10**10, 3)
    assert min(len(g) for g, _ in huge) > min(len(g) for g, _ in small)


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, []), "doc_id", "text").count() == 0
