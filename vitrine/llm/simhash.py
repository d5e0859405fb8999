"""SimHash near-duplicate classes, found with the general pigeonhole principle.

Bits that tend to agree are grouped into partitions.  Each partition gets its own
distance threshold, chosen by dynamic programming so that the expected number of
candidates is least while no pair within the distance can be missed.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import map_texts
from vitrine.operators.graph import linked_components, with_least
from vitrine.session import write_and_read

BITS = 64
HASH_SEED = 42
# Fingerprints drawn to estimate how bits correlate; it shapes the plan, never the result.
PLAN_SAMPLE = 3000
# Number of set bits for each byte value and bit position, most significant first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash: bit is set if over half of the shingle hashes have it.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of
    fewer words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return int(np.uint64(digest(joined, HASH_SEED)).view(np.int64))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle].tolist()]
    stops = (ends[shingle - 1:] - 1).tolist()
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], dtype=">u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text: str, shingle: int = 3) -> DataFrame:
    """(id, fingerprint bigint) for every row."""
    return map_texts(docs, [id_col], text, "fingerprint bigint",
                     lambda texts: {"fingerprint": [fingerprint(t, shingle) for t in texts]})


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Splits the bit positions into groups of near equal size, correlated bits together."""
    centred = bits - bits.mean(0)
    spread = np.sqrt((centred**2).sum(0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for i in range(parts):
        size = BITS // parts + (i < BITS % parts)
        start = max(free, key=lambda b: (sum(alike[b, c] for c in free), -b))
        group = [start]
        free.remove(start)
        while len(group) < size:
            nearest = max(free, key=lambda b: (alike[b, group].mean(), -b))
            group.append(nearest)
            free.remove(nearest)
        groups.append(sorted(group))
    return groups


def thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds t >= -1, one per partition, that add up to ``total``.

    ``costs[i][t + 1]`` is the cost of threshold t in partition i; -1 skips the partition.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, extra in enumerate(options, start=-1):
                found = (cost + extra, [*chosen, t])
                if spent + t not in step or found < step[spent + t]:
                    step[spent + t] = found
        best = step
    return best[total]


def probe_plan(sample: np.ndarray, count: int, max_bits: int) -> list[tuple[list[int], int]]:
    """(bit positions, threshold) per partition, for ``count`` fingerprints.

    Two fingerprints within ``max_bits`` are within the threshold in at least one
    partition, because the thresholds add up to max_bits - partitions + 1.
    """
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64)
    plans = []
    for parts in range(1, max_bits + 2):
        groups, costs = group_bits(bits, parts), []
        for group in groups:
            own = bits[:1000, group]
            apart = own @ (1 - own).T
            apart = (apart + apart.T)[np.triu_indices(len(own), 1)]
            options = [0.0]
            for t in range(max_bits + 1):
                probes = sum(comb(len(group), i) for i in range(t + 1))
                share = max(float((apart <= t).mean()) if len(apart) else 0.0, probes / 2.0 ** len(group))
                options.append(20.0 * count * (1 + probes) + share * count * count / 2)
            costs.append(options)
        cost, chosen = thresholds(costs, max_bits - parts + 1)
        plans.append((cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _signed(positions: tuple[int, ...] | list[int]) -> int:
    mask = sum(1 << (BITS - 1 - p) for p in positions)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b), a < b: every pair of the distinct ``fingerprint`` values within ``max_bits``."""
    count = distinct.count()
    drawn = distinct.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE).collect()
    sample = np.array([r[0] for r in drawn], dtype=np.int64).view(np.uint64)
    plan = probe_plan(sample, count, max_bits) if count > 1 else [(list(range(BITS)), 0)]
    stored, probed = [], []
    for part, (group, threshold) in enumerate(plan):
        key = F.col("fingerprint").bitwiseAND(F.lit(_signed(group)))
        flips = [_signed(c) for n in range(threshold + 1) for c in combinations(group, n)]
        stored.append(F.struct(F.lit(part).alias("part"), key.alias("key")))
        probed.append(F.array(*[F.struct(F.lit(part).alias("part"), key.bitwiseXOR(F.lit(x)).alias("key"))
                                for x in flips]))
    held = distinct.select(F.col("fingerprint").alias("b"), F.inline(F.array(*stored)))
    asked = distinct.select(F.col("fingerprint").alias("a"), F.inline(F.flatten(F.array(*probed))))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return asked.join(held, (asked.part == held.part) & (asked.key == held.key) & near).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str, text: str, shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """(id, fingerprint bigint, component_id): the near-duplicate class of every row.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; a
    class is everything reachable over links, named by its smallest id.  Equal
    fingerprints are collapsed before the search, so a group of copies costs one row.
    Null texts count as empty; rows with a null id are classed too and never name a
    class unless all its ids are null; repeated rows are classed alike; an empty table
    gives an empty result.
    """
    marked, _ = write_and_read(fingerprints(docs, id_col, text, shingle))
    distinct, _ = write_and_read(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    pairs, _ = write_and_read(links(distinct.select("fingerprint"), max_bits))
    joined = linked_components(pairs, "a", "b")
    rooted = distinct.join(joined, distinct.fingerprint == joined.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    named = with_least(rooted, "root", "fingerprint", rooted.select("root", "first"))
    classes = named.select(F.col("fingerprint").alias("f"), F.col("least").alias("component_id"))
    return marked.join(classes, marked.fingerprint == classes.f).select(
        id_col, "fingerprint", "component_id")
