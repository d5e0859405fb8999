"""Distributed operators against brute force on small inputs the tests build."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import graph
from vitrine.operators.bucketed import BucketedTables
from vitrine.operators.graph import basket_pagerank, connected_components, linked_components, pair_counts
from vitrine.operators.ordering import with_global_position, with_ntile, with_previous
from vitrine.operators.percentiles import exact_percentiles


def _values(seed=3, n=400):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.choice([None, rnd.randint(-50, 50) / 4.0])) for _ in range(n)]
    rows += [("hot", 1.5)] * 150 + [("single", 7.0)]
    return rows


def test_exact_percentiles_match_numpy(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    got = exact_percentiles(df, ["k"], "v", probs).collect()
    got = {r.k: [r[f"p{i}"] for i in range(len(probs))] + [r.n] for r in got}
    expect = {}
    for k in {k for k, _ in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        if vals:
            expect[k] = [float(np.quantile(vals, p)) for p in probs] + [len(vals)]
    assert set(got) == set(expect)
    for k in expect:
        assert np.allclose(got[k], expect[k]), (k, got[k], expect[k])


def test_global_median_without_keys(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 2]] + [(None,)], "v double")
    assert exact_percentiles(df, [], "v", [0.5]).first().p0 == 2.5


def test_percentiles_of_values_far_apart(spark):
    rnd = random.Random(9)
    values = [rnd.choice([-1, 1]) * 10.0 ** rnd.uniform(-300, 300) for _ in range(501)] + [0.0] * 20 + [float("inf"), 5e-324]
    df = spark.createDataFrame([(v, 1 + i % 3) for i, v in enumerate(values)], "v double, n int")
    got = exact_percentiles(df, [], "v", [0.0, 0.5, 0.75], weight="n").first()
    every = sorted(v for i, v in enumerate(values) for _ in range(1 + i % 3))
    at = [0.0, 0.5 * (len(every) - 1), 0.75 * (len(every) - 1)]
    want = [every[int(r)] + (r - int(r)) * (every[-int(-r // 1)] - every[int(r)]) for r in at]
    assert [got.p0, got.p1, got.p2, got.n] == pytest.approx([*want, len(every)])


def test_bucketed_tables_join_without_a_shuffle(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with BucketedTables(spark, "order_id") as kept:
            a, b = (kept.keep(spark.range(500).selectExpr("cast(id % 200 as string) as order_id", f"id as {c}")) for c in "ab")
            joined = a.join(b, "order_id").groupBy("order_id").count()
            assert joined.agg(F.sum("count")).first()[0] == 100 * 9 + 100 * 4
            assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
            names = list(kept.names)
        assert not any(spark.catalog.tableExists(n) for n in names)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_positions_and_running_sums(spark):
    rows = [(i % 7, float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, v double")
    out = with_global_position(df, [F.desc("v")], sum_col="v", partitions=5).orderBy("_pos").collect()
    assert [r._pos for r in out] == list(range(200))
    assert [r.v for r in out] == sorted((v for _, v in rows), reverse=True)
    assert out[-1]._cum == sum(v for _, v in rows)


def test_previous_row_per_group(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y", "z"]), rnd.randint(0, 1000), f"id{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t int, id string")
    got = {r.id: r.prev_id for r in with_previous(df, ["g"], ["t", "id"], ["id"], partitions=4).collect()}
    expect = {}
    for g in "xyz":
        seq = sorted((t, i) for gg, t, i in rows if gg == g)
        for a, b in zip([None] + seq, seq):
            expect[b[1]] = a[1] if a else None
    assert got == expect


def test_ntile_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(23)], "v int")
    got = sorted((r.v, r.q) for r in with_ntile(df, [F.asc("v")], 5, "q", partitions=3).collect())
    sizes = [sum(1 for _, q in got if q == b) for b in range(1, 6)]
    assert sizes == [5, 5, 5, 4, 4]
    assert [q for _, q in got] == sorted(q for _, q in got)


def _random_baskets(seed=9):
    rnd = random.Random(seed)
    items = [f"p{i:02d}" for i in range(40)]
    rows = []
    for b in range(60):
        for it in rnd.sample(items[:30], rnd.choice([1, 1, 2, 3])):
            rows.append((f"b{b}", it))
    rows += [("b_hot", it) for it in items[:12]] + [("solo", "p39")] + rows[:5]
    return rows


def test_components_match_union_find(spark):
    rows = _random_baskets()
    got = {r.v: r.component for r in connected_components(
        spark.createDataFrame(rows, "b string, v string"), "b", "v").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    baskets = {}
    for b, v in rows:
        baskets.setdefault(b, []).append(v)
        find(v)
    for vs in baskets.values():
        for v in vs[1:]:
            ra, rb = find(vs[0]), find(v)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    expect = {v: min(vs) for vs in groups.values() for v in vs}
    assert got == expect


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(300)]
    hub = [(5000, 1000 + i) for i in range(2000)]
    links = spark.createDataFrame(chain + hub + [(7, 7), (9000, 9000)], "a bigint, b bigint")
    got = {r.node: r.component for r in linked_components(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(301)}, **{1000 + i: 1000 for i in range(2000)}, 5000: 1000}


def test_pagerank_matches_power_iteration(spark):
    rows = _random_baskets()
    got = {r.v: r.rank for r in basket_pagerank(
        spark.createDataFrame(rows, "b string, v string"), "b", "v", tolerance=1e-10).collect()}
    nodes = sorted({v for _, v in rows})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    baskets = {}
    for b, v in set(rows):
        baskets.setdefault(b, set()).add(v)
    for vs in baskets.values():
        for a in vs:
            for c in vs:
                if a != c:
                    w[ix[a], ix[c]] += 1
    deg = w.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        walk = w @ np.where(deg > 0, r / np.where(deg > 0, deg, 1), 0)
        r = 0.15 / n + 0.85 * (walk + r[deg == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-6
    for v in nodes:
        assert abs(got[v] - r[ix[v]]) / r[ix[v]] < 1e-4


def test_pagerank_rounds_carry_linked_items_only(spark, monkeypatch):
    """One item bought with 200 others, a chain, and 500 items that are always bought alone."""
    rows = [(f"h{i}", v) for i in range(200) for v in ("hub", f"leaf{i}")]
    rows += [(f"c{i}", f"chain{i + j}") for i in range(30) for j in (0, 1)]
    rows += [(f"a{i}", f"alone{i}") for i in range(500)]
    written = []
    cut = graph._Iterates.cut
    monkeypatch.setattr(graph._Iterates, "cut", lambda self, df: written.append(cut(self, df)) or written[-1])
    got = {r.v: r.rank for r in basket_pagerank(spark.createDataFrame(rows, "b string, v string"), "b", "v").collect()}
    assert len(written) <= 35
    assert written[-1].count() == 201 + 31
    # A leaf gets its own share and a 200th of the hub's; the hub gets its own and all of the leaves'.
    unit = got["alone0"]
    hub = (1 + 0.85 * 200) / (1 - 0.85 ** 2)
    assert abs(got["hub"] / unit / hub - 1) < 1e-4
    assert abs(got["leaf7"] / unit / (1 + 0.85 * hub / 200) - 1) < 1e-4
    assert len(got) == 201 + 31 + 500 and abs(sum(got.values()) - 1) < 1e-4


def test_pair_counts_match_brute_force(spark):
    rows = _random_baskets()
    got = {(r.item_a, r.item_b): r.baskets for r in pair_counts(
        spark.createDataFrame(rows, "b string, v string"), "b", "v", 2).collect()}
    baskets = {}
    for b, v in set(rows):
        baskets.setdefault(b, set()).add(v)
    expect = {}
    for vs in baskets.values():
        for a in vs:
            for c in vs:
                if a < c:
                    expect[(a, c)] = expect.get((a, c), 0) + 1
    assert got == {k: v for k, v in expect.items() if v >= 2}
