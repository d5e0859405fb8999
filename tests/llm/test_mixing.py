from collections import Counter
from math import exp

from pyspark.sql import functions as F

from tests.llm.corpus import ODD, documents
from vitrine.llm import mixing


def _sources(spark, sizes):
    return documents(spark, [(i * 100_000 + j, f"t{i} {j}", "en", f"s{i}", 3, "x", 1) for i, n in enumerate(sizes) for j in range(n)])


def test_weights_are_met_and_counts_are_poisson(spark):
    docs = _sources(spark, [9000, 900, 100])
    mixed = mixing.mix_sources(docs, "doc_id", "text", "source", {"s0": 1, "s1": 2, "s2": 1}).collect()
    shares = Counter(r.source for r in mixed)
    assert abs(len(mixed) - 10_000) < 500
    assert all(abs(shares[s] / len(mixed) - w) < 0.03 for s, w in {"s0": 0.25, "s1": 0.5, "s2": 0.25}.items())
    copies = Counter(Counter(r.doc_id for r in mixed if r.source == "s0").values())
    rate = 0.25 * 10_000 / 9000
    assert abs(copies[1] / 9000 - rate * exp(-rate)) < 0.02 and abs(copies[2] / 9000 - rate**2 / 2 * exp(-rate)) < 0.01
    assert max(r.copy_no for r in mixed) == max(Counter(r.doc_id for r in mixed).values())


def test_shuffled_and_repeatable(spark):
    docs = _sources(spark, [400, 400])
    first, again = ([(r.doc_id, r.copy_no) for r in mixing.mix_sources(d, "doc_id", "text", "source").collect()]
                    for d in (docs, docs.repartition(7)))
    assert sorted(first) == sorted(again)
    ids = [d for d, _ in first]
    assert sum(a < b for a, b in zip(ids, ids[1:])) < 0.6 * len(ids)


def test_distribution_function(spark):
    for rate in (0.0, 0.3, 5.0, 900.0):
        cdf = spark.range(1).select(mixing.poisson_cdf(F.lit(rate)).alias("c")).first().c
        assert abs(cdf[-1] - 1) < 1e-9 and abs(sum(1 - c for c in cdf) - rate) < 1e-6 * max(1, rate)


def test_odd_rows_and_empty_table(spark):
    found = mixing.mix_sources(documents(spark, ODD * 30), "doc_id", "text", "source", copy_col=None)
    assert found.columns == documents(spark, []).columns and found.where("source is null").count() > 0
    assert mixing.mix_sources(documents(spark, []), "doc_id", "text", "source").count() == 0
    assert mixing.mix_sources(documents(spark, ODD), "doc_id", "text", "source", {"other": 1}).count() == 0
