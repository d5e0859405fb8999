"""Queries whose output is bounded rather than fixed: sketches, samples, text groupings, models."""

import collections
import datetime as dt
import re
import unicodedata

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.support import data_dir
from vitrine.functions.times import parse_time
from vitrine.plans import analytics, models, reports, reviews
from vitrine.sources.tables import read_table

BASE = "sf0.01"


def test_approx_distinct_buyers_within_bounds(spark):
    base = data_dir(BASE)
    got = {r.ano_mes: r.buyers for r in analytics.approx_distinct_buyers_monthly_query(spark, base).collect()}
    orders = read_table(spark, base, "shop_orders")
    exact = (orders.withColumn("t", parse_time("order_purchase_timestamp")).where("t is not null")
             .join(read_table(spark, base, "shoppers"), "customer_id")
             .groupBy(F.date_format("t", "yyyy-MM").alias("m")).agg(F.count_distinct("customer_unique_id").alias("n")))
    exact = {r.m: r.n for r in exact.collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles_rank_bounds(spark):
    base = data_dir(BASE)
    vals = sorted(r.payment_total for r in reports.order_payment_totals_query(spark, base).collect())
    n = len(vals)
    for r in analytics.approx_ticket_quantiles_query(spark, base).collect():
        assert r.value in vals
        lo, hi = vals.index(r.value), n - 1 - vals[::-1].index(r.value)
        assert lo <= r.q * n + 0.01 * n and hi >= r.q * n - 0.01 * n - 1


def test_heavy_hitters(spark):
    base = data_dir(BASE)
    lines = read_table(spark, base, "order_lines")
    n = lines.count()
    counts = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in analytics.heavy_hitter_products_query(spark, base).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert p not in got


def test_stratified_sample_bounds_and_reproducible(spark):
    base = data_dir(BASE)
    s1 = analytics.stratified_order_sample_query(spark, base)
    rows = s1.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, analytics.stratified_order_sample_query(spark, base).collect()))
    assert len(rows) == len({r.order_id for r in rows})
    pop = (read_table(spark, base, "shop_orders").join(read_table(spark, base, "shoppers"), "customer_id")
           .where("customer_state is not null").select("order_id", "customer_state").distinct())
    sizes = collections.Counter(r.customer_state for r in pop.collect())
    got = collections.Counter(r.customer_state for r in rows)
    for st, n in sizes.items():
        assert abs(got[st] - 0.1 * n) <= 4 * np.sqrt(0.09 * n) + 2


def test_complaint_terms_brute_force(spark):
    base = data_dir("odd")
    rev = read_table(spark, base, "order_reviews").where(
        "review_score = 1 and review_comment_message is not null and review_comment_message <> 'Sem comentário'")
    counts = collections.Counter()
    for r in rev.collect():
        text = unicodedata.normalize("NFC", r.review_comment_message).lower()
        counts.update({w for w in re.findall(r"[^\W_]+", text) if len(w) >= 3})
    expect = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    got = [(r.term, r.reviews) for r in analytics.complaint_terms_query(spark, base).orderBy("rank").collect()]
    assert got == expect


def test_city_groups(spark):
    base = data_dir("odd")
    got = analytics.city_name_normalization_query(spark, base).collect()
    shoppers = read_table(spark, base, "shoppers")
    assert sum(r.rows for r in got) == shoppers.count()
    for r in got:
        assert r.spellings == sorted(set(r.spellings))


def test_near_duplicates_are_similar(spark):
    got = reviews.near_duplicate_reviews(spark, data_dir("odd")).collect()
    assert got
    groups = collections.defaultdict(set)
    for r in got:
        groups[r.group_id].add(r.review_comment_message.strip().lower())
    assert all(len(texts) >= 2 for texts in groups.values())


def test_low_score_model_auc(spark):
    base = data_dir(BASE)
    scored = models.low_score_model_query(spark, base)
    labels = models.low_score_examples(*[read_table(spark, base, n) for n in [
        "order_reviews", "shop_orders", "order_lines", "order_payments", "shoppers", "products", "sellers"]])
    joined = scored.join(labels.select("review_id", "order_id", "label"), ["review_id", "order_id"])
    assert joined.count() == scored.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label").evaluate(joined)
    assert auc >= 0.65


def test_delivery_days_model_beats_median(spark):
    base = data_dir(BASE)
    pred = models.delivery_days_model_query(spark, base)
    ex = models.delivery_examples(*[read_table(spark, base, n) for n in [
        "shop_orders", "order_lines", "products", "sellers", "shoppers"]])
    median = ex.where(models._split()).agg(F.median("label")).first()[0]
    r = pred.join(ex.select("order_id", "label"), "order_id").agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("label"))).alias("m"),
        F.avg(F.abs(F.lit(median) - F.col("label"))).alias("b")).first()
    assert r.m <= 0.9 * r.b


@pytest.mark.parametrize("query", [models.low_score_model_query, models.delivery_days_model_query])
def test_models_read_their_examples_from_a_table(spark, query, monkeypatch):
    """Each training task carries the plan of its rows, so that plan must not hold the joins behind them."""
    plans = []
    fit = models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, df: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or fit(self, df))
    query(spark, data_dir("sf0.001"))
    assert len(plans) == 1 and "Scan parquet" in plans[0]
    assert "Join" not in plans[0] and "Aggregate" not in plans[0]


def test_repurchase_scores_one_order_people(spark):
    base = data_dir("sf0.001")
    got = models.repurchase_propensity_query(spark, base).collect()
    assert got and all(0.0 <= r.p_repurchase <= 1.0 for r in got)


def test_review_sentiment_auc(spark):
    reviews_raw = read_table(spark, data_dir(BASE), "order_reviews")
    scored = models.review_sentiment_model(reviews_raw)
    labels = models.review_messages(reviews_raw).where("label is not null").select("review_id", "order_id", "label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_unhappy", labelCol="label").evaluate(
        scored.join(labels, ["review_id", "order_id"]))
    assert auc >= 0.9
    assert scored.where("p_unhappy is null or p_unhappy not between 0 and 1").isEmpty()


def test_review_sentiment_without_past_reviews(spark):
    # Made-up reviews, both written after the split time.
    rows = [("r1", "o1", 1, None, "péssimo", "2018-06-01 00:00:00", None), ("r2", "o2", None, None, "...", "2018-06-02 00:00:00", None)]
    schema = read_table(spark, data_dir("sf0.001"), "order_reviews").schema
    got = models.review_sentiment_model(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r) for r in got) == [("r1", "o1", 0.5), ("r2", "o2", 0.5)]


def test_demand_forecast_beats_long_run_mean(spark):
    orders_raw, shoppers = [read_table(spark, data_dir(BASE), n) for n in ["shop_orders", "shoppers"]]
    got = {(r.customer_state, r.week_start): r.expected_orders for r in models.demand_forecast(orders_raw, shoppers).collect()}
    states, weeks = {s for s, _ in got}, {w for _, w in got}
    assert len(weeks) == 8 and len(got) == 8 * len(states)
    day = parse_time("order_purchase_timestamp")
    placed = (orders_raw.distinct().join(shoppers.distinct(), "customer_id").where(day.isNotNull())
              .groupBy("customer_state", F.to_date(F.date_trunc("week", day)).alias("week")).count().collect())
    actual = {(r.customer_state, r.week): r["count"] for r in placed}
    first, last = dt.date(2017, 1, 2), dt.date(2018, 6, 25)
    mean = {s: sum(n for (t, w), n in actual.items() if t == s and first <= w <= last) / 78 for s in states}
    error = sum(abs(got[k] - actual.get(k, 0)) for k in got)
    assert error <= 0.8 * sum(abs(mean[s] - actual.get((s, w), 0)) for s, w in got)
