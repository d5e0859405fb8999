"""Streaming jobs give the batch answer, and a stop and restart neither loses nor repeats rows."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import data_dir
from vitrine.operators.tables import read_current
from vitrine.plans.reports import complaint_labels
from vitrine.sources.tables import read_table
from vitrine.streaming import jobs as S


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def _split_table(base, name, folder, parts):
    table = pq.read_table(os.path.join(base, f"{name}.parquet"))
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part{i:02d}.parquet"))
    return table.schema


def test_review_counts_survive_restart(spark, scratch):
    base = data_dir("odd")
    src = scratch + "/src"
    _split_table(base, "order_reviews", src, 4)
    schema = spark.read.parquet(src).schema
    sink, ckpt = scratch + "/sink", scratch + "/ckpt"
    # First run sees two files, is stopped, and the rest arrive before the restart.
    os.rename(src + "/part02.parquet", scratch + "/p2")
    os.rename(src + "/part03.parquet", scratch + "/p3")
    S.run_complete(S.daily_review_scores(S.folder_stream(spark, src, schema, "order_reviews")), sink, ckpt)
    os.rename(scratch + "/p2", src + "/part02.parquet")
    os.rename(scratch + "/p3", src + "/part03.parquet")
    S.run_complete(S.daily_review_scores(S.folder_stream(spark, src, schema, "order_reviews")), sink, ckpt)
    batch = S.daily_review_scores(read_table(spark, base, "order_reviews"))
    assert multiset(spark.read.parquet(sink)) == multiset(batch)


def test_dedup_payments_survive_restart(spark, scratch):
    base = data_dir("odd")
    src = scratch + "/src"
    _split_table(base, "order_payments", src, 3)
    schema = spark.read.parquet(src).schema
    os.rename(src + "/part02.parquet", scratch + "/p2")
    sink, ckpt = scratch + "/sink", scratch + "/ckpt"
    S.run_append(S.dedup_payments(S.folder_stream(spark, src, schema, "order_payments")), sink, ckpt)
    os.rename(scratch + "/p2", src + "/part02.parquet")
    S.run_append(S.dedup_payments(S.folder_stream(spark, src, schema, "order_payments")), sink, ckpt)
    got = spark.read.parquet(sink)
    assert multiset(got) == multiset(read_table(spark, base, "order_payments").distinct())


def test_alerts_equal_labels(spark):
    base = data_dir("odd")
    got = S.stream_one_star_alerts(spark, base)
    labels = complaint_labels(read_table(spark, base, "order_reviews"))
    assert multiset(got.select("review_id", "order_id", "motivo")) == multiset(labels)


def test_status_counts_equal_batch(spark):
    base = data_dir("odd")
    got = S.stream_order_status_counts(spark, base)
    orders = read_table(spark, base, "shop_orders")
    expect = orders.groupBy("order_status").agg(F.count_distinct("order_id").alias("orders"))
    assert multiset(got) == multiset(expect)


def test_hourly_revenue_equals_batch(spark):
    base = data_dir("sf0.001")
    got = S.stream_hourly_revenue(spark, base)
    expect = S.hourly_revenue(read_table(spark, base, "order_payments"), read_table(spark, base, "shop_orders"))
    assert multiset(got) == multiset(expect)


def test_sessions_split_at_the_gap(spark):
    import datetime as dt
    # Made-up purchases of two people; a4 arrives twice.
    t0 = dt.datetime(2018, 1, 1, 10, 0)
    m = [0, 29, 58, 89, 89, 100]
    orders = [(f"a{i}", "c1", t0 + dt.timedelta(minutes=x)) for i, x in enumerate(m[:4], 1)]
    orders += [("a4", "c1", t0 + dt.timedelta(minutes=89)), ("a5", "c1", t0 + dt.timedelta(minutes=100)),
               ("b1", "c2", t0), ("b2", "c2", t0 + dt.timedelta(minutes=30))]
    df = spark.createDataFrame([(o, c, ts.strftime("%Y-%m-%d %H:%M:%S")) for o, c, ts in orders],
                               "order_id string, customer_id string, order_purchase_timestamp string")
    people = spark.createDataFrame([("c1", "u1"), ("c2", "u2")], "customer_id string, customer_unique_id string")
    purchases = S.buyer_purchases(df, people)
    got = multiset(S.session_report(S.merge_sessions(purchases)).where("orders >= 2"))
    minutes = dt.timedelta(minutes=1)
    assert got == [("u1", t0, t0 + 88 * minutes, 3), ("u1", t0 + 89 * minutes, t0 + 130 * minutes, 2)]


def test_sessions_grow_batch_by_batch(spark, scratch):
    orders, people = (read_table(spark, data_dir("sf0.01"), n) for n in ("shop_orders", "shoppers"))
    # One person buys every twenty minutes, in an order that joins sessions late.
    busy = spark.range(40).selectExpr("concat('busy', id) as order_id", "'cb' as customer_id", "'delivered' as order_status",
                                      "date_format(timestamp'2018-01-01' + make_interval(0, 0, 0, 0, 0, id * 20), 'yyyy-MM-dd HH:mm:ss') as order_purchase_timestamp")
    orders = orders.select(busy.columns).union(busy)
    people = people.select("customer_id", "customer_unique_id").union(spark.createDataFrame([("cb", "ub")], "a string, b string"))
    for part in range(3):
        orders.where(F.pmod(F.xxhash64("order_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        S.run_sessions(S.buyer_purchases(stream, people), f"{scratch}/table", f"{scratch}/checkpoint")
    got = S.session_report(read_current(spark, f"{scratch}/table"))
    assert multiset(got) == multiset(S.session_report(S.merge_sessions(S.buyer_purchases(orders, people))))
    assert got.where("customer_unique_id = 'ub'").select("orders").collect() == [(40,)]


def test_table_folder_streams(spark, scratch):
    from tests.fixture_tables import write_fixture
    base = write_fixture(spark, scratch + "/fixture")
    got = S.stream_order_status_counts(spark, base)
    assert multiset(got) == [("canceled", 1), ("delivered", 5)]
