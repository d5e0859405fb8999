"""Jobs that write tables: merges rerun cleanly, loads resume, CSV round-trips, splits add up."""

import os

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from vitrine.operators.tables import current_version, read_current, remove_superseded, upsert
from vitrine.plans import jobs
from vitrine.sources.csv_io import read_dialect_csv, write_dialect_csv
from vitrine.sources.tables import MissingColumnError, read_table


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def test_upsert_updates_inserts_and_is_idempotent(spark, scratch):
    root = scratch + "/t"
    upsert(spark, root, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), ["k"])
    upsert(spark, root, spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string"), ["k"])
    assert multiset(read_current(spark, root)) == [(1, "a"), (2, "B"), (3, "c")]
    upsert(spark, root, spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string"), ["k"])
    assert multiset(read_current(spark, root)) == [(1, "a"), (2, "B"), (3, "c")]


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    root = f"{scratch}/t"
    rows = spark.range(2000).selectExpr("id as k", "cast(id as string) as v")
    upsert(spark, root, rows.union(spark.createDataFrame([(None, "n")], "k bigint, v string")), ["k"])
    first = set(read_current(spark, root).inputFiles())
    change = rows.withColumn("v", F.when(F.col("k") == 7, "seven").otherwise(F.col("v")))
    upsert(spark, root, change, ["k"])
    second = set(read_current(spark, root).inputFiles())
    assert len(first - second) == len(second - first) == 1
    assert multiset(read_current(spark, root).where("k = 7 or k is null")) == [(None, "n"), (7, "seven")]
    upsert(spark, root, change, ["k"])
    assert current_version(spark, root) == 2
    assert remove_superseded(spark, root) == 1
    assert read_current(spark, root).count() == 2001


@pytest.mark.parametrize("job", [jobs.order_fact_upsert, jobs.buyer_dimension_merge, jobs.buyer_history_scd2])
def test_merge_jobs_rerun_unchanged(spark, job):
    base = data_dir("sf0.001")
    first = multiset(job(spark, base))
    assert first == multiset(job(spark, base))


def test_order_facts_one_row_per_order(spark):
    base = data_dir("odd")
    facts = jobs.order_fact_upsert(spark, base)
    n_orders = read_table(spark, base, "shop_orders").select("order_id").distinct().count()
    assert facts.count() == facts.select("order_id").distinct().count() == n_orders


def test_scd2_versions_chain(spark):
    hist = jobs.buyer_history_scd2(spark, data_dir("odd"))
    rows = hist.collect()
    by_person = {}
    for r in rows:
        by_person.setdefault(r.customer_unique_id, []).append(r)
    for vs in by_person.values():
        vs.sort(key=lambda r: r.version)
        assert [r.version for r in vs] == list(range(1, len(vs) + 1))
        assert [r.is_current for r in vs] == [False] * (len(vs) - 1) + [True]
        for a, b in zip(vs, vs[1:]):
            assert a.valid_to == b.valid_from
            assert (a.zip_code_prefix, a.city, a.state) != (b.zip_code_prefix, b.city, b.state)


def test_incremental_load_resumes(spark):
    base = data_dir("sf0.001")
    spark.conf.set("vitrine.work.dir", spark.conf.get("vitrine.work.dir") + "/resume")
    stopped = jobs.incremental_daily_load(spark, base, days_per_batch=40, stop_after_batches=2)
    partial = stopped.count()
    final = multiset(jobs.incremental_daily_load(spark, base, days_per_batch=40))
    assert partial < len(final)
    spark.conf.set("vitrine.work.dir", spark.conf.get("vitrine.work.dir") + "/oneshot")
    assert final == multiset(jobs.incremental_daily_load(spark, base, days_per_batch=10_000))
    orders = read_table(spark, base, "shop_orders")
    from vitrine.functions.times import parse_time
    loadable = orders.where(parse_time("order_purchase_timestamp").isNotNull()).count()
    assert sum(r[1] for r in final) == loadable


def test_quarantine_and_good_rows_add_up(spark, scratch):
    base = data_dir("odd")
    bad = jobs.quarantine_bad_orders(spark, base, scratch)
    good = spark.read.parquet(scratch + "/good")
    assert good.count() + bad.count() == read_table(spark, base, "shop_orders").count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"bad_status", "bad_time"}


def test_csv_round_trip_is_exact(spark, scratch):
    base = data_dir("odd")
    back = jobs.csv_ingest_roundtrip(spark, base, scratch)
    assert multiset(back) == multiset(read_table(spark, base, "order_reviews"))
    parts = [f for f in os.listdir(scratch + "/reviews_csv") if f.startswith("part-")]
    assert len(parts) == 1


def test_csv_dialect_hard_text(spark, scratch):
    # Made-up review texts with quotes, commas, line breaks, spaces and null tokens.
    rows = [("r1", 'he said "no", then\nleft ', 5), ("r2", "  ", 1), ("r3", "NA", 2), ("r4", None, None),
            ("r5", "a\\", 3)]
    df = spark.createDataFrame(rows, "review_id string, msg string, score int")
    write_dialect_csv(df.repartition(3), scratch + "/c")
    first = sorted(f for f in os.listdir(scratch + "/c") if f.startswith("part-"))[0]
    assert open(os.path.join(scratch, "c", first), encoding="utf-8").read().startswith('﻿"review_id"')
    back = read_dialect_csv(spark, scratch + "/c", {"score": "int"})
    assert back.columns == ["review_id", "msg", "score"]
    assert multiset(back) == sorted([("r1", 'he said "no", then\nleft ', 5), ("r2", "  ", 1), ("r3", None, 2),
                                     ("r4", None, None), ("r5", "a\\", 3)], key=lambda t: t[0])


def test_missing_column_is_named(spark, scratch):
    spark.createDataFrame([("x",)], "order_id string").write.parquet(scratch + "/sellers.parquet")
    with pytest.raises(MissingColumnError, match="sellers.*seller_id"):
        read_table(spark, scratch, "sellers")


def test_extra_columns_pass_through(spark, scratch):
    spark.createDataFrame([("s", 1, "c", "SP", "x")],
                          "seller_id string, seller_zip_code_prefix long, seller_city string, "
                          "seller_state string, extra string").write.parquet(scratch + "/sellers.parquet")
    df = read_table(spark, scratch, "sellers")
    assert df.columns[-1] == "extra" and dict(df.dtypes)["seller_zip_code_prefix"] == "int"


def test_dedup_and_references(spark, scratch):
    base = data_dir("odd")
    got = {r.table_name: (r.rows_in, r.rows_out) for r in jobs.dedup_raw_tables(spark, base, scratch).collect()}
    for name, (rows_in, rows_out) in got.items():
        assert rows_out == read_table(spark, base, name).distinct().count() <= rows_in
    refs = {r.relation: r for r in jobs.validate_references(spark, base, scratch + "/refs").collect()}
    lines = read_table(spark, base, "order_lines")
    products = read_table(spark, base, "products").select("product_id")
    assert refs["order_lines.product_id"].orphan_rows == lines.join(products, "product_id", "left_anti").count()


def test_jobs_on_empty_orders(spark, scratch):
    from tests.fixture_tables import fixture_rows, write_fixture
    rows = fixture_rows()
    rows["shop_orders"] = []
    rows["order_payments"] = []
    base = write_fixture(spark, scratch + "/empty", rows)
    assert jobs.incremental_daily_load(spark, base).count() == 0
    from vitrine.plans import analytics, reports
    assert reports.long_receivables_query(spark, base).collect()[0].pct_do_gmv is None
    assert [r.value for r in analytics.order_value_deciles_query(spark, base).collect()] == [None] * 9
    assert reports.gmv_summary_query(spark, base).first().gmv_total_brl == 0.0


def test_incremental_load_takes_late_rows(spark, scratch):
    orders = read_table(spark, data_dir("sf0.001"), "shop_orders").orderBy("order_id")
    half, full = f"{scratch}/shop_orders.parquet", orders.collect()
    spark.conf.set("vitrine.work.dir", f"{scratch}/state")
    spark.createDataFrame(full[::2], orders.schema).write.parquet(half)
    jobs.incremental_daily_load(spark, scratch)
    spark.createDataFrame(full[1::2], orders.schema).write.mode("append").parquet(half)
    got = multiset(jobs.incremental_daily_load(spark, scratch))
    spark.conf.set("vitrine.work.dir", f"{scratch}/fresh")
    assert got == multiset(jobs.incremental_daily_load(spark, data_dir("sf0.001")))
    # Days whose rows have all left the input leave the target too.
    spark.conf.set("vitrine.work.dir", f"{scratch}/state")
    spark.createDataFrame(full, orders.schema).where("order_purchase_timestamp < '2018'").write.mode("overwrite").parquet(half)
    assert multiset(jobs.incremental_daily_load(spark, scratch)) == [r for r in got if str(r[0]) < "2018"]


def test_missing_column_is_noticed_after_a_rewrite(spark, scratch):
    sellers = read_table(spark, data_dir("sf0.001"), "sellers")
    sellers.write.parquet(f"{scratch}/sellers.parquet")
    assert read_table(spark, scratch, "sellers").count() == sellers.count()
    sellers.drop("seller_state").write.mode("overwrite").parquet(f"{scratch}/sellers.parquet")
    with pytest.raises(MissingColumnError, match="seller_state"):
        read_table(spark, scratch, "sellers")
