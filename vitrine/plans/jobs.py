"""Batch jobs that write tables: catalog checks, quarantine, reference checks, dedup,
incremental daily loads, keyed merges, CSV round trips and the whole report run.

Jobs that keep state between runs (merge targets, the incremental load) keep it
under the work folder (``vitrine.work.dir``, else under ``spark.checkpoint.dir``),
in a folder named after the input location so that different inputs never mix.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numbers import money_sum
from vitrine.functions.times import at_least_one_day_late, unparseable
from vitrine.operators.bucketed import BucketedTables
from vitrine.operators.ordering import with_global_position, with_previous
from vitrine.operators.tables import upsert
from vitrine.plans.clean import DELIVERED, parse_order_times
from vitrine.operators.relational import small_sorted
from vitrine.plans.reports import reports_from_tables
from vitrine.session import new_run_dir, remove_made_here, work_dir, write_and_read
from vitrine.sources.csv_io import (read_dialect_csv, report_file_summary, write_dialect_csv,
                                    write_report_csv)
from vitrine.sources.tables import (ORDER_TIME_COLUMNS, RAW_TABLES, load_catalog,
                                    load_catalog_shapes, read_table)

ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
                  "created", "approved"]

# Foreign keys between the raw tables: (child table, child column, parent table, parent column).
RELATIONS = [
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "shoppers", "customer_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
]


# Layout version of kept state (checkpoints, targets, sinks); a new version starts clean.
STATE_VERSION = 6


def state_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """Persistent folder of a stateful job for one input location."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/v{STATE_VERSION}/{tag}"


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- catalog and quality

def load_catalog_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reads the eight raw tables with required columns checked; rows and columns per table."""
    return load_catalog_shapes(spark, base_dir)


def split_bad_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with parsed times, bad rows with their raw columns and a reason)."""
    status_ok = F.coalesce(F.col("order_status").isin(ORDER_STATUSES), F.lit(False))
    time_bad = F.lit(False)
    for c in ORDER_TIME_COLUMNS:
        time_bad = time_bad | unparseable(c)
    reason = F.when(~status_ok, F.lit("bad_status")).when(time_bad, F.lit("bad_time"))
    tagged = orders.withColumn("reason", reason)
    good = parse_order_times(tagged.where(F.col("reason").isNull()).drop("reason"))
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def quarantine_bad_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes good orders (times parsed) and bad orders (with a reason) to separate tables
    and returns the bad rows."""
    out = out_dir or new_run_dir(spark, "quarantine_bad_orders")
    good, bad = split_bad_orders(read_table(spark, base_dir, "shop_orders"))
    good.write.mode("overwrite").parquet(f"{out}/good")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def validate_references(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Null and dangling keys per relation between the raw tables; the dangling rows are
    written to a findings table."""
    out = out_dir or new_run_dir(spark, "validate_references")
    cat = load_catalog(spark, base_dir)
    summaries, orphans = [], []
    for child, ccol, parent, pcol in RELATIONS:
        rel, par = f"{child}.{ccol}", f"{parent}.{pcol}"
        keys = cat[parent].select(F.col(pcol).alias(ccol)).where(F.col(ccol).isNotNull()).distinct()
        orphan = cat[child].where(F.col(ccol).isNotNull()).join(keys, ccol, "left_anti")
        orphans.append(orphan.select(F.lit(rel).alias("relation"), F.col(ccol).alias("key"),
                                     F.to_json(F.struct(*cat[child].columns)).alias("row")))
        counts = cat[child].agg(F.count(F.lit(1)).alias("child_rows"),
                                F.count_if(F.col(ccol).isNull()).alias("null_keys"))
        summaries.append((rel, par, counts))
    _union_all(orphans).write.mode("overwrite").parquet(f"{out}/orphans")
    found = spark.read.parquet(f"{out}/orphans").groupBy("relation").agg(
        F.count(F.lit(1)).alias("orphan_rows"))
    summary = _union_all([c.select(F.lit(r).alias("relation"), F.lit(p).alias("parent"), "child_rows",
                                   "null_keys") for r, p, c in summaries])
    return summary.join(found, "relation", "left").select(
        "relation", "parent", "child_rows", "null_keys",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"))


def dedup_raw_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each raw table without exactly repeated rows; rows read and kept per table."""
    out = out_dir or new_run_dir(spark, "dedup_raw_tables")
    parts = []
    for name in RAW_TABLES:
        raw = read_table(spark, base_dir, name)
        raw.distinct().write.mode("overwrite").parquet(f"{out}/{name}")
        kept = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows_out"))
        parts.append(raw.agg(F.count(F.lit(1)).alias("rows_in")).crossJoin(kept).select(
            F.lit(name).alias("table_name"), "rows_in", "rows_out"))
    return _union_all(parts)


# ---------------------------------------------------------------- incremental load

def incremental_daily_load(spark: SparkSession, base_dir: str, days_per_batch: int = 92,
                           stop_after_batches: int | None = None) -> DataFrame:
    """Loads orders into a table partitioned by purchase date, oldest days first.

    The input is read once and staged by purchase date for this run; each batch
    of days then reads only its own staged partitions, overwrites exactly those
    partitions of the target, and records the days as finished with a digest of their rows.
    A restart skips days whose rows are unchanged, loads days again that got late
    rows and redoes a batch cut short, so rows are never lost or doubled.  Rows whose purchase time does not parse go to a reject table.
    ``stop_after_batches`` simulates a stop after that many batches.
    """
    root = state_dir(spark, "incremental_daily_load", base_dir)
    staging = new_run_dir(spark, "incremental_daily_load_staging")
    raw = read_table(spark, base_dir, "shop_orders")
    dated = (parse_order_times(raw.withColumn("raw_purchase_text", F.col("order_purchase_timestamp")))
             .withColumn("purchase_date", F.to_date("order_purchase_timestamp")))
    dated.write.mode("overwrite").partitionBy("purchase_date").parquet(staging)
    staged = spark.read.schema(dated.schema).parquet(staging)
    (staged.where(F.col("purchase_date").isNull()).drop("purchase_date")
     .write.mode("overwrite").parquet(f"{root}/rejects"))
    good = staged.where(F.col("purchase_date").isNotNull()).drop("raw_purchase_text")
    finished = _finished_days(spark, root)
    # One row per calendar day: bounded by the calendar, not by the data volume.
    days = {r.purchase_date: r.digest for r in good.groupBy("purchase_date").agg(
        F.sum(F.xxhash64(*good.columns).cast("decimal(20,0)")).cast("string").alias("digest")).collect()}
    pending = sorted(d for d, digest in days.items() if finished.get(d) != digest)
    for i in range(0, len(pending), days_per_batch):
        if stop_after_batches is not None and i // days_per_batch >= stop_after_batches:
            break
        batch = pending[i:i + days_per_batch]
        (good.where(F.col("purchase_date").isin(batch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("purchase_date")
         .parquet(f"{root}/target"))
        _log_days(spark, root, [(d, days[d]) for d in batch])
    # Days that left the input keep their files, but the log says they hold no rows any more.
    gone = [d for d, digest in finished.items() if digest is not None and d not in days]
    if gone:
        _log_days(spark, root, [(d, None) for d in gone])
    remove_made_here(spark, staging)
    if not days and not finished:
        return spark.createDataFrame([], "purchase_date date, orders bigint, distinct_orders bigint")
    loaded = [d for d, digest in _finished_days(spark, root).items() if digest is not None]
    target = spark.read.parquet(f"{root}/target").where(F.col("purchase_date").isin(loaded))
    return target.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("order_id").alias("distinct_orders"))


def _log_days(spark: SparkSession, root: str, days: list[tuple]) -> None:
    spark.createDataFrame(days, "day date, digest string").withColumn(
        "loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/finished_days")


def _finished_days(spark: SparkSession, root: str) -> dict:
    """Digest of the rows each finished day was last loaded with; none before the first run."""
    try:
        log = spark.read.parquet(f"{root}/finished_days")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return dict(log.groupBy("day").agg(F.max_by("digest", "loaded_at")).collect())


# ---------------------------------------------------------------- keyed merges

def order_facts(orders_raw: DataFrame, payments: DataFrame, lines: DataFrame, reviews: DataFrame,
                shoppers: DataFrame) -> DataFrame:
    """One fact row per order: buyer, status, purchase time, paid total, lines, item value,
    freight, mean review score and the late flag (delivered orders only)."""
    orders = parse_order_times(orders_raw.distinct())
    people = shoppers.select("customer_id", "customer_unique_id").distinct()
    paid = payments.distinct().groupBy("order_id").agg(money_sum("payment_value").alias("payment_total"))
    items = lines.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), money_sum("price").alias("item_value"),
        money_sum("freight_value").alias("freight_total"))
    scores = reviews.distinct().groupBy("order_id").agg(F.avg("review_score").alias("review_score"))
    late = F.when(F.col("order_status") == F.lit(DELIVERED),
                  at_least_one_day_late("order_delivered_customer_date", "order_estimated_delivery_date"))
    return (orders.join(people, "customer_id", "left").join(paid, "order_id", "left")
            .join(items, "order_id", "left").join(scores, "order_id", "left")
            .select("order_id", "customer_unique_id", "order_status", "order_purchase_timestamp",
                    "payment_total", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                    F.coalesce("item_value", F.lit(0.0)).alias("item_value"),
                    F.coalesce("freight_total", F.lit(0.0)).alias("freight_total"),
                    "review_score", late.alias("late")))


def order_fact_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the order facts into the order fact table by order_id and returns it."""
    facts = order_facts(*[read_table(spark, base_dir, n) for n in
                          ["shop_orders", "order_payments", "order_lines", "order_reviews", "shoppers"]])
    return upsert(spark, state_dir(spark, "order_fact_upsert", base_dir) + "/target", facts, ["order_id"])


def _person_orders(orders_raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    orders = parse_order_times(orders_raw.distinct()).where(F.col("order_purchase_timestamp").isNotNull())
    return orders.join(shoppers.distinct(), "customer_id").select(
        "customer_unique_id", "order_id", F.col("order_purchase_timestamp").alias("ts"),
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))


def buyer_dimension(orders_raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One row per person: distinct orders, first and last purchase and the address of the
    latest order (ties to the greatest order id)."""
    po = _person_orders(orders_raw, shoppers)
    latest = F.max_by(F.struct("zip_code_prefix", "city", "state"), F.struct("ts", "order_id"))
    return po.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"), F.min("ts").alias("first_purchase"),
        F.max("ts").alias("last_purchase"), latest.alias("a")).select(
        "customer_unique_id", "orders", "first_purchase", "last_purchase",
        "a.zip_code_prefix", "a.city", "a.state")


def buyer_dimension_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the current buyer rows into the buyer dimension by customer_unique_id."""
    dim = buyer_dimension(read_table(spark, base_dir, "shop_orders"), read_table(spark, base_dir, "shoppers"))
    return upsert(spark, state_dir(spark, "buyer_dimension_merge", base_dir) + "/target", dim,
                  ["customer_unique_id"])


def buyer_address_history(orders_raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Address versions per person: a new version starts at every order whose address differs
    from the previous order's (null equals null); valid_to is the next version's start."""
    po = _person_orders(orders_raw, shoppers)
    addr = ["zip_code_prefix", "city", "state"]
    prev = with_previous(po, ["customer_unique_id"], ["ts", "order_id"], ["order_id"] + addr)
    same = F.col("prev_order_id").isNotNull()
    for a in addr:
        same = same & F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    starts = prev.where(~same).select("customer_unique_id", "ts", "order_id", *addr)
    pos = with_global_position(starts, [F.asc("customer_unique_id"), F.asc("ts"), F.asc("order_id")])
    first = pos.groupBy("customer_unique_id").agg(F.min("_pos").alias("_first"))
    versions = pos.join(first, "customer_unique_id").select(
        "customer_unique_id", (F.col("_pos") - F.col("_first") + 1).cast("int").alias("version"),
        *addr, F.col("ts").alias("valid_from"))
    nxt = versions.select("customer_unique_id", (F.col("version") - 1).alias("version"),
                          F.col("valid_from").alias("valid_to"))
    return versions.join(nxt, ["customer_unique_id", "version"], "left").select(
        "customer_unique_id", "version", *addr, "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def buyer_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the address versions into the history table by (person, version): the former
    current version is closed and the new one inserted."""
    hist = buyer_address_history(read_table(spark, base_dir, "shop_orders"),
                                 read_table(spark, base_dir, "shoppers"))
    return upsert(spark, state_dir(spark, "buyer_history_scd2", base_dir) + "/target", hist,
                  ["customer_unique_id", "version"])


# ---------------------------------------------------------------- CSV

REVIEW_TYPES = {"review_score": "int"}


def csv_ingest_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the reviews as CSV in the input dialect and reads them back typed."""
    out = out_dir or new_run_dir(spark, "csv_ingest_roundtrip")
    reviews = read_table(spark, base_dir, "order_reviews")
    write_dialect_csv(reviews.select(*[c for c, _ in RAW_TABLES["order_reviews"]]), f"{out}/reviews_csv")
    return read_dialect_csv(spark, f"{out}/reviews_csv", REVIEW_TYPES)


# ---------------------------------------------------------------- the whole run

def export_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Computes all thirteen reports, then writes each as a headed CSV file under its key,
    replacing earlier output, and reads each file back (header, records, mark)."""
    written = _run_reports(spark, base_dir, out_dir)
    return _union_all([report_file_summary(spark, path).select(F.lit(key).alias("report"), "header",
                                                                 "data_lines", "has_bom")
                       for key, path, _ in written])


def run_all_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole batch run: read, clean, enrich, compute the thirteen reports, write them.
    Returns the data rows of each written report, in report order."""
    written = _run_reports(spark, base_dir, out_dir)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(i).alias("_i"), F.lit(key).alias("report"), "rows")
        for i, (key, _, df) in enumerate(written)]
    return small_sorted(_union_all(parts), "_i").drop("_i")


def _run_reports(spark: SparkSession, base_dir: str,
                 out_dir: str | None) -> list[tuple[str, str, DataFrame]]:
    out = out_dir or state_dir(spark, "reports", base_dir)
    # Every report is computed before any earlier output is replaced, so a failure
    # leaves old outputs whole.
    with BucketedTables(spark, "order_id") as kept:
        computed = [(key, write_and_read(report)[0]) for key, report in reports_from_tables(spark, base_dir, kept)]
    written = []
    for key, df in computed:
        path = f"{out}/{key}"
        write_report_csv(df, path)
        written.append((key, path, df))
    return written
