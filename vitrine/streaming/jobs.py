"""Streaming jobs: review counts, one-star alerts, order status counts, buyer sessions,
payment dedup and hourly revenue.

Each job reads a table folder as a file stream (new files are new rows), keeps
its progress and state in a checkpoint, and lands its output in a sink that
survives restarts: append-only Parquet for event outputs (exactly once with the
checkpoint), and a table replaced per micro-batch for running aggregates.  A run
processes everything available and stops; running it again resumes from the
checkpoint, so rows are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import money
from vitrine.plans.jobs import state_dir
from vitrine.functions.text import MESSAGE_PLACEHOLDER, complaint_reason
from vitrine.functions.times import hour_start, micros_between, parse_time
from vitrine.operators.tables import last_source, read_current, read_keys, upsert
from vitrine.session import remove_made_here, write_and_read
from vitrine.sources.tables import conform, read_table, table_path

SESSION_GAP_MINUTES = 30


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table ``name`` under ``base_dir`` as a stream of rows (one file per table
    version; a folder of files is read file by file)."""
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return conform(reader.parquet(path), name)
    # A single file is streamed from its folder, picked out by name.
    return conform(reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/") + "/"), name)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def folder_stream(spark: SparkSession, folder: str, schema, name: str,
                  max_files_per_trigger: int | None = 1) -> DataFrame:
    """A folder of Parquet files as a stream, one file per micro-batch by default."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(folder), name)


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state (seen keys, running counts, sessions) in RocksDB on local disk
    instead of the JVM heap, unless the session already names a provider of its own.
    Seen-key state grows with the number of distinct keys, so it must not live on the heap."""
    current = spark.conf.get(_STATE_PROVIDER, _DEFAULT_PROVIDER)
    if current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB_PROVIDER)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_append(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Appends new rows to a Parquet sink, exactly once per input row."""
    prefer_rocksdb_state(df.sparkSession)
    q = (df.writeStream.format("parquet").outputMode("append").option("path", sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _drain(q)


def run_complete(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Keeps the full current result of an aggregate in a Parquet table, replaced each batch."""
    def replace(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    prefer_rocksdb_state(df.sparkSession)
    q = (df.writeStream.outputMode("complete").foreachBatch(replace)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _drain(q)


# ---------------------------------------------------------------- transformations

def daily_review_scores(reviews: DataFrame) -> DataFrame:
    """Running count of reviews per creation day and score; late rows still count."""
    t = parse_time("review_creation_date")
    return (reviews.where(t.isNotNull() & F.col("review_score").isNotNull())
            .groupBy(F.to_date(t).alias("review_day"), "review_score")
            .agg(F.count(F.lit(1)).alias("reviews")))


def one_star_alerts(reviews: DataFrame) -> DataFrame:
    """One alert per qualifying one-star review row: its reason and parsed creation time."""
    msg = F.col("review_comment_message")
    return (reviews.where((F.col("review_score") == 1) & msg.isNotNull()
                          & (msg != F.lit(MESSAGE_PLACEHOLDER)))
            .select("review_id", "order_id",
                    parse_time("review_creation_date").alias("review_creation_date"),
                    complaint_reason(msg).alias("motivo")))


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per status; repeated order ids are dropped against checkpointed state."""
    return (orders.dropDuplicates(["order_id"]).groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("orders")))


def buyer_purchases(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Each order once, as a session of its own: person, first and last purchase, orders."""
    t = parse_time("order_purchase_timestamp")
    people = shoppers.select("customer_id", "customer_unique_id").distinct()
    return (orders.select("order_id", "customer_id", t.alias("ts")).where(F.col("ts").isNotNull())
            .dropDuplicates(["order_id"]).join(people, "customer_id")
            .select("customer_unique_id", F.col("ts").alias("first"), F.col("ts").alias("last"),
                    F.lit(1).cast("bigint").alias("orders")))


def merge_sessions(sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of one person that lie less than ``gap_minutes`` apart become one."""
    own = Window.partitionBy("customer_unique_id").orderBy("first", "last")
    before = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((micros_between(before, "first") >= gap_minutes * 60_000_000).cast("int"), F.lit(1))
    numbered = sessions.withColumn("_opens", opens).withColumn(
        "_session", F.sum("_opens").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("customer_unique_id", "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("orders").alias("orders")).drop("_session")


def session_report(sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions with their start and their end, one full gap after the last purchase."""
    return sessions.select("customer_unique_id", F.col("first").alias("session_start"),
                           F.timestamp_add("MINUTE", F.lit(gap_minutes), F.col("last")).alias("session_end"), "orders")


def run_sessions(purchases: DataFrame, table: str, checkpoint: str) -> None:
    """Merges each micro-batch of purchases into the sessions of the people in it.

    Only the buckets of the session table that hold these people are read and written, and
    late purchases can still join two sessions.  A batch that was merged before a stop is
    not merged again."""
    def merge(batch: DataFrame, number: int) -> None:
        spark, source = batch.sparkSession, f"batch {number}"
        if last_source(spark, table) == source:
            return
        fresh, path = write_and_read(batch)
        stored = read_keys(spark, table, fresh, ["customer_unique_id"])
        changed = merge_sessions(fresh if stored is None else fresh.unionByName(stored))
        upsert(spark, table, changed, ["customer_unique_id"], source)
        remove_made_here(spark, path)

    prefer_rocksdb_state(purchases.sparkSession)
    q = (purchases.writeStream.outputMode("append").foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _drain(q)


def dedup_payments(payments: DataFrame) -> DataFrame:
    """Payments without repeated (order_id, payment_sequential) rows."""
    return payments.dropDuplicates(["order_id", "payment_sequential"]).select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


def hourly_revenue(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments and revenue per hour of the order's purchase time (stream-static join)."""
    hours = (orders.select("order_id", parse_time("order_purchase_timestamp").alias("ts")).distinct()
             .where(F.col("ts").isNotNull())
             .select("order_id", hour_start("ts").alias("window_start")))
    return (payments.join(hours, "order_id").groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum(money("payment_value")).alias("_rev"))
            .select("window_start", "payments", F.col("_rev").cast("double").alias("revenue")))


# ---------------------------------------------------------------- entries (spark, base_dir)

def _dirs(spark, job, base_dir):
    root = state_dir(spark, job, base_dir)
    return f"{root}/sink", f"{root}/checkpoint"


def stream_daily_review_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ckpt = _dirs(spark, "stream_daily_review_scores", base_dir)
    run_complete(daily_review_scores(table_stream(spark, base_dir, "order_reviews")), sink, ckpt)
    return spark.read.parquet(sink)


def stream_one_star_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ckpt = _dirs(spark, "stream_one_star_alerts", base_dir)
    reviews = table_stream(spark, base_dir, "order_reviews")
    run_append(one_star_alerts(reviews), sink, ckpt)
    return spark.read.parquet(sink)


def stream_order_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ckpt = _dirs(spark, "stream_order_status_counts", base_dir)
    run_complete(order_status_counts(table_stream(spark, base_dir, "shop_orders")), sink, ckpt)
    return spark.read.parquet(sink)


def stream_buyer_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    table, ckpt = _dirs(spark, "stream_buyer_sessions", base_dir)
    purchases = buyer_purchases(table_stream(spark, base_dir, "shop_orders"), read_table(spark, base_dir, "shoppers"))
    run_sessions(purchases, table, ckpt)
    sessions = read_current(spark, table)
    if sessions is None:
        sessions = spark.createDataFrame([], purchases.schema)
    return session_report(sessions).where(F.col("orders") >= 2)


def stream_dedup_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ckpt = _dirs(spark, "stream_dedup_payments", base_dir)
    run_append(dedup_payments(table_stream(spark, base_dir, "order_payments")), sink, ckpt)
    return spark.read.parquet(sink)


def stream_hourly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ckpt = _dirs(spark, "stream_hourly_revenue", base_dir)
    run_complete(hourly_revenue(table_stream(spark, base_dir, "order_payments"),
                                read_table(spark, base_dir, "shop_orders")), sink, ckpt)
    return spark.read.parquet(sink)
