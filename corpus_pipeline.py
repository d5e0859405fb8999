"""Prepares the documents table for training: a chain of stages over whole tables.

Each stage takes the documents its predecessor kept, as (spark, docs, base_dir), and
returns those it keeps.  ``run`` writes each stage's result as Parquet in the shared
checkpoint folder and hands it, read again, to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontaminate, language, mixing, secret_scan, simhash
from vitrine.session import write_and_read

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: null texts, texts without letters, doubtful ones."""
    model = language.fit_languages(docs, "doc_id", "text", "lang")
    named = docs.select(*COLUMNS, F.col("text").alias("_body"))
    return language.identify(named, list(COLUMNS), "_body", model).where("not rejected").select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class: that with the smallest id.

    Rows are told apart by id and text, so different texts without an id, or with the
    same one, count as different documents.  A null id comes after all others.
    """
    keyed = docs.select(*COLUMNS, F.xxhash64("text").alias("_key"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col("_key").alias("key"))
    classes = simhash.near_duplicates(keyed.select(row.alias("_row"), "text"), "_row", "text")
    first = classes.select(F.col("component_id.id").alias("_first_id"), F.col("component_id.key").alias("_first_key")).distinct()
    same = (F.col("_key") == F.col("_first_key")) & F.col("doc_id").eqNullSafe(F.col("_first_id"))
    return keyed.join(first, same, "left_semi").dropDuplicates(["doc_id", "_key"]).select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark question."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    leaks = decontaminate.find_leaks(docs, "doc_id", "text", benchmark, "item_id", "text").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return docs.select(*COLUMNS).join(write_and_read(leaks)[0], same, "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces credentials and random strings in the texts; keeps every document."""
    scanned = secret_scan.scan_secrets(docs, [c for c in COLUMNS if c != "text"], "text")
    changed = F.when(F.col("spans") != "", F.length("redacted")).otherwise(F.col("n_chars"))
    return scanned.select("doc_id", F.col("redacted").alias("text"), "lang", "source",
                          changed.cast(docs.schema["n_chars"].dataType).alias("n_chars"))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats documents so that small sources weigh more, and shuffles them."""
    return mixing.mix_sources(docs.select(*COLUMNS), "doc_id", "text", "source")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; returns the training mixture."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs, _ = write_and_read(stage(spark, docs, base_dir))
    return docs
