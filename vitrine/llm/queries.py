"""The operators over the corpus tables: each query takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (decontaminate, language, lexical_search, lines, mixing, personal_data, phrases, quality_rules,
                         quality_votes, repeats, secret_scan, simhash, warc)
from vitrine.llm.texts import held_out


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all pages to WARC archives, reads them back and lists each page's record."""
    archives = warc.write_archives(_table(spark, base_dir, "pages"), "page_id", "html")
    return warc.read_chunks(archives).where("last").select(
        F.col("record_id").cast("bigint").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"), "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, as it stands or with other numbers and names."""
    return decontaminate.find_leaks(_table(spark, base_dir, "documents"), "doc_id", "text",
                                    _table(spark, base_dir, "benchmark"), "item_id", "text").drop("text_key")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The likelihood that each document is of good quality, learned from labelled ones."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    votes = quality_votes.fit_votes(docs, labels.where(~held_out("doc_id")), "doc_id", "text", "quality")
    return quality_votes.score_quality(docs, ["doc_id"], "text", votes).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from labelled ones."""
    docs = _table(spark, base_dir, "documents")
    model = language.fit_languages(docs.where(~held_out("doc_id")), "doc_id", "text", "lang")
    return language.identify(docs, ["doc_id"], "text", model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate class."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials and random strings in each document."""
    return secret_scan.scan_secrets(_table(spark, base_dir, "documents"), ["doc_id"], "text").drop("redacted")


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and the likelihood ratio of each document, against those labelled good."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    ratios = quality_rules.log_ratios(docs, "doc_id", "text", labels.where("quality = 1"), "doc_id")
    return quality_rules.rate_documents(docs, "doc_id", "text", ratios)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents repeated and shuffled so that small sources weigh more than their size."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"), "doc_id", "text", "source")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mail addresses, network addresses, payment cards and phone numbers in each document."""
    docs = _table(spark, base_dir, "documents")
    model = personal_data.fit_private_numbers(docs, "doc_id", "text")
    return personal_data.find_personal_data(docs, ["doc_id"], "text", model).drop("redacted")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, base_dir, "documents"), "doc_id", "text").select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses because another one keeps them, and a digest of the rest."""
    return lines.drop_shared_lines(_table(spark, base_dir, "documents"), "doc_id", "text").select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each language's strongest phrases of two or three words."""
    return phrases.top_phrases(_table(spark, base_dir, "documents"), "text", "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return lexical_search.search(_table(spark, base_dir, "documents"), "doc_id", "text",
                                 _table(spark, base_dir, "benchmark"), "item_id", "text")
