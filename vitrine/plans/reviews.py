"""Near-duplicate review messages.

Exact repeats are collapsed first (one row per distinct normalized text).  Each
text becomes a set of word unigrams and bigrams, hashed into MinHash signatures
(Spark ML ``MinHashLSH``).  The signature is cut into bands of several values, and
texts that agree on a whole band land in one bucket, which unrelated texts hardly
ever do.  Instead of comparing all pairs in a bucket, every member is compared with
the bucket's smallest text id (a star); two texts that one bucket's smallest id does
not link meet again in other bands.  A link is kept when the exact Jaccard
similarity of the two sets reaches the threshold, and linked texts are grouped by
connected components.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, MinHashLSH, NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import MESSAGE_PLACEHOLDER, nfc_lower, words
from vitrine.operators.graph import connected_components
from vitrine.sources.tables import read_table

SIMILARITY = 0.7
# Bands of the signature and hash values per band: at the threshold, two texts share a
# band with a probability of over 99.99%.
BANDS, BAND_ROWS = 30, 3
SEED = 11


def normalized_messages(reviews: DataFrame) -> DataFrame:
    """Reviews with a real message and its normalized form (NFC, lower case, single spaces)."""
    msg = F.col("review_comment_message")
    return (reviews.where(msg.isNotNull() & (msg != F.lit(MESSAGE_PLACEHOLDER)))
            .select("review_id", "order_id", "review_comment_message",
                    F.trim(F.regexp_replace(nfc_lower(msg), r"\s+", " ")).alias("norm"))
            .where(F.length("norm") > 0))


def near_duplicate_groups(reviews: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Review rows whose messages have near copies: group_id, review_id, order_id, message,
    distinct_texts and reviews in the group.  Groups of only exact repeats are left out."""
    rows = normalized_messages(reviews).withColumn("text_id", F.sha2("norm", 256))
    texts = rows.select("text_id", "norm").distinct()
    toks = texts.withColumn("w", words("norm"))
    toks = NGram(n=2, inputCol="w", outputCol="bi").transform(toks)
    toks = toks.withColumn("shingles", F.array_distinct(F.concat("w", "bi"))).where(F.size("shingles") > 0)
    tf = HashingTF(inputCol="shingles", outputCol="vec", numFeatures=1 << 20, binary=True).transform(toks)
    lsh = MinHashLSH(inputCol="vec", outputCol="hashes", numHashTables=BANDS * BAND_ROWS, seed=SEED).fit(tf)
    signed = lsh.transform(tf).select("text_id", F.transform("hashes", lambda h: h.cast("string")).alias("values"))
    keyed = signed.select("text_id", F.posexplode(F.array(*[
        F.xxhash64(F.slice("values", b * BAND_ROWS + 1, BAND_ROWS)) for b in range(BANDS)])).alias("t", "h"))
    reps = keyed.groupBy("t", "h").agg(F.min("text_id").alias("rep"), F.count(F.lit(1)).alias("k")).where(
        F.col("k") > 1)
    star = keyed.join(reps, ["t", "h"]).where(F.col("text_id") != F.col("rep")).select(
        "rep", "text_id").distinct()
    sets = texts.join(toks.select("text_id", "shingles"), "text_id").select("text_id", "shingles")
    checked = (star.join(sets.withColumnRenamed("text_id", "rep").withColumnRenamed("shingles", "rs"), "rep")
               .join(sets, "text_id")
               .withColumn("jac", F.size(F.array_intersect("rs", "shingles"))
                           / F.size(F.array_union("rs", "shingles")))
               .where(F.col("jac") >= similarity))
    incidence = checked.select(F.col("rep").alias("basket"), "text_id").unionByName(
        checked.select(F.col("rep").alias("basket"), F.col("rep").alias("text_id")))
    comp = connected_components(incidence, "basket", "text_id")
    members = rows.join(comp, "text_id")
    sizes = members.groupBy("component").agg(
        F.count_distinct("text_id").alias("distinct_texts"), F.count(F.lit(1)).alias("reviews"),
        F.min("review_id").alias("group_id"))
    return (members.join(sizes, "component").where(F.col("distinct_texts") > 1)
            .select("group_id", "review_id", "order_id", "review_comment_message",
                    "distinct_texts", "reviews"))


def near_duplicate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicate_groups(read_table(spark, base_dir, "order_reviews"))
