"""Text quality by rules and by a likelihood ratio, in Spark's own functions only.

The ratio compares two multinomials over hashed word n-grams, one counted over trusted
documents and one over the whole corpus; divided by the text's length it says how much
more a text resembles the trusted ones than the average.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import bind

# ASCII white space, which parts words.
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
FEW = 50
BUCKETS = 4096
# Labelled good documents score above -0.05 and bad ones mostly below -0.5.
MIN_RATIO = -0.2
# Possessive runs, as no run ever has to give a sign back.
TOKEN = r"[\p{L}\p{N}_]++|[^\p{L}\p{N}_\s]++"


def split_words(text: Column) -> Column:
    """The text's words: runs of anything but ASCII white space; none for a null text."""
    spaced = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    # Splitting at one plain character needs no regular expression.
    return F.array_remove(F.split(spaced, " "), "")


def repeated_words(words: Column) -> Column:
    """Words in windows of five that occur at least twice in the text, overlaps counted once."""
    last = F.size(words) - WINDOW

    def gaps(places: Column) -> Column:
        return bind(places, lambda at: F.aggregate(
            F.transform(at, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW)))),
            F.lit(0).cast("bigint"), lambda total, n: total + n))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twins = F.filter(F.transform(s, lambda x, j: F.when(
                (x.h == F.get(s, j - 1).h) | (x.h == F.get(s, j + 1).h), x.i)), lambda i: i.isNotNull())
            return F.sort_array(twins)

        return gaps(bind(placed, starts))

    def windows(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(last + 1, F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))

    def counted(hashes: Column) -> Column:
        twice = bind(F.sort_array(hashes), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i + 1))))
        # A few repeated windows are looked up one by one, which spares sorting all with their places.
        return bind(twice, lambda d: F.when(F.size(d) == 0, F.lit(0).cast("bigint")).when(
            F.size(d) <= FEW, gaps(F.filter(F.transform(hashes, lambda x, i: F.when(F.array_contains(d, x), i)), lambda i: i.isNotNull())))
            .otherwise(covered(hashes)))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(last < 0, F.lit(0).cast("bigint")).otherwise(bind(bind(hashed, windows), counted))


def token_hashes(text: Column) -> Column:
    """Hash of every token.

    Tokens are runs of letters, digits and underscores, or of other signs, in lower case,
    so signs stuck to a word count the same before and after it.
    """
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    return F.transform(tokens, lambda t: F.xxhash64(t))


def pair_hashes(hashes: Column) -> Column:
    """Hash of every two tokens in a row, from the tokens' hashes."""
    return F.transform(F.slice(hashes, 2, F.size(hashes)), lambda x, i: F.xxhash64(F.get(hashes, i), x))


def bucket(gram: Column) -> Column:
    """The n-gram's bucket: the lowest bits of its hash, as ``BUCKETS`` is a power of two."""
    return gram.bitwiseAND(BUCKETS - 1)


def ngram_buckets(text: Column) -> Column:
    """Bucket of every token and of every two tokens in a row."""
    return bind(token_hashes(text), lambda h: F.transform(F.concat(h, pair_hashes(h)), lambda x: bucket(x).cast("smallint")))


def mean_ratio(text: Column, table: Column) -> Column:
    """Mean of the ``table`` entries of the text's n-grams; 0 without any."""
    def total(grams: Column, start: Column) -> Column:
        return F.aggregate(grams, start, lambda so_far, x: so_far + F.get(table, bucket(x)))

    return bind(token_hashes(text), lambda h: total(pair_hashes(h), total(h, F.lit(0.0))) / F.greatest(2 * F.size(h) - 1, F.lit(1)))


def count_buckets(docs: DataFrame, id_col: str, text: str, trusted: DataFrame, trusted_id: str) -> DataFrame:
    """How many n-grams of all documents (``all``) and of the trusted ones (``good``) fall into each bucket.

    Documents meet the trusted ids as two bytes per n-gram, not as texts.
    """
    ids = trusted.select(F.col(trusted_id).alias("_trusted"), F.lit(0).cast("bigint").alias("_spread")).distinct()
    # Rows without an id match nothing; their texts' hashes spread them over all tasks.
    spread = F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.lit(0))
    hashed = docs.select(F.col(id_col).alias("_id"), spread.alias("_place"), ngram_buckets(F.col(text)).alias("_grams"))
    marked = hashed.join(ids.hint("merge"), (F.col("_id") == F.col("_trusted")) & (F.col("_place") == F.col("_spread")), "left")
    # A plain explode adds a filter for empty arrays below the join, which hashes every text a second time.
    grams = marked.select(F.col("_trusted").isNotNull().alias("good"), F.explode_outer("_grams").alias("bucket"))
    return grams.where("bucket is not null").groupBy("bucket").agg(F.count("*").alias("all"), F.count_if("good").alias("good"))


def log_ratios(docs: DataFrame, id_col: str, text: str, trusted: DataFrame, trusted_id: str) -> list[float]:
    """log P(bucket | trusted) - log P(bucket | corpus) per bucket, smoothed.

    Both sides count all n-grams, of every document and of every trusted one.  Without
    trusted documents all ratios are 0.
    """
    corpus, good = [1] * BUCKETS, [1] * BUCKETS
    for row in count_buckets(docs, id_col, text, trusted, trusted_id).collect():
        corpus[row.bucket] += row.all
        good[row.bucket] += row.good
    if sum(good) == BUCKETS:
        return [0.0] * BUCKETS
    return [log(g / sum(good)) - log(n / sum(corpus)) for g, n in zip(good, corpus)]


def rate_documents(docs: DataFrame, id_col: str, text: str, ratios: list[float],
                   min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row per document: counts, base_failed, the length-normalised log ratio, kept.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated five-word
    windows.  ``kept``: not failed, and a mean log ratio per n-gram of at least
    ``min_ratio``.  Null and empty texts have no words and fail; rows are rated one by one,
    so null ids and repeated rows are returned as they are.
    """
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    body = F.coalesce(F.col(text), F.lit(""))
    parted = docs.select(id_col, body.alias("_text"), split_words(F.col(text)).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    n = F.size("_words")
    counted = parted.select(
        id_col, n.cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        mean_ratio(F.col("_text"), table).alias("log_ratio"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_ratio))
