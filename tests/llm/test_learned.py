"""Language, quality votes and quality rules: held-out accuracy and plain counts."""

import math
import os
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import ODD, documents, rows
from vitrine.llm import language, queries, quality_rules, quality_votes

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{TABLES}/documents.parquet")
    found = queries.document_languages(spark, TABLES).where("held_out").join(docs, "doc_id")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.97


def test_language_of_odd_rows_and_unknown_scripts(spark):
    model = language.fit_languages(spark.read.parquet(f"{TABLES}/documents.parquet"), "doc_id", "text", "lang")
    assert not any(map(language.has_letter, (None, "", "² ½ 7 _ !!"))) and language.has_letter("½ é")
    found = rows(["12345 !!", "Привет, как дела, что нового сегодня"]) + ODD
    got = language.identify(documents(spark, found), ["doc_id"], "text", model).collect()
    assert len(got) == len(found)
    assert [r.lang_pred for r, f in zip(got, found) if not f[1] or not any(c.isalpha() for c in f[1])] == ["und"] * 5
    assert got[1].rejected and all(0 <= r.score <= 1 for r in got)
    assert language.fit_languages(documents(spark, []), "doc_id", "text", "lang") is None
    assert {r.lang_pred for r in language.identify(documents(spark, found), ["doc_id"], "text", None).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{TABLES}/labels.parquet")
    found = queries.quality_scores(spark, TABLES).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in found) > 0.95 * len(found) > 50


def test_quality_of_odd_rows(spark):
    docs, labels = (spark.read.parquet(f"{TABLES}/{t}.parquet") for t in ("documents", "labels"))
    votes = quality_votes.fit_votes(docs, labels, "doc_id", "text", "quality", sample_rows=300)
    got = quality_votes.score_quality(documents(spark, ODD), ["doc_id"], "text", votes).collect()
    assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert quality_votes.fit_votes(docs, labels.limit(0), "doc_id", "text", "quality") is None
    assert quality_votes.score_quality(documents(spark, []), ["doc_id"], "text", None).count() == 0


def _plain_counts(text):
    parted = (text or "").encode().split()
    runs = Counter(tuple(parted[i:i + 5]) for i in range(len(parted) - 4))
    repeated = {i + k for i in range(len(parted) - 4) if runs[tuple(parted[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return (len(parted), sum(len(w.decode()) for w in parted), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_match_plain_version(spark):
    texts = ["a b c d e f a b c d e g", "x " * 30, "one\ntwo\none\n \n\n \none", "a b c d", "\n# a|b <c>\x0b& d\x0c$ *%\n",
             "a b c d e a b c d e a b c d", "é è 中文　字 x"]
    found = rows(texts) + ODD
    ratios = [0.0] * quality_rules.BUCKETS
    got = quality_rules.rate_documents(documents(spark, found), "doc_id", "text", ratios).collect()
    for r, (key, text, *_) in zip(got, found):
        n, *_, repeated = want = _plain_counts(text)
        assert (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (key, *want)
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n) and r.kept == (not r.base_failed)


def test_rules_keep_good_documents_and_drop_bad_ones(spark):
    labels = spark.read.parquet(f"{TABLES}/labels.parquet")
    rated = queries.document_quality_rules(spark, TABLES)
    assert "Python" not in rated._jdf.queryExecution().toString()
    share = {r.quality: r.kept for r in rated.where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.1


def test_ratios_of_empty_tables(spark):
    none = documents(spark, [])
    assert set(quality_rules.log_ratios(none, "doc_id", "text", none, "doc_id")) == {0.0}


def test_ratios_count_every_trusted_document(spark):
    docs = documents(spark, rows([f"w{i % 50} text{i % 7}" for i in range(200)]))
    ratios = quality_rules.log_ratios(docs, "doc_id", "text", spark.range(60_000), "id")
    assert set(ratios) == {0.0}


def test_counting_hashes_each_text_once_and_sorts_no_text(spark):
    docs = documents(spark, rows(["one two three", "", None]))
    counted = quality_rules.count_buckets(docs, "doc_id", "text", spark.range(1), "id")
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1 and "sort_array" not in plan
    assert counted.agg(F.sum("all"), F.sum("good")).first() == (5, 5)


def _plain_grams(text):
    def pair(a, b):
        return xxhash.xxh64_intdigest(b.to_bytes(8, "little"), xxhash.xxh64_intdigest(a.to_bytes(8, "little"), 42))

    hashes = [xxhash.xxh64_intdigest(t.encode(), 42) for t in re.findall(r"\w+|[^\w\s]+", (text or "").lower())]
    return [h % quality_rules.BUCKETS for h in hashes + [pair(a, b) for a, b in zip(hashes, hashes[1:])]]


def test_ratios_match_plain_version(spark):
    found = rows([f"Word{i % 7} and &&&sign{i % 5}*** É{i % 3}, " * (i % 9) for i in range(90)]) + ODD[:-1]
    good = {i for i in range(0, 90, 4)}
    sides = [Counter(g for key, text, *_ in found if key in ids for g in _plain_grams(text)) for ids in (good, {r[0] for r in found})]
    totals = [sum(c.values()) + quality_rules.BUCKETS for c in sides]
    want = [math.log((sides[0][b] + 1) / totals[0]) - math.log((sides[1][b] + 1) / totals[1]) for b in range(quality_rules.BUCKETS)]
    trusted = spark.createDataFrame([(i,) for i in good] * 2 + [(None,)], "id bigint")
    docs = documents(spark, found)
    ratios = quality_rules.log_ratios(docs, "doc_id", "text", trusted, "id")
    assert ratios == pytest.approx(want)
    rated = quality_rules.rate_documents(docs, "doc_id", "text", ratios).collect()
    for r, (_, text, *_) in zip(rated, found):
        grams = _plain_grams(text)
        assert r.log_ratio == pytest.approx(sum(want[g] for g in grams) / max(len(grams), 1), abs=1e-5)


def test_signs_lower_the_ratio_on_either_side_of_a_word(spark):
    docs, labels = (spark.read.parquet(f"{TABLES}/{t}.parquet") for t in ("documents", "labels"))
    ratios = quality_rules.log_ratios(docs, "doc_id", "text", labels.where("quality = 1"), "doc_id")
    text = docs.join(labels.where("quality = 1"), "doc_id").where("length(text) between 500 and 2000").orderBy("doc_id").first().text
    # The signs are put in for the test.
    found = rows([text, re.sub(r"(\S+)", r"&&&\1", text), re.sub(r"(\S+)", r"\1&&&", text)])
    clean, before, after = quality_rules.rate_documents(documents(spark, found), "doc_id", "text", ratios).orderBy("doc_id").collect()
    assert clean.kept and not before.kept and not after.kept
    assert abs(before.log_ratio - after.log_ratio) < 0.1
