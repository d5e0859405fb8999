"""Edge cases of the shared rules: time parsing, day floors, rounding, thresholds, text rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.functions import times
from vitrine.functions.numbers import at_least, percent, round_half_even
from vitrine.functions.text import city_key, complaint_reason, installment_label, nfc_lower, words
from vitrine.functions.times import floor_days, hours_between, parse_time


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_parse_rule(spark):
    cases = {
        "2017-01-01 10:00:00": dt.datetime(2017, 1, 1, 10), "2017-01-01T10:00:00": dt.datetime(2017, 1, 1, 10),
        "2018-02-30 14:00:00": None, "0000-00-00 00:00:00": None, "31/12/2017": None, "": None, "??": None,
        "not-a-date": None, " 2017-01-01 10:00:00": None, "2017-01-01 10:00": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_time("s").alias("t")).collect()}
    assert got == cases


def test_parse_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2017-10-14 12:00:00", "2017-10-15 12:00:00")], "a string, b string")
        h = df.select(hours_between(parse_time("a"), parse_time("b")).alias("h")).first().h
        assert h == 24.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_floor_days(spark):
    df = spark.createDataFrame([
        ("2017-01-11 00:00:00", "2017-01-10 23:00:00"), ("2017-01-25 00:00:00", "2017-01-25 23:00:00"),
        ("2017-01-25 00:00:00", "2017-01-26 00:00:00"), ("2017-01-25 00:00:00", None)], "e string, d string")
    got = [r.x for r in df.select(floor_days(parse_time("e"), parse_time("d")).alias("x")).collect()]
    assert got == [-1, 0, 1, None]


def test_times_far_apart(spark):
    df = spark.createDataFrame([("1900-01-01 00:00:00", "2099-12-31 12:00:00")], "a string, b string")
    days = (dt.datetime(2099, 12, 31, 12) - dt.datetime(1900, 1, 1)).total_seconds() / 86_400
    got = df.select(hours_between(parse_time("a"), parse_time("b")).alias("h"), floor_days(parse_time("b"), parse_time("a")).alias("d")).first()
    assert (got.h, got.d) == (days * 24, int(-days // 1))


def test_round_half_even_and_percent(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "v double")
    assert [r.x for r in df.select(round_half_even(F.col("v")).alias("x")).collect()] == [0.12, 1.01, 2.68]
    z = spark.createDataFrame([(1, 0), (1, 3)], "a int, b int")
    assert [r.x for r in z.select(percent("a", "b").alias("x")).collect()] == [None, 33.33]


def test_float_threshold(spark):
    df = spark.createDataFrame([(0.30, 0.40), (None, 1.0)], "f double, p double")
    got = [r.x for r in df.select(at_least(F.col("f") / F.col("p"), 0.75).alias("x")).collect()]
    assert got == [False, False]


def test_complaint_rules_priority_and_case(spark):
    # Messages made up for the test.
    cases = {
        "NÃO RECEBI": "Problemas Logísticos", "nao recebi": "Outros / Sem detalhe suficiente",
        "não recebi": "Outros / Sem detalhe suficiente", "veio quebrado e atrasou": "Produto com Defeito",
        "comparou": "Produto com Defeito", "ERRADO, O VENDEDOR IGNOROU": "Atendimento do Vendedor",
        "DESCRIÇÃO falsa": "Produto Incorreto / Divergente", None: "Outros / Sem detalhe suficiente",
    }
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = {r.m: r.x for r in df.select("m", complaint_reason("m").alias("x")).collect()}
    assert got == cases


def test_installment_label(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "n int")
    assert [r.x for r in df.select(installment_label("n").alias("x")).collect()] == [
        "À Vista (1x)", "À Vista (1x)", "Parcelado (>1x)", "À Vista (1x)"]


def test_city_key_laws(spark):
    # Made-up city spellings.
    df = spark.createDataFrame([("São  Paulo ",), ("sao paulo",), ("SÃO PAULO",), (None,)], "c string")
    got = [r.x for r in df.select(city_key("c").alias("x")).collect()]
    assert got == ["sao paulo", "sao paulo", "sao paulo", None]


def test_words_keep_accents(spark):
    df = spark.createDataFrame([("Não recebi, NÃO!! 2x",)], "m string")
    got = df.select(words(nfc_lower("m")).alias("w")).first().w
    assert got == ["não", "recebi", "não", "2x"]


def test_later_lookup_row_wins_and_keeps_rows(spark):
    from vitrine.plans.enrich import products_translated
    # Made-up categories: one code appears twice, the later row is the correction.
    names = spark.createDataFrame([("casa", "house", "f", 0), ("casa", "home", "f", 1), ("bebe", None, "f", 2)],
                                  "product_category_name string, product_category_name_english string, "
                                  "_file string, _row long")
    products = spark.createDataFrame([("p1", "casa"), ("p2", "bebe"), ("p3", None), ("p4", "Casa")],
                                     "product_id string, product_category_name string")
    got = sorted(tuple(r) for r in products_translated(products, names).collect())
    assert got == [("p1", "casa", "home"), ("p2", "bebe", "uncategorized"),
                   ("p3", "sem_categoria", "uncategorized"), ("p4", "Casa", "uncategorized")]


def test_top10_ties_break_by_name(spark):
    from vitrine.plans.reports import top10_categories
    # Made-up: eleven categories with equal revenue.
    cats = [f"cat{i:02d}" for i in range(11)]
    translated = spark.createDataFrame([(f"p{i}", c) for i, c in enumerate(cats)], "product_id string, category_en string")
    lines = spark.createDataFrame([(f"p{i}", 10.0) for i in range(11)], "product_id string, price double")
    got = [tuple(r) for r in top10_categories(lines, translated).collect()]
    assert got == [(c, 10.0, 9.09) for c in cats[:10]]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_elapsed_time_ignores_clock_changes_of_the_session_zone(spark, zone):
    """That zone's clock jumped from 00:00 to 01:00 on 2017-10-15."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2017-10-15 00:00:00", "2017-10-16 00:30:00"), ("2017-10-15 00:30:00", "2017-10-15 00:00:00"),
                                    ("2017-10-15 00:00:00\n", None)], "a string, b string")
        a, b = times.parse_time("a"), times.parse_time("b")
        got = df.select(times.hours_between(a, b), times.floor_days(a, b), times.at_least_one_day_late(b, a),
                        times.hour_start(a).cast("string"), a.isNull()).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [(24.5, 1, True, "2017-10-15 00:00:00", False), (-0.5, -1, False, "2017-10-15 00:00:00", False),
                                       (None, None, False, None, True)]
