"""Laws the reports obey, and properties of their physical plans."""

import pytest

from tests.support import data_dir
from vitrine.plans import clean, enrich, reports
from vitrine.sources.tables import read_table

BASE = "odd"


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    base = data_dir(BASE)
    return {n: read_table(spark, base, n) for n in ["shop_orders", "order_payments", "order_reviews",
                                                     "order_lines", "shoppers", "products"]}


def test_reports_ignore_partitioning(spark, tables):
    pay = tables["order_payments"]
    for build in (reports.payment_methods, reports.card_installment_split, reports.long_receivables):
        assert multiset(build(pay)) == multiset(build(pay.repartition(7)))
    o, p = tables["shop_orders"], tables["order_payments"]
    assert multiset(reports.monthly_revenue(o, p)) == multiset(
        reports.monthly_revenue(o.repartition(5, "customer_id"), p.repartition(3)))


def test_cleaning_is_idempotent(spark, tables):
    r = clean.fill_review_placeholders(tables["order_reviews"])
    assert multiset(clean.fill_review_placeholders(r)) == multiset(r)
    p = clean.clean_products(tables["products"])
    assert multiset(clean.clean_products(p)) == multiset(p)


def test_shares_add_to_100(spark, tables):
    for df, col in [(reports.payment_methods(tables["order_payments"]), "pct_valor"),
                    (reports.review_score_distribution(tables["order_reviews"]), "pct"),
                    (reports.orders_by_state(tables["shop_orders"], tables["shoppers"]), "pct")]:
        rows = df.collect()
        assert abs(sum(r[col] for r in rows) - 100) <= 0.005 * len(rows) + 1e-9


def test_on_time_plus_late_is_delivered(spark, tables):
    delivered = enrich.delivered_orders(clean.clean_orders(tables["shop_orders"]))
    h = reports.delivery_status(delivered).first()
    assert h.entregues_no_prazo + h.entregues_atrasados == h.total_pedidos_entregues == delivered.count()


def _plan(df):
    """The formatted plan text, as ``df.explain("formatted")`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_reports_run_without_python(spark):
    base = data_dir("sf0.001")
    for key, build in reports.REPORTS:
        plan = _plan(build(spark, base))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, key


def test_month_range_reaches_the_scan(spark):
    plan = _plan(reports.monthly_revenue_query(spark, data_dir("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(order_purchase_timestamp,2017-01-01)" in line
               and "LessThan(order_purchase_timestamp,2018-09-01)" in line for line in pushed)


def test_scans_read_only_used_columns(spark):
    plan = _plan(reports.payment_methods_query(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<payment_type:string,payment_value:double>" in plan
