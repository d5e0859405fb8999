"""The monthly close against DuckDB SQL, after a stop, and with rows that arrive late."""

from pathlib import Path

from tests.support import assert_same_rows, data_dir, duckdb_rows
from vitrine.plans import closing

ORDERS = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string"


def _order(number, person, bought, arrived=None, status="delivered"):
    return (f"o{number}", f"c{person}", status, bought, None, None, arrived, "2020-01-20 00:00:00")


def test_stops_and_resumes_and_equals_sql(spark):
    base = data_dir("sf0.001")
    early = closing.monthly_close(spark, base, stop_after=3).collect()
    assert len(early) == 3
    full = closing.monthly_close(spark, base)
    assert set(early) <= set(full.collect())
    sql = Path(closing.__file__).parent.joinpath("sql", "monthly_close.sql").read_text()
    assert_same_rows(full, duckdb_rows(base, sql))


def test_facts_count_from_the_month_they_happen_in(spark):
    # Made-up orders: one delivered and reviewed a month later, a gap month, a returning buyer.
    orders = spark.createDataFrame([
        _order(1, 1, "2020-01-31 23:59:59", "2020-02-01 00:00:00"), _order(1, 1, "2020-01-31 23:59:59", "2020-02-01 00:00:00"),
        _order(2, 2, "2020-03-01 00:00:00", None, "shipped"), _order(3, 3, "no time")], ORDERS)
    payments = spark.createDataFrame([("o1", 1, "card", 1, 10.5), ("o3", 1, "card", 1, 99.0)],
                                     "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double")
    reviews = spark.createDataFrame([("r1", "o1", 4, "2020-02-02 00:00:00"), ("r2", "o1", None, "2020-02-02 00:00:00")],
                                    "review_id string, order_id string, review_score int, review_creation_date string")
    shoppers = spark.createDataFrame([("c1", "p"), ("c2", "p")], "customer_id string, customer_unique_id string")
    got = closing.closing_figures(closing.new_per_month(orders, payments, reviews, shoppers)).collect()
    assert sorted(map(tuple, got)) == [
        ("2020-01", 1, 10.5, 1, 0, 0, 0, None),
        ("2020-02", 1, 10.5, 1, 0, 1, 1, 4.0),
        ("2020-03", 2, 10.5, 1, 1, 1, 1, 4.0)]
    empty = closing.new_per_month(orders.limit(0), payments, reviews, shoppers)
    assert closing.closing_figures(empty).count() == 0
