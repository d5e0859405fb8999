"""A tiny hand-worked marketplace, small enough to work out every report by hand.

All ids, names and texts are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from vitrine.sources.tables import RAW_TABLES

ORDERS = [  # order_id, customer_id, status, purchase, approved, carrier, delivered, estimate
    ("o1", "c1", "delivered", "2017-01-01 23:00:00", "2017-01-02 00:00:00", None, "2017-01-10 22:00:00", "2017-01-11 00:00:00"),
    ("o2", "c2", "delivered", "2017-01-15 10:00:00", "2017-01-15 12:00:00", None, "2017-01-25 23:59:59", "2017-01-25 00:00:00"),
    ("o3", "c3", "delivered", "2018-08-31 12:00:00", None, None, "2018-09-11 00:00:00", "2018-09-10 00:00:00"),
    ("o4", "c4", "delivered", "2016-12-31 08:00:00", "2016-12-31 11:00:00", None, "not-a-date", "2017-01-20 00:00:00"),
    ("o5", "c5", "canceled", "2018-09-01 00:00:00", None, None, None, "2018-09-20 00:00:00"),
    ("o6", "c6", "delivered", "2017-02-01 00:00:00", "2017-02-01 10:00:00", None, "2017-02-14 06:00:00", "2017-02-10 00:00:00"),
]
PAYMENTS = [  # order_id, sequential, type, installments, value
    ("o1", 1, "credit_card", 1, 100.00), ("o1", 2, "voucher", 1, 20.00), ("o2", 1, "credit_card", 4, 200.00),
    ("o3", 1, "credit_card", 0, 50.00), ("o4", 1, "boleto", 1, 80.00), ("o5", 1, "credit_card", 3, 50.00),
]
REVIEWS = [  # review_id, order_id, score, title, message, created, answered
    ("r1", "o1", 5, None, None), ("r2", "o2", 1, None, "NÃO RECEBI"), ("r3", "o3", 1, None, "atrasou e veio quebrado"),
    ("r4", "o3", 1, None, "veio errado, vendedor ignorou"), ("r5", "o4", 1, None, None), ("r6", "o5", 1, None, "nao recebi"),
    ("r7", "o6", 4, None, "ok"), ("r8", "o6", 1, None, "produto diferente"),
]
LINES = [  # product_id, price, freight
    ("p1", 100.00, 75.00), ("p2", 200.00, 10.00), ("p3", 0.00, 5.00), ("p9", 60.00, 10.00), ("p3", 40.00, 40.00),
]
SHOPPERS = [("c1", "u1", "SP"), ("c2", "u1", "SP"), ("c3", "u2", "RJ"), ("c4", "u3", "MG"), ("c5", "u4", "SP"),
            ("c9", "u9", "BA")]
PRODUCTS = [("p1", "beleza", 10.0), ("p2", None, None), ("p3", "sem_traducao", 11.0)]
SELLERS = ["s1", "s2", "s2"]
CATEGORIES = [("beleza", "beauty")]


def fixture_rows() -> dict[str, list[tuple]]:
    return {
        "shop_orders": ORDERS,
        "order_payments": PAYMENTS,
        "order_reviews": [(r, o, s, t, m, "2017-03-01 00:00:00", "2017-03-02 00:00:00") for r, o, s, t, m in REVIEWS],
        "order_lines": [(f"o{i + 1}", 1, p, "s1", "2017-01-05 00:00:00", pr, fr) for i, (p, pr, fr) in enumerate(LINES)],
        "shoppers": [(c, u, 1000, "cidade", st) for c, u, st in SHOPPERS],
        "products": [(p, c, n, None, None, None, None, None, None) for p, c, n in PRODUCTS],
        "sellers": [(s, 1000, "cidade", "SP") for s in SELLERS],
        "category_names": CATEGORIES,
    }


def write_fixture(spark: SparkSession, folder: str, rows: dict[str, list[tuple]] | None = None) -> str:
    """Writes the tables as ``<name>.parquet`` folders, like the raw exports."""
    rows = rows or fixture_rows()
    for name, cols in RAW_TABLES.items():
        schema = ", ".join(f"{c} {t.simpleString()}" for c, t in cols)
        spark.createDataFrame(rows[name], schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
