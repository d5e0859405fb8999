"""Co-purchase graph of products: components, centrality and frequent pairs.

Products are linked when some order has lines of both.  The order-product
incidence rows (distinct) are the only input; see :mod:`vitrine.operators.graph`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.graph import basket_pagerank, connected_components, pair_counts
from vitrine.sources.tables import read_table


def order_products(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs of the order lines."""
    return lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id").distinct()


def copurchase_components(lines: DataFrame) -> DataFrame:
    """Each product with its component (least product id in it) and the component's size."""
    comp = connected_components(order_products(lines), "order_id", "product_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("product_id", "component", "component_size")


def product_rank(lines: DataFrame) -> DataFrame:
    """Damped random-walk (PageRank) score of each product in the co-purchase graph."""
    return basket_pagerank(order_products(lines), "order_id", "product_id")


def product_pair_counts(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` distinct orders."""
    return pair_counts(order_products(lines), "order_id", "product_id", min_orders).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("baskets").alias("orders"))


def copurchase_components_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return copurchase_components(read_table(spark, base_dir, "order_lines"))


def product_rank_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_rank(read_table(spark, base_dir, "order_lines"))


def product_pair_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_pair_counts(read_table(spark, base_dir, "order_lines"))
