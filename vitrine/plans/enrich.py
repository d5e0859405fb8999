"""Enrichment: category translation, freight ratios, delivery delays, months, master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numbers import at_least, safe_ratio
from vitrine.functions.text import UNCATEGORIZED
from vitrine.functions.times import floor_days, month_bucket
from vitrine.plans.clean import DELIVERED, clean_orders, fill_category, parse_order_times
from vitrine.session import new_run_dir
from vitrine.sources.tables import read_table, table_path, conform

HIGH_FREIGHT_RATIO = 0.75


def read_category_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category lookup with its position in the table (file, then row), so that when a
    category appears twice the later row can win."""
    df = spark.read.parquet(table_path(base_dir, "category_names"))
    return conform(df, "category_names").select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def category_lookup(names: DataFrame) -> DataFrame:
    """One row per category code: the English name of its last row (``_file``, ``_row`` order
    when present, else the greatest name).  A lookup has about a hundred rows."""
    if "_row" in names.columns:
        pick = F.max_by("product_category_name_english", F.struct("_file", "_row"))
    else:
        pick = F.max("product_category_name_english")
    return names.groupBy("product_category_name").agg(pick.alias("category_en"))


def translate_categories(products: DataFrame, names: DataFrame) -> DataFrame:
    """Adds ``category_en``; no match or a null English name gives ``uncategorized``.

    The lookup is reduced to one row per key first, so products never gain rows.
    No broadcast hint: the planner broadcasts the lookup when its size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (a hundred-odd categories are a
    few kilobytes) and shuffles both sides otherwise.
    """
    lookup = category_lookup(names)
    return (products.join(lookup, "product_category_name", "left")
            .withColumn("category_en", F.coalesce(F.col("category_en"), F.lit(UNCATEGORIZED))))


def products_translated(products: DataFrame, names: DataFrame) -> DataFrame:
    """Cleaned category plus English name, one row per product row."""
    return translate_categories(fill_category(products), names).select(
        "product_id", "product_category_name", "category_en")


def items_freight(lines: DataFrame) -> DataFrame:
    """Order lines with ``freight_ratio`` (freight over price, null for a zero or missing price)
    and ``frete_alto`` (ratio at least 0.75; never null)."""
    ratio = safe_ratio("freight_value", F.when(F.col("price") != 0, F.col("price")))
    return lines.withColumn("freight_ratio", ratio).withColumn(
        "frete_alto", at_least("freight_ratio", HIGH_FREIGHT_RATIO))


def delivered_orders(orders_clean: DataFrame) -> DataFrame:
    """Orders with status exactly ``delivered``, with whole-day lead time and delay (floored)
    and the late flag (delay above 0; false when unknown)."""
    return orders_clean.where(F.col("order_status") == F.lit(DELIVERED)).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_customer_date", "order_estimated_delivery_date",
        floor_days("order_purchase_timestamp", "order_delivered_customer_date").alias("lead_time_dias"),
        floor_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("atraso_dias"),
    ).withColumn("entregue_atrasado", F.coalesce(F.col("atraso_dias") > 0, F.lit(False)))


def orders_monthly(orders_clean: DataFrame) -> DataFrame:
    """Cleaned orders with ``ano_mes``, the purchase month as yyyy-MM."""
    return orders_clean.withColumn("ano_mes", month_bucket("order_purchase_timestamp"))


def order_master(delivered: DataFrame, reviews: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Delivered orders paired with every review row and every shopper row of the order
    (left joins, so an order without either is kept once with nulls)."""
    with_reviews = delivered.join(reviews.select("order_id", "review_score"), "order_id", "left")
    return with_reviews.join(
        shoppers.select("customer_id", "customer_state", "customer_unique_id"),
        "customer_id", "left",
    ).select("order_id", "customer_id", "atraso_dias", "entregue_atrasado", "review_score",
             "customer_state", "customer_unique_id")


# ---------------------------------------------------------------- entries (spark, base_dir)

def products_translated_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned products with their English category name."""
    return products_translated(read_table(spark, base_dir, "products"),
                               read_category_names(spark, base_dir))


def items_freight_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with freight ratio and high-freight flag."""
    return items_freight(read_table(spark, base_dir, "order_lines")).select(
        "order_id", "order_item_id", "product_id", "price", "freight_value", "freight_ratio",
        "frete_alto")


def delivered_orders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders with lead time, delay and late flag."""
    return delivered_orders(clean_orders(read_table(spark, base_dir, "shop_orders")))


def order_master_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders with review scores and buyer state and person."""
    # The master table has no approval time, so none is imputed.
    return order_master(delivered_orders(parse_order_times(read_table(spark, base_dir, "shop_orders"))),
                        read_table(spark, base_dir, "order_reviews"),
                        read_table(spark, base_dir, "shoppers"))


def enriched_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five enriched tables, built from the cleaned inputs."""
    orders = clean_orders(read_table(spark, base_dir, "shop_orders"))
    delivered = delivered_orders(orders)
    return {
        "products_translated": products_translated(read_table(spark, base_dir, "products"),
                                                   read_category_names(spark, base_dir)),
        "items_freight": items_freight(read_table(spark, base_dir, "order_lines")),
        "delivered_orders": delivered,
        "orders_monthly": orders_monthly(orders).drop("approval_imputed"),
        "order_master": order_master(delivered, read_table(spark, base_dir, "order_reviews"),
                                     read_table(spark, base_dir, "shoppers")),
    }


def enrich_stage(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The enrichment stage: writes the five enriched tables as Parquet and reports their row counts."""
    out = out_dir or new_run_dir(spark, "enrich_stage")
    parts = []
    for name, df in enriched_tables(spark, base_dir).items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        parts.append(spark.read.parquet(f"{out}/{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
