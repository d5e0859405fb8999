"""The star schema for dashboards, and a profile of every raw column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.numbers import nan_to_null
from vitrine.plans.clean import parse_order_times
from vitrine.plans.enrich import products_translated, read_category_names
from vitrine.session import new_run_dir
from vitrine.sources.tables import RAW_TABLES, load_catalog, read_table

UNKNOWN = "unknown"


# ---------------------------------------------------------------- star schema

def _with_unknown(dimension: DataFrame, key: str) -> DataFrame:
    """Adds the row that facts without a match point to; its other columns are null."""
    row = dimension.sparkSession.range(1).select(
        *[F.lit(UNKNOWN if f.name == key else None).cast(f.dataType).alias(f.name) for f in dimension.schema])
    return dimension.where(F.col(key) != F.lit(UNKNOWN)).unionByName(row)


def star_dimensions(shoppers: DataFrame, products: DataFrame, names: DataFrame, sellers: DataFrame) -> dict[str, DataFrame]:
    """Buyers, products and sellers, one row per key.

    A person with several shopper rows gets the address of the greatest customer_id.
    """
    address = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    buyers = (shoppers.groupBy(F.col("customer_unique_id").alias("buyer_key"))
              .agg(F.max_by(address, "customer_id").alias("a")).select("buyer_key", "a.*"))
    goods = products_translated(products.distinct(), names).withColumnRenamed("product_id", "product_key")
    shops = (sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state").distinct()
             .withColumnRenamed("seller_id", "seller_key"))
    return {"buyers": _with_unknown(buyers, "buyer_key"), "products": _with_unknown(goods, "product_key"),
            "sellers": _with_unknown(shops, "seller_key")}


def order_line_facts(lines: DataFrame, orders_raw: DataFrame, shoppers: DataFrame, products: DataFrame,
                     sellers: DataFrame) -> DataFrame:
    """One row per distinct order line with its purchase date and dimension keys."""
    people = shoppers.select("customer_id", F.col("customer_unique_id").alias("buyer_key")).distinct()
    orders = (parse_order_times(orders_raw.distinct())
              .select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
              .join(people, "customer_id", "left").drop("customer_id"))
    goods = products.select("product_id", F.col("product_id").alias("product_key")).distinct()
    shops = sellers.select("seller_id", F.col("seller_id").alias("seller_key")).distinct()
    joined = (lines.distinct().join(orders, "order_id", "left").join(goods, "product_id", "left")
              .join(shops, "seller_id", "left"))
    return joined.select("order_id", "order_item_id", "purchase_date",
                         *[F.coalesce(k, F.lit(UNKNOWN)).alias(k) for k in ["buyer_key", "product_key", "seller_key"]],
                         "price", "freight_value")


def dashboard_star_schema(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the fact table and its four dimensions, checks that every fact key is in its
    dimension, and returns the facts."""
    out = out_dir or new_run_dir(spark, "dashboard_star_schema")
    lines, orders, shoppers, products, sellers = [
        read_table(spark, base_dir, n) for n in ["order_lines", "shop_orders", "shoppers", "products", "sellers"]]
    order_line_facts(lines, orders, shoppers, products, sellers).write.mode("overwrite").parquet(f"{out}/facts")
    facts = spark.read.parquet(f"{out}/facts")
    days = facts.agg(F.min("purchase_date").alias("a"), F.max("purchase_date").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("purchase_date"))
    dates = days.select("purchase_date", F.year("purchase_date").alias("year"), F.month("purchase_date").alias("month"),
                        F.dayofweek("purchase_date").alias("day_of_week"))
    dimensions = {"dates": dates} | star_dimensions(shoppers, products, read_category_names(spark, base_dir), sellers)
    for (name, table), key in zip(dimensions.items(), ["purchase_date", "buyer_key", "product_key", "seller_key"]):
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        keys = spark.read.parquet(f"{out}/{name}").select(key)
        used = facts.select(key).where(F.col(key).isNotNull()).distinct()
        if not used.join(keys, key, "left_anti").isEmpty():
            raise ValueError(f"facts hold a {key} that is not in {name}")
    return facts


# ---------------------------------------------------------------- profile

def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per declared column of a raw table: missing and distinct values, the range of
    numbers and the lengths of texts.  NaN counts as missing."""
    aggregates, rows = [F.count(F.lit(1)).alias("rows")], []
    for column, declared in RAW_TABLES[name]:
        is_text = isinstance(declared, T.StringType)
        value = nan_to_null(column) if isinstance(declared, T.DoubleType) else F.col(column)
        size = F.length(value) if is_text else value
        aggregates += [F.count(value).alias(f"{column}_n"), F.count_distinct(value).alias(f"{column}_d"),
                       F.min(size).alias(f"{column}_lo"), F.max(size).alias(f"{column}_hi")]
        low, high, none = F.col(f"{column}_lo"), F.col(f"{column}_hi"), F.lit(None)
        rows.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.col("rows"),
            (F.col("rows") - F.col(f"{column}_n")).alias("nulls"), F.col(f"{column}_d").alias("distinct_values"),
            (none if is_text else low).cast("double").alias("min_value"),
            (none if is_text else high).cast("double").alias("max_value"),
            (low if is_text else none).cast("int").alias("min_length"),
            (high if is_text else none).cast("int").alias("max_length")))
    return df.agg(*aggregates).select(F.inline(F.array(*rows)))


def profile_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile of every column of the eight raw tables."""
    parts = [profile_table(df, name) for name, df in load_catalog(spark, base_dir).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
