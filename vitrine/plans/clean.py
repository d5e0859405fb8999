"""Cleaning: parse order times, impute approvals, fill placeholders, impute product gaps.

Meaningful nulls are kept (an undelivered order has no delivery time); values
missing by error are repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.numbers import nan_to_null
from vitrine.functions.text import CATEGORY_PLACEHOLDER, MESSAGE_PLACEHOLDER, TITLE_PLACEHOLDER
from vitrine.functions.times import add_micros, micros_between, parse_time
from vitrine.operators.percentiles import exact_percentiles
from vitrine.operators.relational import side_by_side
from vitrine.sources.tables import ORDER_TIME_COLUMNS, PRODUCT_MEASURES, read_table
from vitrine.session import new_run_dir

DELIVERED = "delivered"


def parse_order_times(orders: DataFrame) -> DataFrame:
    """The five order time columns parsed to TIMESTAMP_NTZ (bad text becomes null); other columns kept."""
    return orders.withColumns({c: parse_time(c) for c in ORDER_TIME_COLUMNS})


def approval_lag_median(parsed: DataFrame):
    """Exact median purchase-to-approval lag in whole microseconds (floored), over every status.

    Returns None when no order has both times.
    """
    lags = parsed.select(
        micros_between("order_purchase_timestamp", "order_approved_at").alias("lag"))
    row = exact_percentiles(lags, [], "lag", [0.5]).first()
    if row is None or row["p0"] is None:
        return None
    return int(row["p0"] // 1)


def impute_approval(parsed: DataFrame, median_micros: int | None) -> DataFrame:
    """Delivered orders without approval get purchase time plus the median lag.

    Adds ``approval_imputed``: true exactly for rows that got a value.
    """
    needs = ((F.col("order_status") == F.lit(DELIVERED))
             & F.col("order_approved_at").isNull()
             & F.col("order_purchase_timestamp").isNotNull())
    if median_micros is None:
        return parsed.withColumn("approval_imputed", F.lit(False))
    filled = add_micros("order_purchase_timestamp", F.lit(median_micros))
    return parsed.withColumns({
        "order_approved_at": F.when(needs, filled).otherwise(F.col("order_approved_at")),
        "approval_imputed": F.coalesce(needs, F.lit(False)),
    })


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parsed orders with approvals imputed (all columns, plus ``approval_imputed``)."""
    parsed = parse_order_times(orders)
    return impute_approval(parsed, approval_lag_median(parsed))


def fill_review_placeholders(reviews: DataFrame) -> DataFrame:
    """Missing review title and message become the placeholder texts; nothing else changes."""
    return reviews.na.fill({"review_comment_title": TITLE_PLACEHOLDER,
                            "review_comment_message": MESSAGE_PLACEHOLDER})


def fill_category(products: DataFrame) -> DataFrame:
    """A missing product category becomes the placeholder code."""
    return products.na.fill({"product_category_name": CATEGORY_PLACEHOLDER})


def product_medians(products: DataFrame) -> dict[str, float | None]:
    """Exact median of each numeric product column over its non-missing (non-null, non-NaN) values."""
    long = products.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("v"))
        for c in PRODUCT_MEASURES])).alias("m")).select("m.column_name", "m.v")
    rows = exact_percentiles(long, ["column_name"], "v", [0.5]).collect()
    found = {r["column_name"]: r["p0"] for r in rows}
    return {c: found.get(c) for c in PRODUCT_MEASURES}


def impute_product_measures(products: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Missing numeric attributes (null or NaN) take their column's median; output has no NaN."""
    fills = {}
    for c in PRODUCT_MEASURES:
        present = nan_to_null(F.col(c).cast("double"))
        m = medians.get(c)
        fills[c] = present if m is None else F.coalesce(present, F.lit(float(m)))
    return products.withColumns(fills)


def clean_products(products: DataFrame) -> DataFrame:
    """Category placeholder plus median imputation of the seven numeric columns."""
    filled = fill_category(products)
    return impute_product_measures(filled, product_medians(products))


# ---------------------------------------------------------------- null counting

def null_cells_per_column(df: DataFrame) -> DataFrame:
    """One row per column: column_name and its null cells (NaN in a float column counts as null)."""
    def missing(f: T.StructField):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()
    counts = df.agg(*[F.count_if(missing(f)).alias(f.name) for f in df.schema.fields])
    return counts.unpivot([], [f.name for f in df.schema.fields], "column_name", "nulls")


def null_audit(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per column of reviews and products: nulls before and after cleaning and how many were filled.

    Cleaning fills every gap of a measure that has any value at all, so its medians are
    not needed to count the cells left."""
    parts = []
    for name, raw, filled in [("order_reviews", reviews, ["review_comment_title", "review_comment_message"]),
                              ("products", products, ["product_category_name", *PRODUCT_MEASURES])]:
        counted = side_by_side(null_cells_per_column(raw).agg(F.collect_list(F.struct("column_name", "nulls")).alias("_c")),
                               raw.agg(F.count(F.lit(1)).alias("_rows"))).select("_rows", F.inline("_c"))
        empty = F.col("column_name").isin(PRODUCT_MEASURES) & (F.col("nulls") == F.col("_rows"))
        left = F.when(F.col("column_name").isin(filled) & ~empty, 0).otherwise(F.col("nulls")).cast("bigint")
        parts.append(counted.select(F.lit(name).alias("table_name"), "column_name", F.col("nulls").alias("nulls_before"),
                                    left.alias("nulls_after"), (F.col("nulls") - left).alias("filled")))
    return parts[0].unionByName(parts[1])


def _total_nulls(df: DataFrame) -> DataFrame:
    return null_cells_per_column(df).agg(F.sum("nulls").cast("bigint").alias("nulls"))


# ---------------------------------------------------------------- entries (spark, base_dir)

PARSED_ORDER_COLUMNS = ["order_id", "customer_id", "order_status"] + ORDER_TIME_COLUMNS


def parse_order_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with the five time columns parsed to zone-less timestamps."""
    return parse_order_times(read_table(spark, base_dir, "shop_orders")).select(*PARSED_ORDER_COLUMNS)


def impute_approval_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with missing approvals of delivered orders imputed, and a flag for imputed rows."""
    return clean_orders(read_table(spark, base_dir, "shop_orders")).select(
        "order_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "approval_imputed")


def fill_review_placeholders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with placeholder title and message where missing."""
    return fill_review_placeholders(read_table(spark, base_dir, "order_reviews"))


def clean_products_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with category placeholder and median-imputed numeric attributes."""
    return clean_products(read_table(spark, base_dir, "products"))


def null_audit_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null cells per column of reviews and products, before and after cleaning."""
    return null_audit(read_table(spark, base_dir, "order_reviews"),
                      read_table(spark, base_dir, "products"))


def clean_stage(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning stage: writes cleaned orders, reviews and products as Parquet under
    ``out_dir`` (a fresh run folder by default) and reports rows and null cells per table."""
    out = out_dir or new_run_dir(spark, "clean_stage")
    raw = {n: read_table(spark, base_dir, n) for n in ["shop_orders", "order_reviews", "products"]}
    cleaned = {
        "shop_orders": clean_orders(raw["shop_orders"]).drop("approval_imputed"),
        "order_reviews": fill_review_placeholders(raw["order_reviews"]),
        "products": clean_products(raw["products"]),
    }
    rows = []
    for name, df in cleaned.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        written = spark.read.parquet(f"{out}/{name}")
        counts = written.agg(F.count(F.lit(1)).alias("rows"))
        rows.append(
            side_by_side(counts,
                         _total_nulls(raw[name]).withColumnRenamed("nulls", "null_cells_before"),
                         _total_nulls(written).withColumnRenamed("nulls", "null_cells_after"))
            .select(F.lit(name).alias("table_name"), "rows", "null_cells_before", "null_cells_after"))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
