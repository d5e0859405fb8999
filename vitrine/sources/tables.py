"""Registry of the eight raw marketplace tables and a checked reader.

Tables are read by column name, never by position: each required column must
be present with a type that can be read as the declared one, and any extra
columns pass through untouched.  Nothing is parsed or cleaned here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

# Required columns of each raw table and their declared types.
RAW_TABLES: dict[str, list[tuple[str, T.DataType]]] = {
    "shop_orders": [
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ],
    "order_payments": [
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ],
    "order_reviews": [
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ],
    "order_lines": [
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ],
    "shoppers": [
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ],
    "products": [
        ("product_id", S), ("product_category_name", S),
        ("product_name_lenght", D), ("product_description_lenght", D),
        ("product_photos_qty", D), ("product_weight_g", D), ("product_length_cm", D),
        ("product_height_cm", D), ("product_width_cm", D),
    ],
    "sellers": [
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S),
    ],
    "category_names": [
        ("product_category_name", S), ("product_category_name_english", S),
    ],
}

# The seven numeric product attributes that cleaning fills with medians.
PRODUCT_MEASURES = [
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
]

ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


class MissingColumnError(ValueError):
    """A required column is absent from a raw table."""


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if type(actual) is type(declared):
        return True
    if isinstance(declared, T.StringType):
        return False
    if isinstance(declared, T.IntegerType):
        return isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if isinstance(declared, T.DoubleType):
        return isinstance(actual, _NUMERIC)
    return False


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check the required columns of ``name`` by name and cast them to the declared types.

    Extra columns are kept, in their original place.  Raises MissingColumnError
    naming the table and column when a required column is missing or has a type
    that cannot be read as the declared one.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    wanted = dict(RAW_TABLES[name])
    for col, declared in RAW_TABLES[name]:
        if col not in fields:
            raise MissingColumnError(f"table {name}: required column {col} is missing")
        if not _compatible(fields[col], declared):
            raise MissingColumnError(
                f"table {name}: column {col} has type {fields[col].simpleString()}, "
                f"expected {declared.simpleString()}")
    return df.select([
        F.col(f"`{c}`").cast(wanted[c]).alias(c)
        if c in wanted and type(fields[c]) is not type(wanted[c]) else F.col(f"`{c}`")
        for c in df.columns
    ])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table (Parquet) from ``base_dir`` with its columns checked."""
    if name not in RAW_TABLES:
        raise KeyError(f"unknown table {name}")
    path = table_path(base_dir, name)
    return conform(spark.read.parquet(path), name)


def load_catalog(spark: SparkSession, base_dir: str,
                 names: list[str] | None = None) -> dict[str, DataFrame]:
    """Lazily read the raw tables (all eight by default) into a name -> DataFrame mapping."""
    return {n: read_table(spark, base_dir, n) for n in (names or list(RAW_TABLES))}


def catalog_shapes(catalog: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, rows (all rows, repeats included) and column_count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in catalog.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_catalog_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the eight raw tables with their columns checked and report each table's shape."""
    return catalog_shapes(load_catalog(spark, base_dir))
