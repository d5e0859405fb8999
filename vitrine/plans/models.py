"""Models trained with Spark ML on features built from the marketplace tables.

Every feature is an aggregate per order (or per person) computed with
DataFrame operations; training and scoring run distributed in Spark ML.
Orders are split by purchase time: earlier orders train, later ones are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numbers import money_sum, nan_to_null
from vitrine.functions.text import MESSAGE_PLACEHOLDER, nfc_lower, words
from vitrine.functions.times import days_between, parse_time
from vitrine.plans.clean import DELIVERED, parse_order_times
from vitrine.session import write_and_read
from vitrine.sources.tables import read_table

SPLIT_TIME = "2018-05-01 00:00:00"
SEED = 7


def _split(ts: str = "order_purchase_timestamp"):
    return F.col(ts) < F.lit(SPLIT_TIME).cast("timestamp_ntz")


def order_line_features(lines: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order: line count, distinct products and sellers, price and freight totals and
    maxima, product weight and volume, and the most common seller state."""
    prod = products.select("product_id", nan_to_null("product_weight_g").alias("w"),
                           (nan_to_null("product_length_cm") * nan_to_null("product_height_cm")
                            * nan_to_null("product_width_cm")).alias("vol"))
    sel = sellers.select("seller_id", "seller_state")
    l = lines.distinct().join(prod, "product_id", "left").join(sel, "seller_id", "left")
    # An order has few lines: sets count its ids in one pass, where distinct counts take a copy of all lines each.
    return l.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.size(F.collect_set("product_id")).cast("bigint").alias("n_products"),
        F.size(F.collect_set("seller_id")).cast("bigint").alias("n_sellers"),
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("price_total"),
        F.coalesce(money_sum("freight_value"), F.lit(0.0)).alias("freight_total"),
        F.max("price").alias("price_max"), F.max("freight_value").alias("freight_max"),
        F.sum("w").alias("weight_total"), F.max("vol").alias("volume_max"),
        F.mode("seller_state").alias("seller_state"))


def _order_base(orders_raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    o = parse_order_times(orders_raw.distinct()).where(F.col("order_purchase_timestamp").isNotNull())
    people = shoppers.select("customer_id", "customer_state", "customer_unique_id").distinct()
    return o.join(people, "customer_id", "left").withColumns({
        "promised_days": days_between("order_purchase_timestamp", "order_estimated_delivery_date"),
        "purchase_month": F.month("order_purchase_timestamp").cast("double"),
        "purchase_dow": F.dayofweek("order_purchase_timestamp").cast("double"),
        "purchase_hour": F.hour("order_purchase_timestamp").cast("double"),
    })


def _categorical(cols: list[str]):
    idx = StringIndexer(inputCols=cols, outputCols=[f"{c}_ix" for c in cols], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in cols], outputCols=[f"{c}_oh" for c in cols],
                        handleInvalid="keep")
    return [idx, enc], [f"{c}_oh" for c in cols]


def _fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.na.fill(0.0, subset=cols).na.fill("unknown")


def _kept(examples: DataFrame, *cols: str) -> DataFrame:
    """The columns ``cols`` of the examples, written once and read back for training and scoring.

    Training runs hundreds of short jobs over the examples.  Each task of a job carries the
    whole plan that its rows come from and reports the counters of every step in it to the
    driver, even if the rows are cached; from a written table that is one scan, in as many
    parts as its size calls for.
    """
    return write_and_read(examples.select(*cols))[0]


# ---------------------------------------------------------------- delivery days

DELIVERY_NUMERIC = ["promised_days", "purchase_month", "purchase_dow", "purchase_hour", "n_items",
                    "n_products", "n_sellers", "price_total", "freight_total", "price_max",
                    "freight_max", "weight_total", "volume_max", "same_state"]


def delivery_examples(orders_raw, lines, products, sellers, shoppers) -> DataFrame:
    """Delivered orders with features known at purchase and the days to delivery."""
    o = _order_base(orders_raw, shoppers).where(
        (F.col("order_status") == F.lit(DELIVERED)) & F.col("order_delivered_customer_date").isNotNull())
    feats = o.join(order_line_features(lines, products, sellers), "order_id", "left")
    feats = feats.withColumn("same_state", (F.col("seller_state") == F.col("customer_state")).cast("double"))
    feats = feats.withColumn("label", days_between("order_purchase_timestamp",
                                                   "order_delivered_customer_date"))
    return _fill(feats, DELIVERY_NUMERIC)


def delivery_days_model(orders_raw, lines, products, sellers, shoppers) -> DataFrame:
    """Predicted days from purchase to delivery for orders purchased from the split time on,
    by gradient-boosted trees (absolute loss) trained on earlier orders."""
    states = ["customer_state", "seller_state"]
    ex = _kept(delivery_examples(orders_raw, lines, products, sellers, shoppers),
               "order_id", "order_purchase_timestamp", "label", *states, *DELIVERY_NUMERIC)
    stages, onehots = _categorical(states)
    assembler = VectorAssembler(inputCols=DELIVERY_NUMERIC + onehots, outputCol="features",
                                handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute",
                       maxIter=60, maxDepth=5, stepSize=0.1, seed=SEED)
    model = Pipeline(stages=stages + [assembler, gbt]).fit(ex.where(_split()))
    return model.transform(ex.where(~_split())).select(
        "order_id", F.col("prediction").alias("predicted_days"))


# ---------------------------------------------------------------- low review scores

SCORE_NUMERIC = ["promised_days", "purchase_month", "purchase_dow", "purchase_hour", "n_items",
                 "n_products", "n_sellers", "price_total", "freight_total", "price_max", "freight_max",
                 "weight_total", "volume_max", "delay_days", "lead_days", "is_delivered",
                 "missing_delivery", "late", "carrier_days", "paid_total", "installments_max",
                 "n_payment_types", "freight_ratio"]


def low_score_examples(reviews, orders_raw, lines, payments, shoppers, products, sellers) -> DataFrame:
    """Distinct reviews with a score, their order's features (nothing from the review) and
    the label: score 2 or less."""
    o = _order_base(orders_raw, shoppers)
    o = o.withColumns({
        "delay_days": days_between("order_estimated_delivery_date", "order_delivered_customer_date"),
        "lead_days": days_between("order_purchase_timestamp", "order_delivered_customer_date"),
        "carrier_days": days_between("order_purchase_timestamp", "order_delivered_carrier_date"),
        "is_delivered": (F.col("order_status") == F.lit(DELIVERED)).cast("double"),
        "missing_delivery": F.col("order_delivered_customer_date").isNull().cast("double"),
    }).withColumn("late", F.coalesce((F.col("delay_days") >= 1).cast("double"), F.lit(0.0)))
    pay = payments.distinct().groupBy("order_id").agg(
        money_sum("payment_value").alias("paid_total"),
        F.max("payment_installments").cast("double").alias("installments_max"),
        F.count_distinct("payment_type").cast("double").alias("n_payment_types"))
    feats = (o.join(order_line_features(lines, products, sellers), "order_id", "left")
             .join(pay, "order_id", "left")
             .withColumn("freight_ratio", F.try_divide(F.col("freight_total"), F.col("price_total"))))
    r = (reviews.select("review_id", "order_id", "review_score").distinct()
         .where(F.col("review_score").isNotNull()))
    ex = r.join(feats, "order_id").withColumn("label", (F.col("review_score") <= 2).cast("double"))
    return _fill(ex, SCORE_NUMERIC)


def low_score_model(reviews, orders_raw, lines, payments, shoppers, products, sellers) -> DataFrame:
    """Probability that a review is a low score (2 or less), for reviews of orders purchased
    from the split time on, by gradient-boosted trees trained on earlier orders."""
    kinds = ["customer_state", "seller_state", "order_status"]
    ex = _kept(low_score_examples(reviews, orders_raw, lines, payments, shoppers, products, sellers),
               "review_id", "order_id", "order_purchase_timestamp", "label", *kinds, *SCORE_NUMERIC)
    stages, onehots = _categorical(kinds)
    assembler = VectorAssembler(inputCols=SCORE_NUMERIC + onehots, outputCol="features",
                                handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=SEED)
    model = Pipeline(stages=stages + [assembler, gbt]).fit(ex.where(_split()))
    return model.transform(ex.where(~_split())).select(
        "review_id", "order_id", vector_to_array("probability")[1].alias("p_low"))


# ---------------------------------------------------------------- repurchase

REPURCHASE_NUMERIC = ["paid_total", "installments_max", "n_items", "price_total", "freight_total",
                      "review_score", "delay_days", "purchase_month", "purchase_dow", "promised_days"]


def repurchase_propensity(orders_raw, shoppers, payments, lines, reviews,
                          horizon_days: int = 180) -> DataFrame:
    """Chance that a one-order person places a second order, scored for every person with
    exactly one order.  Training people made their first order at least ``horizon_days``
    before the last purchase seen, so whether they came back is known; the label is a
    second order within the horizon.  Features describe the first order only."""
    o = _order_base(orders_raw, shoppers).where(F.col("customer_unique_id").isNotNull())
    pay = payments.distinct().groupBy("order_id").agg(
        money_sum("payment_value").alias("paid_total"),
        F.max("payment_installments").cast("double").alias("installments_max"))
    items = lines.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), money_sum("price").alias("price_total"),
        money_sum("freight_value").alias("freight_total"))
    score = reviews.distinct().groupBy("order_id").agg(F.avg("review_score").alias("review_score"))
    first = o.groupBy("customer_unique_id").agg(
        F.min_by("order_id", F.struct("order_purchase_timestamp", "order_id")).alias("order_id"),
        F.min("order_purchase_timestamp").alias("t0"), F.count_distinct("order_id").alias("n_orders"))
    second = (o.join(first.select("customer_unique_id", "t0", F.col("order_id").alias("o0")),
                     "customer_unique_id")
              .where(F.col("order_id") != F.col("o0"))
              .groupBy("customer_unique_id").agg(F.min("order_purchase_timestamp").alias("t1")))
    last_seen = o.agg(F.max("order_purchase_timestamp")).first()[0]
    if last_seen is None:
        return o.sparkSession.createDataFrame([], "customer_unique_id string, p_repurchase double")
    feats = (first.join(o.select("order_id", "customer_state", "promised_days", "purchase_month",
                                 "purchase_dow", "order_estimated_delivery_date",
                                 "order_delivered_customer_date"), "order_id")
             .join(pay, "order_id", "left").join(items, "order_id", "left").join(score, "order_id", "left")
             .join(second, "customer_unique_id", "left")
             .withColumn("delay_days", days_between("order_estimated_delivery_date",
                                                    "order_delivered_customer_date"))
             .withColumn("label", F.coalesce(
                 (days_between("t0", "t1") <= horizon_days).cast("double"), F.lit(0.0))))
    feats = _kept(_fill(feats, REPURCHASE_NUMERIC), "customer_unique_id", "customer_state", "t0", "n_orders",
                  "label", *REPURCHASE_NUMERIC)
    # Built from text, so no Python or session time zone shifts the zone-less time.
    horizon_start = (F.lit(last_seen.isoformat(sep=" ")).cast("timestamp_ntz")
                     - F.expr(f"INTERVAL {horizon_days} DAYS"))
    train = feats.where(F.col("t0") <= horizon_start)
    stages, onehots = _categorical(["customer_state"])
    assembler = VectorAssembler(inputCols=REPURCHASE_NUMERIC + onehots, outputCol="features",
                                handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            standardization=True)
    model = Pipeline(stages=stages + [assembler, lr]).fit(train)
    return model.transform(feats.where(F.col("n_orders") == 1)).select(
        "customer_unique_id", vector_to_array("probability")[1].alias("p_repurchase"))


# ---------------------------------------------------------------- review sentiment

def review_messages(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with a message of their own: its words, when it was written, and the
    label (score 2 or less; null without a score)."""
    written, message = parse_time("review_creation_date"), F.col("review_comment_message")
    kept = reviews.distinct().where(written.isNotNull() & message.isNotNull() & (message != F.lit(MESSAGE_PLACEHOLDER)))
    return kept.select("review_id", "order_id", written.alias("written"), words(nfc_lower(message)).alias("words"),
                       (F.col("review_score") <= 2).cast("double").alias("label"))


def review_sentiment_model(reviews: DataFrame) -> DataFrame:
    """Chance that a buyer is unhappy, judged from the message alone, for reviews written from
    the split time on; logistic regression on weighted words learns from the earlier ones.

    Without any earlier scored review every message gets 0.5.
    """
    examples = review_messages(reviews)
    train, judged = examples.where(_split("written") & F.col("label").isNotNull()), examples.where(~_split("written"))
    if train.isEmpty():
        return judged.select("review_id", "order_id", F.lit(0.5).alias("p_unhappy"))
    stages = [HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 16, binary=True),
              IDF(inputCol="counts", outputCol="features", minDocFreq=2),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.02)]
    return Pipeline(stages=stages).fit(train).transform(judged.drop("label")).select(
        "review_id", "order_id", vector_to_array("probability")[1].alias("p_unhappy"))


# ---------------------------------------------------------------- demand

FORECAST_START = "2018-07-02"
FORECAST_WEEKS = 8
RECENT_WEEKS = 12


def demand_forecast(orders_raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Expected orders per buyer state in each of the eight weeks from ``FORECAST_START``: the
    state's weekly mean over the last ``RECENT_WEEKS`` weeks before it.

    A state whose last order is older than that gets zero.
    """
    start = F.lit(FORECAST_START).cast("date")
    day = F.to_date("order_purchase_timestamp")
    people = shoppers.select("customer_id", "customer_state").distinct().where(F.col("customer_state").isNotNull())
    past = parse_order_times(orders_raw.distinct()).where(day < start).join(people, "customer_id")
    recent = F.count_if(day >= F.date_sub(start, 7 * RECENT_WEEKS))
    weeks = F.array(*[F.date_add(start, 7 * i) for i in range(FORECAST_WEEKS)])
    return past.groupBy("customer_state").agg((recent / RECENT_WEEKS).alias("expected_orders")).select(
        "customer_state", F.explode(weeks).alias("week_start"), "expected_orders")


# ---------------------------------------------------------------- entries (spark, base_dir)

def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def delivery_days_model_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_days_model(*[_t(spark, base_dir, n) for n in
                                 ["shop_orders", "order_lines", "products", "sellers", "shoppers"]])


def low_score_model_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return low_score_model(*[_t(spark, base_dir, n) for n in
                             ["order_reviews", "shop_orders", "order_lines", "order_payments", "shoppers",
                              "products", "sellers"]])


def repurchase_propensity_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return repurchase_propensity(*[_t(spark, base_dir, n) for n in
                                   ["shop_orders", "shoppers", "order_payments", "order_lines",
                                    "order_reviews"]])


def review_sentiment_model_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_sentiment_model(_t(spark, base_dir, "order_reviews"))


def demand_forecast_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand_forecast(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shoppers"))
