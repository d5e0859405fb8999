"""Marketplace analyses beyond the thirteen reports: sellers, categories, delivery,
buyers, payments, products and reviews.

Most inputs hold exact copies of some rows; analyses that count things once
remove them first with ``distinct()`` (a shuffle on the whole row that also
spreads hot keys).  Times are parsed with the same rule everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import MONEY, money, money_sum, percent
from vitrine.functions.text import MESSAGE_PLACEHOLDER, TITLE_PLACEHOLDER, city_key, nfc_lower, words
from vitrine.functions.times import (at_least_one_day_late, days_between, floor_days,
                                     hours_between, month_bucket, month_index, parse_time)
from vitrine.operators.ordering import with_global_position, with_ntile, with_previous
from vitrine.operators.percentiles import exact_percentiles
from vitrine.operators.relational import first_rows_per_group
from vitrine.plans.clean import DELIVERED, parse_order_times
from vitrine.plans.enrich import HIGH_FREIGHT_RATIO, products_translated, read_category_names
from vitrine.plans.reports import ONE_STAR, order_payment_totals
from vitrine.session import write_and_read
from vitrine.sources.tables import ORDER_TIME_COLUMNS, read_table

RFM_REFERENCE_TIME = "2018-10-17 00:00:00"


def _orders(orders_raw: DataFrame) -> DataFrame:
    """Distinct orders with parsed times (repeated order rows are identical)."""
    return parse_order_times(orders_raw.distinct())


def _buyer_orders(orders_raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Distinct orders with a parsed purchase time joined to their shopper row."""
    orders = _orders(orders_raw).where(F.col("order_purchase_timestamp").isNotNull())
    return orders.join(shoppers.distinct(), "customer_id", "inner")


# ---------------------------------------------------------------- sellers

def seller_scorecard(lines: DataFrame, orders_raw: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: distinct orders, lines, revenue, freight, late delivered orders and the
    mean score of the reviews of its orders."""
    lines = lines.distinct()
    base = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("revenue"),
        F.coalesce(money_sum("freight_value"), F.lit(0.0)).alias("freight"))
    seller_orders = lines.select("seller_id", "order_id").distinct()
    late = _orders(orders_raw).where(F.col("order_status") == F.lit(DELIVERED)).select(
        "order_id", at_least_one_day_late("order_delivered_customer_date",
                                          "order_estimated_delivery_date").alias("late"))
    per_order = seller_orders.join(late, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce(F.col("late"), F.lit(False))).alias("late_orders"))
    scores = (seller_orders.join(reviews.distinct().select("order_id", "review_score"), "order_id")
              .groupBy("seller_id").agg(F.avg("review_score").alias("mean_score")))
    return (base.join(per_order, "seller_id").join(scores, "seller_id", "left")
            .select("seller_id", "orders", "items", "revenue", "freight", "late_orders", "mean_score"))


def carrier_handoff_by_seller(lines: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Per seller: orders reaching the carrier after approval, exact median hand-off hours,
    and the share of lines handed over after their shipping deadline."""
    orders = _orders(orders_raw).where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_approved_at", "order_delivered_carrier_date")
    lined = lines.distinct().select(
        "seller_id", "order_id", parse_time("shipping_limit_date").alias("limit")
    ).join(orders, "order_id", "inner")
    missed = lined.groupBy("seller_id").agg(
        F.count_if(F.col("limit").isNotNull()).alias("_with_limit"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("limit")).alias("_missed"))
    handoffs = (lined.where(F.col("order_approved_at").isNotNull())
                .select("seller_id", "order_id",
                        hours_between("order_approved_at", "order_delivered_carrier_date").alias("h"))
                .distinct())
    med = exact_percentiles(handoffs, ["seller_id"], "h", [0.5]).select(
        "seller_id", F.col("p0").alias("median_handoff_hours"), F.col("n").alias("handoff_orders"))
    return missed.join(med, "seller_id", "left").select(
        "seller_id", F.coalesce(F.col("handoff_orders"), F.lit(0)).cast("bigint").alias("handoff_orders"),
        "median_handoff_hours",
        percent(F.col("_missed"), F.col("_with_limit"), None).alias("missed_pct"))


def seller_active_months(lines: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Per seller: first and last month with sales, active months and the longest gap
    (inactive months between two consecutive active months)."""
    months = _orders(orders_raw).where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_index("order_purchase_timestamp").alias("m"),
        month_bucket("order_purchase_timestamp").alias("ano_mes"))
    active = lines.select("seller_id", "order_id").join(months, "order_id").select(
        "seller_id", "m", "ano_mes").distinct()
    # A seller has at most one row per calendar month, so this window is bounded by the calendar.
    w = Window.partitionBy("seller_id").orderBy("m")
    gaps = active.withColumn("gap", F.col("m") - F.lag("m").over(w) - 1)
    return gaps.groupBy("seller_id").agg(
        F.min("ano_mes").alias("first_month"), F.max("ano_mes").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("active_months"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_months"))


# ---------------------------------------------------------------- categories

def category_monthly_revenue(lines: DataFrame, orders_raw: DataFrame,
                             translated: DataFrame) -> DataFrame:
    """Item revenue and item count per English category and purchase month."""
    months = _orders(orders_raw).where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_bucket("order_purchase_timestamp").alias("ano_mes"))
    joined = (lines.distinct().select("order_id", "product_id", "price")
              .join(translated.select("product_id", "category_en"), "product_id")
              .join(months, "order_id"))
    return joined.groupBy("category_en", "ano_mes").agg(
        F.count(F.lit(1)).alias("items"), F.coalesce(money_sum("price"), F.lit(0.0)).alias("revenue"))


def revenue_cube_state_category(lines: DataFrame, orders_raw: DataFrame, shoppers: DataFrame,
                                translated: DataFrame) -> DataFrame:
    """Item revenue by buyer state and category with every subtotal (CUBE).

    ``level`` is the grouping id: 0 both keys, 1 per state, 2 per category, 3 total.
    """
    states = orders_raw.select("order_id", "customer_id").distinct().join(
        shoppers.select("customer_id", "customer_state").distinct(), "customer_id", "left")
    joined = (lines.distinct().select("order_id", "product_id", "price")
              .join(states.select("order_id", "customer_state"), "order_id", "left")
              .join(translated.select("product_id", "category_en"), "product_id", "left"))
    return (joined.cube("customer_state", "category_en")
            .agg(F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("items"),
                 F.coalesce(money_sum("price"), F.lit(0.0)).alias("revenue"))
            .select("customer_state", "category_en", "level", "items", "revenue"))


def late_delivery_by_category(lines: DataFrame, orders_raw: DataFrame,
                              translated: DataFrame) -> DataFrame:
    """Per English category: delivered orders containing it and how many of them arrived late."""
    delivered = _orders(orders_raw).where(F.col("order_status") == F.lit(DELIVERED)).select(
        "order_id", at_least_one_day_late("order_delivered_customer_date",
                                          "order_estimated_delivery_date").alias("late"))
    cats = (lines.select("order_id", "product_id").distinct()
            .join(translated.select("product_id", "category_en"), "product_id")
            .select("category_en", "order_id").distinct())
    return (cats.join(delivered, "order_id").groupBy("category_en")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if("late").alias("late_orders"))
            .withColumn("late_pct", percent(F.col("late_orders"), F.col("orders"), None)))


def top_products_per_category(lines: DataFrame, translated: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the most revenue in each English category."""
    per_product = lines.distinct().groupBy("product_id").agg(
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("revenue"))
    revenue = per_product.join(translated.select("product_id", "category_en"), "product_id")
    ranked = first_rows_per_group(revenue, ["category_en"],
                                  [F.desc("revenue"), F.asc("product_id")], k)
    return ranked.select("category_en", F.col("rank").cast("int"), "product_id", "revenue")


def product_abc_classes(lines: DataFrame) -> DataFrame:
    """Products classed A, B or C by cumulative share of item revenue (largest first)."""
    revenue = (lines.distinct().groupBy("product_id")
               .agg(F.coalesce(F.sum(money("price")), F.lit(0).cast(MONEY)).alias("_rev")))
    total = revenue.agg(F.sum("_rev").alias("t")).first()["t"]
    pos = with_global_position(revenue, [F.desc("_rev"), F.asc("product_id")], sum_col="_rev")
    tot = F.lit(float(total) if total is not None else 0.0)
    cum = F.when(tot != 0, F.col("_cum").cast("double") / tot)
    before = F.when(tot != 0, (F.col("_cum") - F.col("_rev")).cast("double") / tot)
    abc = (F.when(tot == 0, F.lit("C")).when(F.col("_pos") == 0, F.lit("A"))
           .when(before < 0.8, F.lit("A")).when(before < 0.95, F.lit("B")).otherwise(F.lit("C")))
    return pos.select("product_id", F.col("_rev").cast("double").alias("revenue"),
                      (F.col("_pos") + 1).alias("rank"), cum.alias("cum_share"), abc.alias("abc"))


def freight_lanes(lines: DataFrame, sellers: DataFrame, orders_raw: DataFrame,
                  shoppers: DataFrame) -> DataFrame:
    """Freight per shipping lane (seller state to buyer state): lines, mean freight, mean
    freight-to-price ratio over priced lines, and the share of high-freight lines."""
    states = (orders_raw.select("order_id", "customer_id").distinct()
              .join(shoppers.select("customer_id", "customer_state").distinct(), "customer_id")
              .select("order_id", "customer_state"))
    l = (lines.distinct().select("order_id", "seller_id", "price", "freight_value")
         .join(sellers.select("seller_id", "seller_state"), "seller_id")
         .join(states, "order_id")
         .where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull()))
    ratio = F.when(F.col("price") > 0, F.col("freight_value") / F.col("price"))
    return (l.groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("lines"),
                 (F.sum(money("freight_value")).cast("double") / F.count("freight_value")).alias("mean_freight"),
                 F.avg(ratio).alias("mean_ratio"),
                 F.count_if(F.coalesce(ratio >= F.lit(HIGH_FREIGHT_RATIO), F.lit(False))).alias("_high"))
            .withColumn("high_freight_pct", percent(F.col("_high"), F.col("lines"), None))
            .drop("_high"))


# ---------------------------------------------------------------- delivery

def delivery_time_by_state(orders_raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per buyer state: delivered orders, exact median delivery hours, share delivered late."""
    orders = _orders(orders_raw).where(F.col("order_status") == F.lit(DELIVERED))
    joined = orders.join(shoppers.select("customer_id", "customer_state").distinct(), "customer_id")
    joined = joined.where(F.col("customer_state").isNotNull()).select(
        "customer_state", "order_id",
        hours_between("order_purchase_timestamp", "order_delivered_customer_date").alias("h"),
        at_least_one_day_late("order_delivered_customer_date",
                              "order_estimated_delivery_date").alias("late"))
    joined, _ = write_and_read(joined)  # read by both aggregates below
    counts = joined.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("orders"), F.count_if("late").alias("_late"))
    med = exact_percentiles(joined, ["customer_state"], "h", [0.5]).select(
        "customer_state", F.col("p0").alias("median_lead_hours"))
    return counts.join(med, "customer_state", "left").select(
        "customer_state", "orders", "median_lead_hours",
        percent(F.col("_late"), F.col("orders"), None).alias("late_pct"))


def estimate_accuracy_monthly(orders_raw: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, mean days from estimate to delivery, and the
    shares delivered early and at least a day late."""
    o = _orders(orders_raw).where(
        (F.col("order_status") == F.lit(DELIVERED))
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull())
    err = days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    early = F.col("order_delivered_customer_date") < F.col("order_estimated_delivery_date")
    late = at_least_one_day_late("order_delivered_customer_date", "order_estimated_delivery_date")
    return (o.groupBy(month_bucket("order_purchase_timestamp").alias("ano_mes"))
            .agg(F.count(F.lit(1)).alias("orders"), F.avg(err).alias("mean_error_days"),
                 F.count_if(early).alias("_early"), F.count_if(late).alias("_late"))
            .select("ano_mes", "orders", "mean_error_days",
                    percent(F.col("_early"), F.col("orders"), None).alias("early_pct"),
                    percent(F.col("_late"), F.col("orders"), None).alias("late_pct")))


_TIME_COLS = ORDER_TIME_COLUMNS


def _any(conds):
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def order_timeline_anomalies(orders_raw: DataFrame) -> DataFrame:
    """Orders whose times are unparseable, out of order, or missing where the status needs them."""
    raw = orders_raw.distinct()
    p = parse_order_times(raw.select(
        "order_id", "order_status", *[F.col(c) for c in _TIME_COLS],
        *[F.col(c).alias(f"_raw_{c}") for c in _TIME_COLS]))
    checks = [
        ("unparseable_time", _any([F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull() for c in _TIME_COLS])),
        ("approved_before_purchase", F.col("order_approved_at") < F.col("order_purchase_timestamp")),
        ("carrier_before_approval", F.col("order_delivered_carrier_date") < F.col("order_approved_at")),
        ("delivered_before_carrier",
         F.col("order_delivered_customer_date") < F.col("order_delivered_carrier_date")),
        ("delivered_before_purchase",
         F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")),
        ("delivered_without_date", (F.col("order_status") == F.lit(DELIVERED))
         & F.col("order_delivered_customer_date").isNull()),
    ]
    flagged = p.select("order_id", F.explode(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])).alias("anomaly"))
    return flagged.where(F.col("anomaly").isNotNull()).distinct()


# ---------------------------------------------------------------- buyers

def customer_rfm(orders_raw: DataFrame, shoppers: DataFrame, payments: DataFrame,
                 reference_time: str = RFM_REFERENCE_TIME) -> DataFrame:
    """Recency, frequency and monetary value per person with 1-5 quintile scores."""
    bo = _buyer_orders(orders_raw, shoppers).select(
        "customer_unique_id", "order_id", "order_purchase_timestamp")
    paid = payments.distinct().groupBy("order_id").agg(F.sum(money("payment_value")).alias("_paid"))
    per_person = (bo.join(paid, "order_id", "left").groupBy("customer_unique_id")
                  .agg(F.max("order_purchase_timestamp").alias("_last"),
                       F.count_distinct("order_id").alias("frequency"),
                       F.coalesce(F.sum("_paid"), F.lit(0).cast(MONEY)).cast("double").alias("monetary")))
    ref = F.lit(reference_time).cast("timestamp_ntz")
    scored = per_person.select("customer_unique_id", floor_days("_last", ref).alias("recency_days"),
                               "frequency", "monetary")
    scored = scored.cache()
    r = with_ntile(scored, [F.desc("recency_days"), F.asc("customer_unique_id")], 5, "r_score")
    f = with_ntile(scored, [F.asc("frequency"), F.asc("customer_unique_id")], 5, "f_score")
    m = with_ntile(scored, [F.asc("monetary"), F.asc("customer_unique_id")], 5, "m_score")
    return (r.select("customer_unique_id", "recency_days", "frequency", "monetary", "r_score")
            .join(f.select("customer_unique_id", "f_score"), "customer_unique_id")
            .join(m.select("customer_unique_id", "m_score"), "customer_unique_id"))


def buyer_segments(rfm: DataFrame) -> DataFrame:
    """Named segments from the RFM quintile scores, with the usual marketing meaning."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    fm = (f + m) / 2
    segment = (F.when((r >= 4) & (fm >= 4), "champions")
               .when((r >= 3) & (fm >= 3), "loyal")
               .when((r >= 4) & (fm < 3), "new_or_promising")
               .when((r == 3) & (fm < 3), "needs_attention")
               .when((r <= 2) & (fm >= 3), "at_risk")
               .otherwise("hibernating"))
    return rfm.withColumn("segment", segment)


def cohort_retention(orders_raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Buyers of each first-purchase-month cohort active k months later, and the retention rate."""
    active = _buyer_orders(orders_raw, shoppers).select(
        "customer_unique_id", month_index("order_purchase_timestamp").alias("m"),
        month_bucket("order_purchase_timestamp").alias("ano_mes")).distinct()
    first = active.groupBy("customer_unique_id").agg(
        F.min_by("ano_mes", "m").alias("cohort_month"), F.min("m").alias("m0"))
    counts = (active.join(first, "customer_unique_id")
              .groupBy("cohort_month", (F.col("m") - F.col("m0")).cast("int").alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("buyers")))
    base = counts.where(F.col("month_offset") == 0).select("cohort_month", F.col("buyers").alias("_b0"))
    return counts.join(base, "cohort_month").select(
        "cohort_month", "month_offset", "buyers", (F.col("buyers") / F.col("_b0")).alias("retention"))


def repurchase_intervals(orders_raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    """For every order after a person's first: the previous order and the days between them."""
    bo = _buyer_orders(orders_raw, shoppers).select(
        "customer_unique_id", "order_id", "order_purchase_timestamp").distinct()
    prev = with_previous(bo, ["customer_unique_id"], ["order_purchase_timestamp", "order_id"],
                         ["order_id", "order_purchase_timestamp"])
    return prev.where(F.col("prev_order_id").isNotNull()).select(
        "customer_unique_id", "order_id", F.col("prev_order_id").alias("previous_order_id"),
        days_between("prev_order_purchase_timestamp", "order_purchase_timestamp").alias("gap_days"))


def approx_distinct_buyers_monthly(orders_raw: DataFrame, shoppers: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people buying per purchase month (HyperLogLog++, fixed-size state)."""
    joined = parse_order_times(orders_raw).where(F.col("order_purchase_timestamp").isNotNull()).join(
        shoppers.select("customer_id", "customer_unique_id"), "customer_id")
    return joined.groupBy(month_bucket("order_purchase_timestamp").alias("ano_mes")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))


def stratified_order_sample(orders_raw: DataFrame, shoppers: DataFrame, fraction: float = 0.1,
                            seed: int = 42) -> DataFrame:
    """About ``fraction`` of orders in every buyer state, chosen independently per order by a
    seeded hash of the order id, so the same seed gives the same sample on any partitioning."""
    pop = (orders_raw.select("order_id", "customer_id")
           .join(shoppers.select("customer_id", "customer_state"), "customer_id")
           .where(F.col("customer_state").isNotNull())
           .select("order_id", "customer_state").distinct())
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return pop.where(u < fraction)


def city_name_normalization(shoppers: DataFrame) -> DataFrame:
    """Buyer city spellings grouped by a key that ignores case, accents and white space."""
    keyed = shoppers.select("customer_state", "customer_city", city_key("customer_city").alias("city_key"))
    return keyed.groupBy("customer_state", "city_key").agg(
        F.array_sort(F.collect_set("customer_city")).alias("spellings"),
        F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- payments

def order_value_deciles(payments: DataFrame) -> DataFrame:
    """Exact deciles (linear interpolation) of the amount paid per order."""
    probs = [d / 10 for d in range(1, 10)]
    wide = exact_percentiles(order_payment_totals(payments), [], "payment_total", probs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("decile"), F.col(f"p{d - 1}").alias("value")) for d in range(1, 10)
    ])).alias("d")).select("d.decile", "d.value")
    deciles = payments.sparkSession.range(1, 10).select(F.col("id").cast("int").alias("decile"))
    return deciles.join(long, "decile", "left").orderBy("decile")


def approx_ticket_quantiles(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount paid per order
    (a mergeable quantile sketch of fixed size; rank error at most n/accuracy)."""
    probs = [0.5, 0.9, 0.99]
    row = order_payment_totals(payments).agg(
        F.percentile_approx("payment_total", probs, accuracy).alias("v"))
    return row.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def split_payment_orders(payments: DataFrame) -> DataFrame:
    """Orders, payment rows and value per combination of payment types used by an order."""
    per_order = (payments.distinct().where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.array_sort(F.collect_set("payment_type")).alias("_types"),
                      F.count(F.lit(1)).alias("_rows"), F.sum(money("payment_value")).alias("_value")))
    combo = F.when(F.size("_types") == 0, F.lit("unknown")).otherwise(F.array_join("_types", "+"))
    return per_order.groupBy(combo.alias("type_combo")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_rows").alias("payments"),
        F.sum("_value").cast("double").alias("value"))


def payment_reconciliation(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: item price plus freight charged versus amount paid, and a match status."""
    items = (lines.distinct().where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.sum(money("price") + money("freight_value")).alias("_items")))
    paid = (payments.distinct().where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum(money("payment_value")).alias("_paid")))
    j = items.join(paid, "order_id", "full")
    diff = F.col("_paid") - F.col("_items")
    status = (F.when(F.col("_items").isNull(), "no_items").when(F.col("_paid").isNull(), "no_payment")
              .when(F.abs(diff) <= F.lit(0.01), "match").when(diff > 0, "overpaid").otherwise("underpaid"))
    return j.select("order_id", F.col("_items").cast("double").alias("items_total"),
                    F.col("_paid").cast("double").alias("paid_total"),
                    diff.cast("double").alias("diff"), status.alias("status"))


# ---------------------------------------------------------------- products and reviews

def heavy_hitter_products(lines: DataFrame, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all order lines, with their line counts.

    Counts are combined map-side before the shuffle, so the best-selling product
    costs one partial count per task, not one row per line.
    """
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    n = lines.count()
    return counts.where(F.col("est_lines") >= F.lit(support * n))


def duplicate_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids attached to more than one distinct order, with those orders."""
    pairs = reviews.where(F.col("order_id").isNotNull()).select("review_id", "order_id").distinct()
    return (pairs.groupBy("review_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.array_sort(F.collect_list("order_id")).alias("order_ids"))
            .where(F.col("orders") > 1))


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews answered and exact median and 90th percentile answer hours."""
    r = reviews.distinct().select(
        "review_score",
        hours_between(parse_time("review_creation_date"), parse_time("review_answer_timestamp")).alias("h"))
    r = r.where(F.col("h").isNotNull() & F.col("review_score").isNotNull())
    return exact_percentiles(r, ["review_score"], "h", [0.5, 0.9]).select(
        "review_score", F.col("n").alias("reviews"), F.col("p0").alias("median_hours"),
        F.col("p1").alias("p90_hours"))


def seller_review_response_sla(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: answered reviews of its orders, the exact median answer time in hours,
    and the shares answered within 24 and within 72 hours.

    Exactly repeated rows count once; a review counts once per seller of its order.
    Reviews whose creation or answer time does not parse are left out.
    """
    seller_orders = lines.select("seller_id", "order_id").distinct()
    answered = (reviews.distinct()
                .select("review_id", "order_id",
                        hours_between(parse_time("review_creation_date"),
                                      parse_time("review_answer_timestamp")).alias("h"))
                .where(F.col("h").isNotNull()))
    per_seller = seller_orders.join(answered, "order_id").select("seller_id", "review_id", "order_id", "h")
    counts = per_seller.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("h") <= 24).alias("_d1"), F.count_if(F.col("h") <= 72).alias("_d3"))
    med = exact_percentiles(per_seller, ["seller_id"], "h", [0.5]).select(
        "seller_id", F.col("p0").alias("median_hours"))
    return counts.join(med, "seller_id").select(
        "seller_id", "reviews", "median_hours",
        percent(F.col("_d1"), F.col("reviews"), None).alias("within_24h_pct"),
        percent(F.col("_d3"), F.col("reviews"), None).alias("within_72h_pct"))


def complaint_terms(reviews: DataFrame, top: int = 50, min_length: int = 3) -> DataFrame:
    """The most frequent words of one-star review messages, by number of reviews using them."""
    msg = F.col("review_comment_message")
    rows = reviews.where((F.col("review_score") == ONE_STAR) & msg.isNotNull()
                         & (msg != F.lit(MESSAGE_PLACEHOLDER)))
    terms = rows.select(F.explode(F.array_distinct(words(nfc_lower(msg)))).alias("term"))
    counts = (terms.where(F.length("term") >= min_length)
              .groupBy("term").agg(F.count(F.lit(1)).alias("reviews")))
    best = counts.orderBy(F.desc("reviews"), F.asc("term")).limit(top)
    # At most ``top`` rows remain, so numbering them in one window is cheap.
    return best.select(F.row_number().over(Window.orderBy(F.desc("reviews"), F.asc("term")))
                       .cast("int").alias("rank"), "term", "reviews")


def review_title_terms(reviews: DataFrame, top: int = 50, min_length: int = 3) -> DataFrame:
    """The most frequent words of review titles for each score, by number of reviews using them."""
    title = F.col("review_comment_title")
    rows = reviews.where(F.col("review_score").isNotNull() & title.isNotNull() & (title != F.lit(TITLE_PLACEHOLDER)))
    terms = rows.select("review_score", F.explode(F.array_distinct(words(nfc_lower(title)))).alias("term"))
    counts = (terms.where(F.length("term") >= min_length)
              .groupBy("review_score", "term").agg(F.count(F.lit(1)).alias("reviews")))
    ranked = first_rows_per_group(counts, ["review_score"], [F.desc("reviews"), F.asc("term")], top)
    return ranked.select("review_score", F.col("rank").cast("int"), "term", "reviews")


def category_price_bands(lines: DataFrame, translated: DataFrame) -> DataFrame:
    """Per English category: exact price quartiles of its order lines and the percentage of
    lines up to the first quartile, to the median, to the third quartile and above."""
    # Lines are counted per product and price, so a best-selling product is a few rows of the join.
    counted = lines.distinct().groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("_lines"))
    priced = counted.join(translated.select("product_id", "category_en"), "product_id").groupBy(
        "category_en", "price").agg(F.sum("_lines").alias("_lines"))
    marks = exact_percentiles(priced.withColumnRenamed("_lines", "_n"), ["category_en"], "price", [0.25, 0.5, 0.75],
                              weight="_n").drop("n")
    edges = [F.lit(float("-inf")), F.col("p0"), F.col("p1"), F.col("p2"), F.lit(float("inf"))]
    banded = priced.join(marks, "category_en").groupBy("category_en").agg(
        F.sum("_lines").alias("lines"), *[F.first(f"p{i}").alias(name) for i, name in enumerate(("q1", "median", "q3"))],
        *[F.sum(F.when((F.col("price") > low) & (F.col("price") <= high), F.col("_lines")).otherwise(0)).alias(f"_b{i}")
          for i, (low, high) in enumerate(zip(edges, edges[1:]), start=1)])
    return banded.select("category_en", "lines", "q1", "median", "q3",
                         *[percent(F.col(f"_b{i}"), F.col("lines"), None).alias(f"band{i}_pct") for i in range(1, 5)])


# ---------------------------------------------------------------- entries (spark, base_dir)

def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def _translated(spark, base_dir):
    return products_translated(_t(spark, base_dir, "products"), read_category_names(spark, base_dir))


def seller_scorecard_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_scorecard(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "shop_orders"),
                            _t(spark, base_dir, "order_reviews"))


def carrier_handoff_by_seller_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return carrier_handoff_by_seller(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "shop_orders"))


def seller_active_months_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_active_months(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "shop_orders"))


def category_monthly_revenue_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_monthly_revenue(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "shop_orders"),
                                    _translated(spark, base_dir))


def revenue_cube_state_category_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_cube_state_category(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "shop_orders"),
                                       _t(spark, base_dir, "shoppers"), _translated(spark, base_dir))


def late_delivery_by_category_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_delivery_by_category(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "shop_orders"),
                                     _translated(spark, base_dir))


def top_products_per_category_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products_per_category(_t(spark, base_dir, "order_lines"), _translated(spark, base_dir))


def product_abc_classes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_abc_classes(_t(spark, base_dir, "order_lines"))


def freight_lanes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return freight_lanes(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "sellers"),
                         _t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shoppers"))


def delivery_time_by_state_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_time_by_state(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shoppers"))


def estimate_accuracy_monthly_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimate_accuracy_monthly(_t(spark, base_dir, "shop_orders"))


def order_timeline_anomalies_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_timeline_anomalies(_t(spark, base_dir, "shop_orders"))


def customer_rfm_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_rfm(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shoppers"),
                        _t(spark, base_dir, "order_payments"))


def buyer_segments_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return buyer_segments(customer_rfm_query(spark, base_dir))


def cohort_retention_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_retention(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shoppers"))


def repurchase_intervals_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return repurchase_intervals(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shoppers"))


def approx_distinct_buyers_monthly_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_buyers_monthly(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shoppers"))


def stratified_order_sample_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return stratified_order_sample(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shoppers"))


def city_name_normalization_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_name_normalization(_t(spark, base_dir, "shoppers"))


def order_value_deciles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_value_deciles(_t(spark, base_dir, "order_payments"))


def approx_ticket_quantiles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_ticket_quantiles(_t(spark, base_dir, "order_payments"))


def split_payment_orders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_payment_orders(_t(spark, base_dir, "order_payments"))


def payment_reconciliation_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_reconciliation(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "order_payments"))


def heavy_hitter_products_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_hitter_products(_t(spark, base_dir, "order_lines"))


def duplicate_review_ids_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_review_ids(_t(spark, base_dir, "order_reviews"))


def review_response_time_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_response_time(_t(spark, base_dir, "order_reviews"))


def seller_review_response_sla_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_review_response_sla(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "order_reviews"))


def complaint_terms_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return complaint_terms(_t(spark, base_dir, "order_reviews"))


def review_title_terms_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_title_terms(_t(spark, base_dir, "order_reviews"))


def category_price_bands_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_price_bands(_t(spark, base_dir, "order_lines"), _translated(spark, base_dir))
