"""Money owed and orders under way: seller settlements, card receivables, open orders per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import money
from vitrine.functions.times import month_bucket, month_index
from vitrine.plans.clean import DELIVERED, parse_order_times
from vitrine.sources.tables import read_table

CREDIT_CARD = "credit_card"
LONG_INSTALLMENTS = 4
# Orders in these states are no longer on their way, delivery time or not.
CLOSED_STATUSES = [DELIVERED, "canceled", "unavailable"]


def _cents(col: str) -> Column:
    """A currency amount in whole cents, wide enough to multiply two of them exactly."""
    return (F.coalesce(money(col), F.lit(0)) * 100).cast("decimal(18,0)")


# ---------------------------------------------------------------- seller settlement

def seller_settlement(lines: DataFrame, payments: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """What each seller is due per delivery month, before fees.

    The amount paid for a delivered order is split among its sellers by price plus
    freight (equally if that is zero) in whole cents.  Cents lost to rounding down go one
    each to the largest fractions cut off, so the shares add up to the amount paid.
    """
    orders = parse_order_times(orders_raw.distinct()).where(
        (F.col("order_status") == F.lit(DELIVERED)) & F.col("order_delivered_customer_date").isNotNull())
    months = orders.select("order_id", month_bucket("order_delivered_customer_date").alias("delivery_month"))
    paid = payments.distinct().groupBy("order_id").agg(
        F.sum(_cents("payment_value")).cast("decimal(18,0)").alias("paid"))
    charged = lines.distinct().groupBy("order_id", "seller_id").agg(
        F.sum(_cents("price") + _cents("freight_value")).cast("decimal(18,0)").alias("charged"))

    sellers = Window.partitionBy("order_id")  # the sellers of one order, a handful of rows
    total = F.sum("charged").over(sellers)
    shares = (charged.join(paid, "order_id").join(months, "order_id")
              .withColumn("weight", F.when(total == 0, F.lit(1)).otherwise(F.col("charged")).cast("decimal(18,0)"))
              .withColumn("weights", F.sum("weight").over(sellers).cast("decimal(18,0)"))
              .withColumn("cut", F.expr("pmod(paid * weight, weights)"))
              .withColumn("share", F.expr("(paid * weight - cut) div weights")))
    left_over = F.col("paid") - F.sum("share").over(sellers)
    place = F.row_number().over(sellers.orderBy(F.desc("cut"), "seller_id"))
    due = shares.withColumn("due", F.col("share") + (place <= left_over).cast("int"))
    return due.groupBy("seller_id", "delivery_month").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.sum("charged").cast("double") / 100).alias("charged"),
        (F.sum("due").cast("double") / 100).alias("due"))


# ---------------------------------------------------------------- card receivables

def receivables_schedule(payments: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Card money falling due per month and what is still outstanding after it.

    A payment in n installments falls due in n equal parts in the months after the
    purchase.  Payments are summed per purchase month and n before they are spread, so the
    spread rows depend on the calendar, not on the number of payments.
    """
    orders = parse_order_times(orders_raw.distinct()).where(F.col("order_purchase_timestamp").isNotNull())
    cards = payments.distinct().where(F.col("payment_type") == F.lit(CREDIT_CARD))
    plans = (cards.join(orders.select("order_id", month_index("order_purchase_timestamp").alias("bought")), "order_id")
             .groupBy("bought", F.greatest("payment_installments", F.lit(1)).alias("n"))
             .agg(F.count(F.lit(1)).alias("cards"),
                  F.coalesce(F.sum(money("payment_value")), F.lit(0)).cast("double").alias("value")))
    # Month i after the purchase: one part is due (none in month 0) and n - i are still to come.
    spread = plans.select("*", F.explode(F.sequence(F.lit(0), F.col("n"))).alias("i"))
    part = F.col("value") / F.col("n")
    is_due = F.col("i") > 0
    monthly = spread.groupBy((F.col("bought") + F.col("i")).alias("month")).agg(
        F.sum(F.when(is_due, F.col("cards")).otherwise(0)).alias("installments"),
        F.sum(F.when(is_due, part).otherwise(0.0)).alias("due_value"),
        F.sum(F.when(is_due & (F.col("n") >= LONG_INSTALLMENTS), part).otherwise(0.0)).alias("long_value"),
        F.sum(part * (F.col("n") - F.col("i"))).alias("outstanding"))
    months = plans.agg(F.min(F.col("bought") + 1).alias("a"), F.max(F.col("bought") + F.col("n")).alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("month"))
    text = F.format_string("%04d-%02d", F.expr("month div 12"), F.col("month") % 12 + 1)
    return months.join(monthly, "month", "left").select(
        text.alias("due_month"), F.coalesce("installments", F.lit(0)).cast("bigint").alias("installments"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["due_value", "long_value", "outstanding"]])


# ---------------------------------------------------------------- open orders

def open_orders_daily(orders_raw: DataFrame) -> DataFrame:
    """Per calendar day: orders purchased, delivered, still open at its end, and overdue.

    Each order adds one to the running counts on the day it opens (or becomes overdue) and
    takes it back on the day it is delivered.  Only the daily sums are accumulated.
    """
    o = parse_order_times(orders_raw.distinct())
    closed = F.coalesce(F.col("order_status").isin(CLOSED_STATUSES), F.lit(False))
    bought, done = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    promised = F.to_date(estimate)
    # A day ends at least 24 hours past the estimate if the estimate is no later than its first moment.
    overdue_from = F.when(estimate == promised.cast("timestamp_ntz"), promised).otherwise(F.date_add(promised, 1))
    kept = (o.where(F.col("order_purchase_timestamp").isNotNull()
                    & (F.col("order_delivered_customer_date").isNotNull() | ~closed))
            .select(bought.alias("bought"), done.alias("done"),
                    F.when(estimate.isNotNull(), F.greatest(bought, overdue_from)).alias("late")))

    def event(day: Column, applies: Column, **counts: int) -> Column:
        return F.struct(F.when(applies, day).alias("day"),
                        *[F.lit(counts.get(c, 0)).alias(c) for c in ["purchased", "delivered", "opened", "overdue"]])

    b, d, late = F.col("bought"), F.col("done"), F.col("late")
    opens, turns_late = d.isNull() | (d > b), late.isNotNull() & (d.isNull() | (d > late))
    daily = (kept.select(F.inline(F.array(
        event(b, F.lit(True), purchased=1), event(d, d.isNotNull(), delivered=1),
        event(b, opens, opened=1), event(d, opens, opened=-1),
        event(late, turns_late, overdue=1), event(d, turns_late, overdue=-1))))
        .where("day is not null").groupBy("day")
        .agg(*[F.sum(c).alias(c) for c in ["purchased", "delivered", "opened", "overdue"]]))
    days = kept.agg(F.min("bought").alias("a"), F.max("bought").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    count = {c: F.coalesce(F.col(c), F.lit(0)) for c in ["purchased", "delivered", "opened", "overdue"]}
    return days.join(daily, "day", "left").select(
        "day", count["purchased"].alias("purchased"), count["delivered"].alias("delivered"),
        F.sum(count["opened"]).over(so_far).alias("open_orders"),
        F.sum(count["overdue"]).over(so_far).alias("overdue"))


# ---------------------------------------------------------------- entries (spark, base_dir)

def seller_settlement_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_settlement(*[read_table(spark, base_dir, n) for n in ["order_lines", "order_payments", "shop_orders"]])


def receivables_schedule_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return receivables_schedule(read_table(spark, base_dir, "order_payments"), read_table(spark, base_dir, "shop_orders"))


def open_orders_daily_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_orders_daily(read_table(spark, base_dir, "shop_orders"))
