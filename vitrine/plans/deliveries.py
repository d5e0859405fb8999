"""How long deliveries take, learning also from open orders, and who made the late ones late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, floor_days, micros_between, parse_time
from vitrine.plans.cashflow import CLOSED_STATUSES
from vitrine.plans.clean import parse_order_times
from vitrine.plans.enrich import delivered_orders
from vitrine.sources.tables import read_table


def delivery_survival_by_lane(orders_raw: DataFrame, lines: DataFrame, sellers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per lane from seller state to buyer state: the chance that an order is still under way after n days.

    Leaving out orders that have not arrived yet would make deliveries look faster than
    they are.  They count here as at risk for as many days as they are known to have been
    open (the Kaplan-Meier estimate).  The windows run over a lane's days, not its orders.
    """
    o = parse_order_times(orders_raw.distinct())
    bought, done = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    closed = F.coalesce(F.col("order_status").isin(CLOSED_STATUSES), F.lit(False))
    kept = o.where(bought.isNotNull() & F.when(done.isNull(), ~closed).otherwise(done >= bought)).select(
        "order_id", "customer_id", bought.alias("bought"), done.alias("done"))
    # One row, joined as a column: the time up to which the data tells what was delivered.
    known = kept.agg(F.greatest(F.max("bought"), F.max("done")).alias("_known"))
    timed = kept.crossJoin(known).select("order_id", "customer_id", floor_days("bought", F.coalesce("done", "_known")).alias("days"),
                                         F.col("done").isNotNull().alias("arrived"))
    origins = lines.select("order_id", "seller_id").distinct().join(
        sellers.select("seller_id", "seller_state").where("seller_state is not null").distinct(), "seller_id").select("order_id", "seller_state").distinct()
    targets = shoppers.select("customer_id", "customer_state").where("customer_state is not null").distinct()
    counted = (timed.join(targets, "customer_id").join(origins, "order_id")
               .select("order_id", "seller_state", "customer_state", "days", "arrived").distinct()
               .groupBy("seller_state", "customer_state", "days")
               .agg(F.count(F.lit(1)).alias("_orders"), F.count_if("arrived").alias("delivered")))
    lane = Window.partitionBy("seller_state", "customer_state")
    risky = counted.withColumn("at_risk", F.sum("_orders").over(lane.orderBy(F.desc("days")))).where("delivered > 0")
    stays = F.product(1 - F.col("delivered") / F.col("at_risk")).over(
        lane.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return risky.withColumn("still_open", stays).select(
        "seller_state", "customer_state", "days", "at_risk", "delivered", "still_open")


def late_delivery_causes(orders_raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Per late order: whether the seller handed it over too late, the carrier took too long, or both.

    The seller alone is to blame if the order would have been on time without the delay
    at hand-over; the carrier alone, if there was no such delay.
    """
    parsed = parse_order_times(orders_raw.distinct())
    late = delivered_orders(parsed).where("entregue_atrasado").select(
        "order_id", "atraso_dias", "order_estimated_delivery_date", "order_delivered_customer_date").distinct()
    handed = parsed.select("order_id", "order_delivered_carrier_date").distinct()
    due = lines.groupBy("order_id").agg(F.max(parse_time("shipping_limit_date")).alias("_due"))
    delay = F.col("_delay")
    overdue = micros_between("order_estimated_delivery_date", "order_delivered_customer_date")
    cause = (F.when(delay.isNull(), "unknown").when(delay <= 0, "carrier")
             .when(overdue - delay < MICROS_PER_DAY, "seller").otherwise("both"))
    return (late.join(handed, "order_id").join(due, "order_id", "left")
            .withColumn("_delay", micros_between("_due", "order_delivered_carrier_date"))
            .select("order_id", "atraso_dias", (delay / F.lit(float(MICROS_PER_HOUR))).alias("handoff_delay_hours"),
                    cause.alias("cause")).distinct())


def delivery_survival_by_lane_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_survival_by_lane(*[read_table(spark, base_dir, n) for n in ["shop_orders", "order_lines", "sellers", "shoppers"]])


def late_delivery_causes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_delivery_causes(read_table(spark, base_dir, "shop_orders"), read_table(spark, base_dir, "order_lines"))
