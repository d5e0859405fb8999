"""Monthly close: the headline figures as they stood at the end of each month.

Every figure is a running total, so each fact is dated with the month in which it first
counts: an order with its purchase, a delivery or review with the later of its own time and
the purchase, a returning buyer with the second purchase.  One pass over the tables sums the
facts per month; the months are then filed one after the other, and a filed month is never
written again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import MONEY, money
from vitrine.functions.times import at_least_one_day_late, parse_time
from vitrine.plans.clean import DELIVERED, parse_order_times
from vitrine.plans.jobs import state_dir
from vitrine.sources.tables import read_table

FIGURES = "month string, orders bigint, gmv double, buyers bigint, repeat_buyers bigint, delivered bigint, late bigint, mean_score double"
COUNTS = ("orders", "buyers", "repeat_buyers", "delivered", "late", "scores", "score_sum")


def _month(ts) -> F.Column:
    return F.trunc(F.to_date(ts), "month")


def new_per_month(orders: DataFrame, payments: DataFrame, reviews: DataFrame, shoppers: DataFrame) -> DataFrame:
    """What each month adds to the totals: one row per month (its first day) with any fact.

    Exactly repeated rows count once, and orders without a purchase time not at all.
    """
    bought = parse_order_times(orders.distinct()).where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", "order_status", "order_delivered_customer_date", "order_estimated_delivery_date",
        _month("order_purchase_timestamp").alias("month"))
    per_order = bought.groupBy("month").agg(F.count(F.lit(1)).alias("orders"))

    arrived = bought.where((F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull())
    late = at_least_one_day_late("order_delivered_customer_date", "order_estimated_delivery_date")
    deliveries = arrived.groupBy(F.greatest("month", _month("order_delivered_customer_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(late).alias("late"))

    months = bought.select("order_id", "month")
    paid = payments.distinct().groupBy("order_id").agg(F.sum(money("payment_value")).alias("paid"))
    income = paid.join(months, "order_id").groupBy("month").agg(F.sum("paid").alias("gmv"))

    scored = reviews.distinct().select("order_id", "review_score", _month(parse_time("review_creation_date")).alias("created"))
    scored = scored.where(F.col("review_score").isNotNull() & F.col("created").isNotNull())
    scores = scored.join(months, "order_id").groupBy(F.greatest("month", "created").alias("month")).agg(
        F.count(F.lit(1)).alias("scores"), F.sum("review_score").cast("bigint").alias("score_sum"))

    # A person's orders are counted per month first, so even a reseller is a few rows.
    people = shoppers.select("customer_id", "customer_unique_id").distinct().where(F.col("customer_unique_id").isNotNull())
    visits = (bought.join(people, "customer_id").groupBy("customer_unique_id", "month")
              .agg(F.count(F.lit(1)).alias("n")).groupBy("customer_unique_id")
              .agg(F.array_sort(F.collect_list(F.struct("month", "n"))).alias("v")))
    first = F.col("v")[0]
    second = F.when(first["n"] > 1, first["month"]).otherwise(F.get("v", F.lit(1))["month"])
    buyers = visits.select(F.inline(F.array(
        F.struct(first["month"].alias("month"), F.lit(1).alias("buyers"), F.lit(0).alias("repeat_buyers")),
        F.struct(second.alias("month"), F.lit(0).alias("buyers"), F.lit(1).alias("repeat_buyers"))))).where(
            F.col("month").isNotNull()).groupBy("month").agg(
                F.sum("buyers").alias("buyers"), F.sum("repeat_buyers").alias("repeat_buyers"))

    facts = per_order
    for part in (deliveries, income, scores, buyers):
        facts = facts.unionByName(part, allowMissingColumns=True)
    return facts.groupBy("month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(38,2)").alias("gmv"))


def closing_figures(added: DataFrame) -> DataFrame:
    """The totals at the end of every month from the first to the last purchase month.

    ``added`` has one row per month, so the running sums over it stay in one small task.
    """
    with_orders = F.when(F.col("orders") > 0, F.col("month"))
    span = added.agg(F.min(with_orders).alias("a"), F.max(with_orders).alias("b")).where(F.col("a").isNotNull())
    every = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = every.join(added, "month", "left")
    totals = filled.select("month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in (*COUNTS, "gmv")])
    return totals.select(
        F.date_format("month", "yyyy-MM").alias("month"), "orders", F.col("gmv").cast("double").alias("gmv"),
        "buyers", "repeat_buyers", "delivered", "late",
        F.try_divide(F.col("score_sum").cast("double"), F.col("scores")).alias("mean_score"))


def filed_months(spark: SparkSession, folder: str) -> DataFrame:
    """The months filed so far; empty before the first close."""
    try:
        return spark.read.schema(FIGURES).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FIGURES)


def monthly_close(spark: SparkSession, base_dir: str, stop_after: int | None = None) -> DataFrame:
    """Files each month that isn't filed yet, oldest first, and returns all filed months.

    A month is filed by appending its row before the next one is closed, so a run that was
    stopped goes on with the first month not filed.  Rows that arrive late change only months
    still to be filed.  ``stop_after`` ends the run after that many months.
    """
    folder = f"{state_dir(spark, 'monthly_close', base_dir)}/filed"
    tables = [read_table(spark, base_dir, t) for t in ("shop_orders", "order_payments", "order_reviews", "shoppers")]
    done = {r.month for r in filed_months(spark, folder).select("month").collect()}
    # One row per calendar month.
    figures = closing_figures(new_per_month(*tables)).collect()
    pending = sorted((r for r in figures if r.month not in done), key=lambda r: r.month)
    for row in pending[:stop_after]:
        spark.createDataFrame([row], FIGURES).coalesce(1).write.mode("append").parquet(folder)
    return filed_months(spark, folder)
