"""The thirteen business reports (A to M) and the tables they build on.

Each report is a function of the DataFrames it needs, so it can run alone, and a
(spark, base_dir) entry that reads the raw tables and applies cleaning and
enrichment first.  Report outputs are small (one row, or one row per payment
type, score, state, label...), so a final window over them is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numbers import money, money_sum, percent, round_half_even
from vitrine.functions.text import (MESSAGE_PLACEHOLDER, complaint_reason, installment_label,
                                    late_label)
from vitrine.functions.times import month_bucket, parse_time
from vitrine.operators.bucketed import BucketedTables
from vitrine.operators.percentiles import exact_percentiles
from vitrine.operators.relational import frequency, share_of_total, side_by_side, small_sorted
from vitrine.plans.clean import clean_orders, clean_products, fill_review_placeholders, parse_order_times
from vitrine.plans.enrich import (delivered_orders, items_freight, order_master, orders_monthly,
                                  products_translated, read_category_names)
from vitrine.session import write_and_read
from vitrine.sources.tables import read_table

CREDIT_CARD = "credit_card"
LONG_INSTALLMENTS = 4
ONE_STAR = 1
MONTH_FIRST, MONTH_LAST = "2017-01", "2018-08"
TOP_CATEGORIES = 10


# ---------------------------------------------------------------- shared building blocks

def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per non-null order id: the exact sum of its payment values (0 if all are null) and its row count."""
    return (payments.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.coalesce(money_sum("payment_value"), F.lit(0.0)).alias("payment_total"),
                 F.count(F.lit(1)).alias("payment_rows")))


def complaint_labels(reviews: DataFrame) -> DataFrame:
    """One-star reviews with a real message, each labelled with its complaint reason."""
    msg = F.col("review_comment_message")
    return (reviews.where((F.col("review_score") == ONE_STAR) & msg.isNotNull()
                          & (msg != F.lit(MESSAGE_PLACEHOLDER)))
            .select("review_id", "order_id", complaint_reason(msg).alias("motivo")))


# ---------------------------------------------------------------- reports

def gmv_summary(payments: DataFrame, orders: DataFrame, shoppers: DataFrame,
                sellers: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """A: total payments, mean and median paid per order, distinct orders, people and sellers.

    ``totals`` are the payments' order totals, if they are at hand.  Orders are grouped by
    what they paid once; mean and median both come from the number of orders per amount.
    """
    totals = order_payment_totals(payments) if totals is None else totals
    amounts, _ = write_and_read(totals.groupBy("payment_total").agg(F.count(F.lit(1)).alias("orders")))
    gmv = payments.agg(F.coalesce(money_sum("payment_value"), F.lit(0.0)).alias("gmv"))
    ticket = amounts.agg((F.sum(money("payment_total") * F.col("orders").cast("decimal(18,0)")).cast("double")
                          / F.sum("orders")).alias("ticket_mean"))
    median = exact_percentiles(amounts, [], "payment_total", [0.5], "orders").select(
        F.col("p0").alias("ticket_median"))
    n_orders = orders.agg(F.count_distinct("order_id").alias("total_pedidos"))
    n_people = shoppers.agg(F.count_distinct("customer_unique_id").alias("total_clientes"))
    n_sellers = sellers.agg(F.count_distinct("seller_id").alias("total_vendedores"))
    return side_by_side(gmv, ticket, median, n_orders, n_people, n_sellers).select(
        round_half_even(F.col("gmv")).alias("gmv_total_brl"),
        round_half_even(F.col("ticket_mean")).alias("ticket_medio_brl"),
        round_half_even(F.col("ticket_median")).alias("ticket_mediana_brl"),
        "total_pedidos", "total_clientes", "total_vendedores")


def monthly_revenue(orders: DataFrame, payments: DataFrame,
                    first: str = MONTH_FIRST, last: str = MONTH_LAST) -> DataFrame:
    """B: per purchase month in [first, last]: orders with payments, revenue, revenue per order.

    ``orders`` are raw (text times).  A text range on the raw purchase time,
    which every accepted layout satisfies, reaches the Parquet scan as a pushed
    filter; the parsed month then applies the exact range.
    """
    lo, hi = f"{first}-01", _month_after(last) + "-01"
    raw_ts = F.col("order_purchase_timestamp")
    scoped = orders.where((raw_ts >= F.lit(lo)) & (raw_ts < F.lit(hi))).select(
        "order_id", month_bucket(parse_time("order_purchase_timestamp")).alias("ano_mes"))
    return revenue_by_month(scoped, order_payment_totals(payments), first, last)


def revenue_by_month(monthly: DataFrame, totals: DataFrame, first: str = MONTH_FIRST, last: str = MONTH_LAST) -> DataFrame:
    """B from orders with their purchase month ``ano_mes`` and the orders' payment totals."""
    joined = monthly.where(F.col("ano_mes").between(first, last)).select("order_id", "ano_mes").join(totals, "order_id", "inner")
    return (joined.groupBy("ano_mes")
            .agg(F.count(F.lit(1)).alias("pedidos"),
                 F.sum(money("payment_total")).cast("double").alias("_sum"))
            .select("ano_mes", "pedidos",
                    round_half_even(F.col("_sum")).alias("receita"),
                    round_half_even(F.col("_sum") / F.col("pedidos")).alias("ticket_medio"))
            .transform(lambda d: small_sorted(d, "ano_mes")))


def _month_after(month: str) -> str:
    year, mon = int(month[:4]), int(month[5:7])
    year, mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}"


def payment_methods(payments: DataFrame) -> DataFrame:
    """C: per payment type, payments with a value, total value and share of value."""
    grouped = (payments.where(F.col("payment_type").isNotNull())
               .groupBy("payment_type")
               .agg(F.count("payment_value").alias("transacoes"),
                    F.coalesce(money_sum("payment_value"), F.lit(0.0)).alias("valor_total")))
    return small_sorted(share_of_total(grouped, "valor_total", "pct_valor"),
                        F.desc("valor_total"), F.asc("payment_type"))


def card_installment_split(payments: DataFrame) -> DataFrame:
    """D: credit card payments paid at once versus in installments, with shares."""
    cards = payments.where(F.col("payment_type") == F.lit(CREDIT_CARD)).select(
        installment_label("payment_installments").alias("tipo"))
    grouped = frequency(cards, "tipo", "transacoes")
    return small_sorted(share_of_total(grouped, "transacoes", "pct"), F.desc("transacoes"), F.asc("tipo"))


def long_receivables(payments: DataFrame, min_installments: int = LONG_INSTALLMENTS) -> DataFrame:
    """E: value and count of card payments in ``min_installments`` or more, as shares of all payments."""
    seg = ((F.col("payment_type") == F.lit(CREDIT_CARD))
           & (F.col("payment_installments") >= min_installments))
    seg = F.coalesce(seg, F.lit(False))
    agg = payments.agg(
        F.coalesce(F.sum(F.when(seg, money("payment_value"))).cast("double"), F.lit(0.0)).alias("seg"),
        F.coalesce(money_sum("payment_value"), F.lit(0.0)).alias("all"),
        F.count_if(seg).alias("transacoes"),
        F.count(F.lit(1)).alias("rows"))
    return agg.select(
        round_half_even(F.col("seg")).alias("valor_brl"),
        percent(F.col("seg"), F.col("all")).alias("pct_do_gmv"),
        "transacoes",
        percent(F.col("transacoes"), F.col("rows")).alias("pct_transacoes"))


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """F: reviews per score and share, highest score first."""
    grouped = frequency(reviews, "review_score", "qtd").withColumnRenamed("review_score", "nota")
    return small_sorted(share_of_total(grouped, "qtd", "pct"), F.desc("nota"))


def delay_vs_score(master: DataFrame) -> DataFrame:
    """G: mean review score of on-time versus late deliveries (one row per review)."""
    grouped = (master.groupBy("entregue_atrasado")
               .agg(round_half_even(F.avg("review_score")).alias("nota_media")))
    return small_sorted(grouped, "entregue_atrasado").select(
        late_label("entregue_atrasado").alias("status"), "nota_media")


def delivery_status(delivered: DataFrame) -> DataFrame:
    """H: delivered, on-time and late counts, late share and mean delay of late orders."""
    late = F.col("entregue_atrasado")
    agg = delivered.agg(F.count(F.lit(1)).alias("total"), F.count_if(late).alias("late"),
                        F.avg(F.when(late, F.col("atraso_dias"))).alias("mean_delay"))
    return agg.select(
        F.col("total").alias("total_pedidos_entregues"),
        (F.col("total") - F.col("late")).alias("entregues_no_prazo"),
        F.col("late").alias("entregues_atrasados"),
        percent(F.col("late"), F.col("total")).alias("pct_atrasados"),
        round_half_even(F.col("mean_delay"), 1).alias("atraso_medio_dias"))


def high_freight_items(items: DataFrame) -> DataFrame:
    """I: order lines by high-freight flag, with shares."""
    grouped = items.groupBy("frete_alto").agg(F.count(F.lit(1)).alias("qtd_itens"))
    return small_sorted(share_of_total(grouped, "qtd_itens", "pct"), F.desc("qtd_itens"), F.asc("frete_alto"))


def top10_categories(lines: DataFrame, translated: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """J: the k English categories with the most item revenue (price only) and their share
    of all item revenue, lines of unknown products included in the total."""
    # Summed per product first, so a best-selling product is one row of the join.
    per_product = lines.groupBy("product_id").agg(F.sum(money("price")).alias("_rev"))
    categorized = per_product.join(translated.select("product_id", "category_en"), "product_id")
    total = lines.agg(F.coalesce(money_sum("price"), F.lit(0.0)).alias("_total"))
    per_cat = (categorized.where(F.col("category_en").isNotNull())
               .groupBy(F.col("category_en").alias("categoria"))
               .agg(F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("receita_brl")))
    top = per_cat.orderBy(F.desc("receita_brl"), F.asc("categoria")).limit(k)
    # ``top`` has at most k rows and ``total`` exactly one.
    ranked = top.crossJoin(total).select(
        "categoria", "receita_brl", percent(F.col("receita_brl"), F.col("_total")).alias("pct"))
    return small_sorted(ranked, F.desc("receita_brl"), F.asc("categoria"))


def repeat_purchase_rate(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """K: people with an order, people with more than one distinct order, and the rate."""
    pairs = (orders.select("customer_id", "order_id")
             .join(shoppers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
             .select("customer_unique_id", "order_id").distinct())
    per_person = pairs.groupBy("customer_unique_id").agg(F.count("order_id").alias("n"))
    agg = per_person.agg(F.count(F.lit(1)).alias("people"), F.count_if(F.col("n") > 1).alias("repeat"))
    return agg.select(F.col("people").alias("total_clientes_unicos"),
                      F.col("repeat").alias("clientes_com_recompra"),
                      percent(F.col("repeat"), F.col("people")).alias("taxa_recompra_pct"))


def orders_by_state(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """L: orders (joined rows) per buyer state, with shares."""
    joined = orders.select("customer_id").join(
        shoppers.select("customer_id", "customer_state"), "customer_id", "inner")
    grouped = frequency(joined, "customer_state", "pedidos").withColumnRenamed("customer_state", "estado")
    return small_sorted(share_of_total(grouped, "pedidos", "pct"), F.desc("pedidos"), F.asc("estado"))


def one_star_reasons(labels: DataFrame) -> DataFrame:
    """M: one-star reviews per complaint reason, with shares."""
    grouped = labels.groupBy("motivo").agg(F.count(F.lit(1)).alias("qtd"))
    return small_sorted(share_of_total(grouped, "qtd", "pct"), F.desc("qtd"), F.asc("motivo"))


# ---------------------------------------------------------------- entries (spark, base_dir)

def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def order_payment_totals_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total paid per order."""
    return order_payment_totals(_t(spark, base_dir, "order_payments"))


def complaint_labels_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaint reason of each one-star review with a message."""
    return complaint_labels(_t(spark, base_dir, "order_reviews"))


def gmv_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report A."""
    return gmv_summary(_t(spark, base_dir, "order_payments"), _t(spark, base_dir, "shop_orders"),
                       _t(spark, base_dir, "shoppers"), _t(spark, base_dir, "sellers"))


def monthly_revenue_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report B."""
    return monthly_revenue(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_payments"))


def payment_methods_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report C."""
    return payment_methods(_t(spark, base_dir, "order_payments"))


def card_installment_split_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report D."""
    return card_installment_split(_t(spark, base_dir, "order_payments"))


def long_receivables_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report E."""
    return long_receivables(_t(spark, base_dir, "order_payments"))


def review_score_distribution_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report F."""
    return review_score_distribution(_t(spark, base_dir, "order_reviews"))


def _delivered_for_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    # Reports G and H read only the delay columns, which approval imputation
    # never touches, so they skip the median of approval lags.
    return delivered_orders(parse_order_times(_t(spark, base_dir, "shop_orders")))


def delay_vs_score_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report G."""
    delivered = _delivered_for_reports(spark, base_dir)
    return delay_vs_score(order_master(delivered, _t(spark, base_dir, "order_reviews"),
                                       _t(spark, base_dir, "shoppers")))


def delivery_status_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report H."""
    return delivery_status(_delivered_for_reports(spark, base_dir))


def high_freight_items_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report I."""
    return high_freight_items(items_freight(_t(spark, base_dir, "order_lines")))


def top10_categories_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report J."""
    translated = products_translated(_t(spark, base_dir, "products"), read_category_names(spark, base_dir))
    return top10_categories(_t(spark, base_dir, "order_lines"), translated)


def repeat_purchase_rate_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report K."""
    return repeat_purchase_rate(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shoppers"))


def orders_by_state_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report L."""
    return orders_by_state(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shoppers"))


def one_star_reasons_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report M."""
    return one_star_reasons(complaint_labels(_t(spark, base_dir, "order_reviews")))


def stage_tables(spark: SparkSession, base_dir: str, kept: BucketedTables) -> dict[str, DataFrame]:
    """The cleaned and the enriched tables, each written once, by order, and read back.

    Times are parsed, approvals imputed, review placeholders filled and product gaps
    imputed; then categories are translated and freight ratios, delivered orders, purchase
    months, the order master table and each order's payment total are built from them.
    """
    orders = kept.keep(clean_orders(_t(spark, base_dir, "shop_orders")).drop("approval_imputed"))
    reviews = kept.keep(fill_review_placeholders(_t(spark, base_dir, "order_reviews")))
    products = kept.keep(clean_products(_t(spark, base_dir, "products")))
    delivered = kept.keep(delivered_orders(orders))
    return {
        "orders": orders,
        "reviews": reviews,
        "products": products,
        "products_translated": kept.keep(products_translated(products, read_category_names(spark, base_dir))),
        "items_freight": kept.keep(items_freight(_t(spark, base_dir, "order_lines"))),
        "delivered_orders": delivered,
        "orders_monthly": kept.keep(orders_monthly(orders)),
        "order_master": kept.keep(order_master(delivered, reviews, _t(spark, base_dir, "shoppers"))),
        "payment_totals": kept.keep(order_payment_totals(_t(spark, base_dir, "order_payments"))),
    }


def reports_from_tables(spark: SparkSession, base_dir: str, kept: BucketedTables) -> list[tuple[str, DataFrame]]:
    """The thirteen reports, in export order, read from the cleaned and enriched tables."""
    made = stage_tables(spark, base_dir, kept)
    payments, shoppers = _t(spark, base_dir, "order_payments"), _t(spark, base_dir, "shoppers")
    orders, reviews, lines, totals = made["orders"], made["reviews"], made["items_freight"], made["payment_totals"]
    return [
        ("A_gmv", gmv_summary(payments, orders, shoppers, _t(spark, base_dir, "sellers"), totals)),
        ("B_evolucao_mensal", revenue_by_month(made["orders_monthly"], totals)),
        ("C_meios_pagamento", payment_methods(payments)),
        ("D_credito_vista_parcelado", card_installment_split(payments)),
        ("E_recebiveis_longos", long_receivables(payments)),
        ("F_distribuicao_notas", review_score_distribution(reviews)),
        ("G_atraso_x_nota", delay_vs_score(made["order_master"])),
        ("H_status_entrega", delivery_status(made["delivered_orders"])),
        ("I_frete_alto", high_freight_items(lines)),
        ("J_top10_categorias", top10_categories(lines, made["products_translated"])),
        ("K_recompra", repeat_purchase_rate(orders, shoppers)),
        ("L_distribuicao_estados", orders_by_state(orders, shoppers)),
        ("M_motivos_nota1", one_star_reasons(complaint_labels(reviews))),
    ]


# Report keys, in export order, with the report entry that builds each one.
REPORTS = [
    ("A_gmv", gmv_summary_query),
    ("B_evolucao_mensal", monthly_revenue_query),
    ("C_meios_pagamento", payment_methods_query),
    ("D_credito_vista_parcelado", card_installment_split_query),
    ("E_recebiveis_longos", long_receivables_query),
    ("F_distribuicao_notas", review_score_distribution_query),
    ("G_atraso_x_nota", delay_vs_score_query),
    ("H_status_entrega", delivery_status_query),
    ("I_frete_alto", high_freight_items_query),
    ("J_top10_categorias", top10_categories_query),
    ("K_recompra", repeat_purchase_rate_query),
    ("L_distribuicao_estados", orders_by_state_query),
    ("M_motivos_nota1", one_star_reasons_query),
]
