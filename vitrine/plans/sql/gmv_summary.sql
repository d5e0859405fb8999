WITH totals AS (
  SELECT order_id, COALESCE(CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS payment_total
  FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
), g AS (
  SELECT COALESCE(CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS gmv FROM order_payments
), t AS (
  SELECT CAST(SUM(CAST(payment_total AS DECIMAL(18,2))) AS DOUBLE) / COUNT(payment_total) AS mean_ticket,
         quantile_cont(payment_total, 0.5) AS median_ticket
  FROM totals
)
SELECT round_even(g.gmv * 100, 0) / 100 AS gmv_total_brl,
       round_even(t.mean_ticket * 100, 0) / 100 AS ticket_medio_brl,
       round_even(t.median_ticket * 100, 0) / 100 AS ticket_mediana_brl,
       (SELECT COUNT(DISTINCT order_id) FROM shop_orders) AS total_pedidos,
       (SELECT COUNT(DISTINCT customer_unique_id) FROM shoppers) AS total_clientes,
       (SELECT COUNT(DISTINCT seller_id) FROM sellers) AS total_vendedores
FROM g, t
