WITH totals AS (
  SELECT order_id, COALESCE(CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS payment_total
  FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
), o AS (
  SELECT order_id, strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END, '%Y-%m') AS ano_mes FROM shop_orders
), m AS (
  SELECT ano_mes, COUNT(*) AS pedidos, CAST(SUM(CAST(payment_total AS DECIMAL(18,2))) AS DOUBLE) AS s
  FROM o JOIN totals USING (order_id)
  WHERE ano_mes BETWEEN '2017-01' AND '2018-08'
  GROUP BY ano_mes
)
SELECT ano_mes, pedidos, round_even(s * 100, 0) / 100 AS receita,
       round_even(s / pedidos * 100, 0) / 100 AS ticket_medio
FROM m ORDER BY ano_mes
