WITH o AS (
  SELECT DISTINCT order_id, date_trunc('hour', CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END) AS window_start
  FROM shop_orders WHERE CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END IS NOT NULL
)
SELECT o.window_start, COUNT(*) AS payments, CAST(SUM(CAST(p.payment_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM order_payments p JOIN o USING (order_id) GROUP BY 1
