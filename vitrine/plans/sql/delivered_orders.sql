WITH p AS (
  SELECT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS approved,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders
), m AS (
  SELECT CAST(floor(quantile_cont(date_diff('microsecond', purchase, approved), 0.5)) AS BIGINT) AS lag
  FROM p WHERE purchase IS NOT NULL AND approved IS NOT NULL
), d AS (
  SELECT order_id, customer_id, purchase AS order_purchase_timestamp,
         CASE WHEN approved IS NULL AND purchase IS NOT NULL AND m.lag IS NOT NULL
              THEN purchase + to_microseconds(m.lag) ELSE approved END AS order_approved_at,
         delivered AS order_delivered_customer_date, estimate AS order_estimated_delivery_date,
         CAST(floor(date_diff('microsecond', purchase, delivered) / 86400000000.0) AS BIGINT) AS lead_time_dias,
         CAST(floor(date_diff('microsecond', estimate, delivered) / 86400000000.0) AS BIGINT) AS atraso_dias
  FROM p, m WHERE order_status = 'delivered'
)
SELECT *, COALESCE(atraso_dias > 0, false) AS entregue_atrasado FROM d
