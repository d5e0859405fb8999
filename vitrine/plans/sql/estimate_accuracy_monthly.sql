WITH o AS (SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS approved,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS carrier,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders)
SELECT strftime(purchase, '%Y-%m') AS ano_mes, COUNT(*) AS orders,
       AVG(date_diff('microsecond', estimate, delivered) / 86400000000.0) AS mean_error_days,
       CAST(COUNT(*) FILTER (WHERE delivered < estimate) AS DOUBLE) / COUNT(*) * 100 AS early_pct,
       CAST(COUNT(*) FILTER (WHERE date_diff('microsecond', estimate, delivered) >= 86400000000) AS DOUBLE) / COUNT(*) * 100 AS late_pct
FROM o
WHERE order_status = 'delivered' AND delivered IS NOT NULL AND estimate IS NOT NULL AND purchase IS NOT NULL
GROUP BY 1
