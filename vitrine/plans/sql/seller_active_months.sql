WITH o AS (SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS approved,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS carrier,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders),
a AS (
  SELECT DISTINCT l.seller_id, year(o.purchase) * 12 + month(o.purchase) - 1 AS m, strftime(o.purchase, '%Y-%m') AS ano_mes
  FROM order_lines l JOIN o ON o.order_id = l.order_id WHERE o.purchase IS NOT NULL
), g AS (SELECT *, m - lag(m) OVER (PARTITION BY seller_id ORDER BY m) - 1 AS gap FROM a)
SELECT seller_id, min(ano_mes) AS first_month, max(ano_mes) AS last_month, CAST(COUNT(*) AS INTEGER) AS active_months,
       CAST(COALESCE(max(gap), 0) AS INTEGER) AS longest_gap_months
FROM g GROUP BY seller_id
