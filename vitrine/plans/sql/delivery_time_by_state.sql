WITH o AS (SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS approved,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS carrier,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders),
j AS (
  SELECT s.customer_state, o.order_id,
         date_diff('microsecond', o.purchase, o.delivered) / 3600000000.0 AS h,
         COALESCE(date_diff('microsecond', o.estimate, o.delivered) >= 86400000000, false) AS late
  FROM o JOIN (SELECT DISTINCT customer_id, customer_state FROM shoppers) s ON s.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND s.customer_state IS NOT NULL
)
SELECT customer_state, COUNT(DISTINCT order_id) AS orders, quantile_cont(h, 0.5) AS median_lead_hours,
       CAST(COUNT(*) FILTER (WHERE late) AS DOUBLE) / COUNT(DISTINCT order_id) * 100 AS late_pct
FROM j GROUP BY customer_state
