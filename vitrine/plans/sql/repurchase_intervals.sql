WITH bo AS (SELECT DISTINCT s.customer_unique_id, o.order_id, o.purchase
  FROM (SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS approved,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS carrier,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shoppers) s ON s.customer_id = o.customer_id
  WHERE o.purchase IS NOT NULL),
w AS (
  SELECT customer_unique_id, order_id, purchase,
         lag(order_id) OVER (PARTITION BY customer_unique_id ORDER BY purchase, order_id) AS previous_order_id,
         lag(purchase) OVER (PARTITION BY customer_unique_id ORDER BY purchase, order_id) AS prev_purchase
  FROM bo
)
SELECT customer_unique_id, order_id, previous_order_id,
       date_diff('microsecond', prev_purchase, purchase) / 86400000000.0 AS gap_days
FROM w WHERE previous_order_id IS NOT NULL
