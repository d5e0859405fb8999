WITH o AS (SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS approved,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS carrier,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders),
l AS (
  SELECT DISTINCT l.seller_id, l.order_id, CASE WHEN regexp_full_match(l.shipping_limit_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(l.shipping_limit_date, 'T', ' ') AS TIMESTAMP) END AS lim, o.approved, o.carrier,
         l.order_item_id, l.product_id, l.price, l.freight_value, l.shipping_limit_date
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN o ON o.order_id = l.order_id WHERE o.carrier IS NOT NULL
), h AS (
  SELECT DISTINCT seller_id, order_id, date_diff('microsecond', approved, carrier) / 3600000000.0 AS hrs
  FROM l WHERE approved IS NOT NULL
), m AS (SELECT seller_id, COUNT(*) AS handoff_orders, quantile_cont(hrs, 0.5) AS median_handoff_hours FROM h GROUP BY 1),
x AS (
  SELECT seller_id, COUNT(*) FILTER (WHERE lim IS NOT NULL) AS wl, COUNT(*) FILTER (WHERE carrier > lim) AS missed
  FROM l GROUP BY 1
)
SELECT x.seller_id, COALESCE(m.handoff_orders, 0) AS handoff_orders, m.median_handoff_hours,
       CASE WHEN wl > 0 THEN CAST(missed AS DOUBLE) / wl * 100 END AS missed_pct
FROM x LEFT JOIN m USING (seller_id)
