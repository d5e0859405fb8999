WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS approved,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS carrier,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders),
r AS (SELECT DISTINCT * FROM order_reviews),
base AS (
  SELECT seller_id, COUNT(*) AS items,
         COALESCE(CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS revenue,
         COALESCE(CAST(SUM(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS freight
  FROM l GROUP BY seller_id
), so AS (SELECT DISTINCT seller_id, order_id FROM l),
lo AS (
  SELECT so.seller_id, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE o.order_status = 'delivered'
                          AND date_diff('microsecond', o.estimate, o.delivered) >= 86400000000) AS late_orders
  FROM so LEFT JOIN o ON o.order_id = so.order_id GROUP BY so.seller_id
), sc AS (
  SELECT so.seller_id, AVG(r.review_score) AS mean_score FROM so JOIN r ON r.order_id = so.order_id
  GROUP BY so.seller_id
)
SELECT base.seller_id, lo.orders, base.items, base.revenue, base.freight, lo.late_orders, sc.mean_score
FROM base JOIN lo USING (seller_id) LEFT JOIN sc USING (seller_id)
