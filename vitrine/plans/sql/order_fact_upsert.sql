WITH o AS (SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders),
pay AS (SELECT order_id, CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS payment_total FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
it AS (SELECT order_id, COUNT(*) AS items, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS item_value,
              CAST(SUM(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight_total FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
rv AS (SELECT order_id, AVG(review_score) AS review_score FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1),
sh AS (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers)
SELECT o.order_id, sh.customer_unique_id, o.order_status, o.purchase AS order_purchase_timestamp, pay.payment_total,
       COALESCE(it.items, 0) AS items, COALESCE(it.item_value, 0.0) AS item_value, COALESCE(it.freight_total, 0.0) AS freight_total,
       rv.review_score,
       CASE WHEN o.order_status = 'delivered' THEN COALESCE(date_diff('microsecond', o.estimate, o.delivered) >= 86400000000, false) END AS late
FROM o LEFT JOIN sh ON sh.customer_id = o.customer_id LEFT JOIN pay ON pay.order_id = o.order_id
     LEFT JOIN it ON it.order_id = o.order_id LEFT JOIN rv ON rv.order_id = o.order_id
