WITH bo AS (SELECT DISTINCT s.customer_unique_id, o.order_id, o.purchase
  FROM (SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS approved,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS carrier,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shoppers) s ON s.customer_id = o.customer_id
  WHERE o.purchase IS NOT NULL),
paid AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS v FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
p AS (
  SELECT customer_unique_id,
         CAST(floor(date_diff('microsecond', max(purchase), TIMESTAMP '2018-10-17 00:00:00') / 86400000000.0) AS BIGINT) AS recency_days,
         COUNT(DISTINCT bo.order_id) AS frequency,
         CAST(COALESCE(SUM(paid.v), 0) AS DOUBLE) AS monetary
  FROM bo LEFT JOIN paid USING (order_id) GROUP BY 1
)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_unique_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS m_score
FROM p
