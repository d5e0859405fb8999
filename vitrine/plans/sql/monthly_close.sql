WITH t AS (
  SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS bought,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders
), o AS (SELECT * FROM t WHERE bought IS NOT NULL
), r AS (
  SELECT order_id, review_score AS score,
         CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) END AS created
  FROM (SELECT DISTINCT * FROM order_reviews)
), m AS (
  SELECT a AS start, a + INTERVAL 1 MONTH AS stop
  FROM (SELECT unnest(generate_series(date_trunc('month', min(bought))::TIMESTAMP, max(bought), INTERVAL 1 MONTH)) AS a FROM o)
), oc AS (
  SELECT stop, count(*) AS orders,
         count(*) FILTER (WHERE order_status = 'delivered' AND delivered < stop) AS delivered,
         count(*) FILTER (WHERE order_status = 'delivered' AND delivered < stop AND delivered >= estimate + INTERVAL 1 DAY) AS late
  FROM m JOIN o ON bought < stop GROUP BY stop
), pc AS (
  SELECT stop, CAST(sum(CAST(payment_value AS DECIMAL(18, 2))) AS DOUBLE) AS gmv
  FROM m JOIN o ON bought < stop JOIN (SELECT DISTINCT * FROM order_payments) USING (order_id) GROUP BY stop
), bc AS (
  SELECT stop, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS repeat_buyers
  FROM (SELECT stop, customer_unique_id, count(*) AS n FROM m JOIN o ON bought < stop
        JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers WHERE customer_unique_id IS NOT NULL) USING (customer_id) GROUP BY ALL)
  GROUP BY stop
), sc AS (
  SELECT stop, avg(score) AS mean_score FROM m JOIN o ON bought < stop JOIN r USING (order_id) WHERE created < stop GROUP BY stop
)
SELECT strftime(start, '%Y-%m') AS month, orders, coalesce(gmv, 0) AS gmv, coalesce(buyers, 0) AS buyers,
       coalesce(repeat_buyers, 0) AS repeat_buyers, delivered, late, mean_score
FROM m JOIN oc USING (stop) LEFT JOIN pc USING (stop) LEFT JOIN bc USING (stop) LEFT JOIN sc USING (stop)
