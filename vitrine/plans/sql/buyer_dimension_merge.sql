WITH po AS (SELECT s.customer_unique_id, o.order_id, o.purchase AS ts, s.customer_zip_code_prefix AS zip_code_prefix,
         s.customer_city AS city, s.customer_state AS state
  FROM (SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shoppers) s ON s.customer_id = o.customer_id
  WHERE o.purchase IS NOT NULL)
SELECT customer_unique_id, COUNT(DISTINCT order_id) AS orders, min(ts) AS first_purchase, max(ts) AS last_purchase,
       arg_max_null(zip_code_prefix, (ts, order_id)) AS zip_code_prefix, arg_max_null(city, (ts, order_id)) AS city,
       arg_max_null(state, (ts, order_id)) AS state
FROM po GROUP BY customer_unique_id
