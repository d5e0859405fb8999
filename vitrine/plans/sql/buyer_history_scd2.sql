WITH po AS (SELECT s.customer_unique_id, o.order_id, o.purchase AS ts, s.customer_zip_code_prefix AS zip_code_prefix,
         s.customer_city AS city, s.customer_state AS state
  FROM (SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shoppers) s ON s.customer_id = o.customer_id
  WHERE o.purchase IS NOT NULL),
w AS (
  SELECT *, lag(order_id) OVER p AS prev_order, lag(zip_code_prefix) OVER p AS pz, lag(city) OVER p AS pc, lag(state) OVER p AS ps
  FROM po WINDOW p AS (PARTITION BY customer_unique_id ORDER BY ts, order_id)
), starts AS (
  SELECT * FROM w
  WHERE prev_order IS NULL OR zip_code_prefix IS DISTINCT FROM pz OR city IS DISTINCT FROM pc OR state IS DISTINCT FROM ps
), v AS (
  SELECT customer_unique_id, CAST(row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS INTEGER) AS version,
         zip_code_prefix, city, state, ts AS valid_from,
         lead(ts) OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS valid_to
  FROM starts
)
SELECT customer_unique_id, version, zip_code_prefix, city, state, valid_from, valid_to, valid_to IS NULL AS is_current FROM v
