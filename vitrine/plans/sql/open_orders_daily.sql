WITH t AS (
  SELECT DISTINCT order_id, order_status, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS bought,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS done,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS promised
  FROM shop_orders
), o AS (
  SELECT * FROM t WHERE bought IS NOT NULL
    AND (done IS NOT NULL OR order_status IS NULL OR order_status NOT IN ('delivered', 'canceled', 'unavailable'))
), days AS (
  SELECT unnest(generate_series(date_trunc('day', MIN(bought))::TIMESTAMP, date_trunc('day', MAX(bought))::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM o
), pairs AS (
  SELECT d, o.*, bought::DATE <= d::DATE AND (done IS NULL OR done::DATE > d::DATE) AS is_open FROM days, o
)
SELECT d::DATE AS day, COUNT(*) FILTER (bought::DATE = d::DATE) AS purchased,
       COUNT(*) FILTER (done::DATE = d::DATE) AS delivered, COUNT(*) FILTER (is_open) AS open_orders,
       COUNT(*) FILTER (is_open AND promised + INTERVAL 1 DAY <= d + INTERVAL 1 DAY) AS overdue
FROM pairs GROUP BY d
