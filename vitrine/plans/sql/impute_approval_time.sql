WITH p AS (
  SELECT order_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS approved
  FROM shop_orders
), m AS (
  SELECT CAST(floor(quantile_cont(date_diff('microsecond', purchase, approved), 0.5)) AS BIGINT) AS lag
  FROM p WHERE purchase IS NOT NULL AND approved IS NOT NULL
)
SELECT order_id, order_status, purchase AS order_purchase_timestamp,
       CASE WHEN order_status = 'delivered' AND approved IS NULL AND purchase IS NOT NULL AND m.lag IS NOT NULL
            THEN purchase + to_microseconds(m.lag) ELSE approved END AS order_approved_at,
       COALESCE(order_status = 'delivered' AND approved IS NULL AND purchase IS NOT NULL AND m.lag IS NOT NULL, false) AS approval_imputed
FROM p, m
