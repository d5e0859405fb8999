WITH o AS (
  SELECT DISTINCT order_id, order_status, CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS done,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS promised,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS handed
  FROM shop_orders
), due AS (
  SELECT order_id, MAX(due) AS due
  FROM (SELECT order_id, CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) END AS due FROM order_lines) GROUP BY order_id
), late AS (
  SELECT order_id, floor(epoch(done - promised) / 86400)::BIGINT AS atraso_dias, epoch(done - promised) AS overdue,
         epoch(handed - due.due) AS delay
  FROM o LEFT JOIN due USING (order_id)
  WHERE order_status = 'delivered' AND epoch(done - promised) >= 86400
)
SELECT DISTINCT order_id, atraso_dias, delay / 3600 AS handoff_delay_hours,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay <= 0 THEN 'carrier' WHEN overdue - delay < 86400 THEN 'seller' ELSE 'both' END AS cause
FROM late
