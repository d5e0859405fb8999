WITH raw AS (SELECT DISTINCT * FROM shop_orders),
o AS (
  SELECT order_id, order_status,
         order_purchase_timestamp AS r1, order_approved_at AS r2, order_delivered_carrier_date AS r3,
         order_delivered_customer_date AS r4, order_estimated_delivery_date AS r5,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase, CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS approved,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS carrier, CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM raw
)
SELECT DISTINCT order_id, anomaly FROM (
  SELECT order_id, 'unparseable_time' AS anomaly FROM o
   WHERE (r1 IS NOT NULL AND purchase IS NULL) OR (r2 IS NOT NULL AND approved IS NULL)
      OR (r3 IS NOT NULL AND carrier IS NULL) OR (r4 IS NOT NULL AND delivered IS NULL)
      OR (r5 IS NOT NULL AND estimate IS NULL)
  UNION ALL SELECT order_id, 'approved_before_purchase' FROM o WHERE approved < purchase
  UNION ALL SELECT order_id, 'carrier_before_approval' FROM o WHERE carrier < approved
  UNION ALL SELECT order_id, 'delivered_before_carrier' FROM o WHERE delivered < carrier
  UNION ALL SELECT order_id, 'delivered_before_purchase' FROM o WHERE delivered < purchase
  UNION ALL SELECT order_id, 'delivered_without_date' FROM o WHERE order_status = 'delivered' AND delivered IS NULL
)
