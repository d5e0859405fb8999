WITH d AS (
  SELECT order_id, customer_id,
         CAST(floor(date_diff('microsecond', CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END, CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END) / 86400000000.0) AS BIGINT) AS atraso_dias
  FROM shop_orders WHERE order_status = 'delivered'
)
SELECT d.order_id, d.customer_id, d.atraso_dias, COALESCE(d.atraso_dias > 0, false) AS entregue_atrasado,
       r.review_score, s.customer_state, s.customer_unique_id
FROM d LEFT JOIN order_reviews r ON r.order_id = d.order_id
       LEFT JOIN shoppers s ON s.customer_id = d.customer_id
