WITH d AS (
  SELECT order_id, customer_id,
         floor(date_diff('microsecond', CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END, CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END) / 86400000000.0) AS atraso_dias
  FROM shop_orders WHERE order_status = 'delivered'
), m AS (
  SELECT COALESCE(d.atraso_dias > 0, false) AS late, r.review_score
  FROM d LEFT JOIN order_reviews r USING (order_id) LEFT JOIN shoppers s ON s.customer_id = d.customer_id
)
SELECT CASE WHEN late THEN 'Atrasado' ELSE 'No Prazo' END AS status,
       round_even(AVG(review_score) * 100, 0) / 100 AS nota_media
FROM m GROUP BY late ORDER BY late
