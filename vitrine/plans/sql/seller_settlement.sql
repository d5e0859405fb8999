WITH o AS (
  SELECT DISTINCT order_id, CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered
  FROM shop_orders WHERE order_status = 'delivered'
), paid AS (
  SELECT order_id, CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) * 100 AS HUGEINT) AS paid
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
), charged AS (
  SELECT order_id, seller_id,
         CAST(SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) * 100 AS HUGEINT) AS charged
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id, seller_id
), w AS (
  SELECT *, CASE WHEN SUM(charged) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE charged END AS weight FROM charged
), s AS (
  SELECT w.*, paid, strftime(delivered, '%Y-%m') AS delivery_month, CAST(SUM(weight) OVER (PARTITION BY w.order_id) AS HUGEINT) AS weights
  FROM w JOIN paid USING (order_id) JOIN o USING (order_id) WHERE delivered IS NOT NULL
), f AS (
  SELECT *, paid * weight // weights AS share,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY paid * weight % weights DESC, seller_id) AS place FROM s
), d AS (
  SELECT *, share + CASE WHEN place <= paid - SUM(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS due FROM f
)
SELECT seller_id, delivery_month, COUNT(*) AS orders, CAST(SUM(charged) AS DOUBLE) / 100 AS charged,
       CAST(SUM(due) AS DOUBLE) / 100 AS due
FROM d GROUP BY seller_id, delivery_month
