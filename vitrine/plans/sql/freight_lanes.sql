WITH st AS (
  SELECT DISTINCT o.order_id, s.customer_state
  FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders) o
  JOIN (SELECT DISTINCT customer_id, customer_state FROM shoppers) s ON s.customer_id = o.customer_id
), l AS (
  SELECT se.seller_state, st.customer_state, l.price, l.freight_value,
         CASE WHEN l.price > 0 THEN l.freight_value / l.price END AS ratio
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN sellers se ON se.seller_id = l.seller_id JOIN st ON st.order_id = l.order_id
  WHERE se.seller_state IS NOT NULL AND st.customer_state IS NOT NULL
)
SELECT seller_state, customer_state, COUNT(*) AS lines,
       CAST(SUM(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) / COUNT(freight_value) AS mean_freight,
       AVG(ratio) AS mean_ratio,
       CAST(COUNT(*) FILTER (WHERE ratio >= 0.75) AS DOUBLE) / COUNT(*) * 100 AS high_freight_pct
FROM l GROUP BY 1, 2
