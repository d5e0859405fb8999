WITH i AS (
  SELECT order_id, SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS items_total
  FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id IS NOT NULL GROUP BY order_id
), p AS (
  SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS paid_total
  FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT COALESCE(i.order_id, p.order_id) AS order_id, CAST(items_total AS DOUBLE) AS items_total,
       CAST(paid_total AS DOUBLE) AS paid_total, CAST(paid_total - items_total AS DOUBLE) AS diff,
       CASE WHEN items_total IS NULL THEN 'no_items' WHEN paid_total IS NULL THEN 'no_payment'
            WHEN abs(paid_total - items_total) <= 0.01 THEN 'match'
            WHEN paid_total - items_total > 0 THEN 'overpaid' ELSE 'underpaid' END AS status
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
