WITH p AS (SELECT DISTINCT * FROM order_payments WHERE order_id IS NOT NULL),
o AS (
  SELECT order_id, list_sort(list_distinct(list(payment_type) FILTER (WHERE payment_type IS NOT NULL))) AS types,
         COUNT(*) AS n, SUM(CAST(payment_value AS DECIMAL(18,2))) AS v
  FROM p GROUP BY order_id
)
SELECT CASE WHEN len(COALESCE(types, [])) = 0 THEN 'unknown' ELSE array_to_string(types, '+') END AS type_combo,
       COUNT(*) AS orders, CAST(SUM(n) AS BIGINT) AS payments, CAST(SUM(v) AS DOUBLE) AS value
FROM o GROUP BY 1
