WITH t AS (
  SELECT order_id, COALESCE(CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS v
  FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
), q AS (
  SELECT quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS qs FROM t
)
SELECT CAST(d.i AS INTEGER) AS decile, q.qs[d.i] AS value
FROM range(1, 10) AS d(i), q ORDER BY decile
