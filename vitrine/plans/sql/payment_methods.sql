WITH g AS (
  SELECT payment_type, COUNT(payment_value) AS transacoes,
         COALESCE(CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS valor_total
  FROM order_payments WHERE payment_type IS NOT NULL GROUP BY payment_type
)
SELECT payment_type, transacoes, valor_total,
       round_even(valor_total / SUM(valor_total) OVER () * 100 * 100, 0) / 100 AS pct_valor
FROM g ORDER BY valor_total DESC, payment_type
