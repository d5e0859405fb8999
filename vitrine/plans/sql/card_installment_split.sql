WITH g AS (
  SELECT CASE WHEN payment_installments > 1 THEN 'Parcelado (>1x)' ELSE 'À Vista (1x)' END AS tipo,
         COUNT(*) AS transacoes
  FROM order_payments WHERE payment_type = 'credit_card' GROUP BY 1
)
SELECT tipo, transacoes,
       round_even(CAST(transacoes AS DOUBLE) / SUM(transacoes) OVER () * 100 * 100, 0) / 100 AS pct
FROM g ORDER BY transacoes DESC, tipo
