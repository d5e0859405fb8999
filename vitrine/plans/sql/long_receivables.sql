WITH a AS (
  SELECT COALESCE(CAST(SUM(CASE WHEN payment_type = 'credit_card' AND payment_installments >= 4
                               THEN CAST(payment_value AS DECIMAL(18,2)) END) AS DOUBLE), 0.0) AS seg,
         COALESCE(CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total,
         COUNT(*) FILTER (WHERE payment_type = 'credit_card' AND payment_installments >= 4) AS transacoes,
         COUNT(*) AS n
  FROM order_payments
)
SELECT round_even(seg * 100, 0) / 100 AS valor_brl,
       CASE WHEN total <> 0 THEN round_even(seg / total * 100 * 100, 0) / 100 END AS pct_do_gmv,
       transacoes,
       CASE WHEN n <> 0 THEN round_even(CAST(transacoes AS DOUBLE) / n * 100 * 100, 0) / 100 END AS pct_transacoes
FROM a
