WITH g AS (
  SELECT COALESCE(CASE WHEN price <> 0 THEN freight_value / price END >= 0.75, false) AS frete_alto,
         COUNT(*) AS qtd_itens
  FROM order_lines GROUP BY 1
)
SELECT frete_alto, qtd_itens,
       round_even(CAST(qtd_itens AS DOUBLE) / SUM(qtd_itens) OVER () * 100 * 100, 0) / 100 AS pct
FROM g ORDER BY qtd_itens DESC, frete_alto
