WITH g AS (
  SELECT review_score AS nota, COUNT(*) AS qtd FROM order_reviews
  WHERE review_score IS NOT NULL GROUP BY review_score
)
SELECT nota, qtd, round_even(CAST(qtd AS DOUBLE) / SUM(qtd) OVER () * 100 * 100, 0) / 100 AS pct
FROM g ORDER BY nota DESC
