WITH g AS (
  SELECT s.customer_state AS estado, COUNT(*) AS pedidos
  FROM shop_orders o JOIN shoppers s ON s.customer_id = o.customer_id
  WHERE s.customer_state IS NOT NULL GROUP BY s.customer_state
)
SELECT estado, pedidos, round_even(CAST(pedidos AS DOUBLE) / SUM(pedidos) OVER () * 100 * 100, 0) / 100 AS pct
FROM g ORDER BY pedidos DESC, estado
