WITH p AS (
  SELECT s.customer_unique_id, COUNT(DISTINCT o.order_id) AS n
  FROM shop_orders o JOIN shoppers s ON s.customer_id = o.customer_id
  GROUP BY s.customer_unique_id
)
SELECT COUNT(*) AS total_clientes_unicos,
       COUNT(*) FILTER (WHERE n > 1) AS clientes_com_recompra,
       CASE WHEN COUNT(*) > 0 THEN round_even(CAST(COUNT(*) FILTER (WHERE n > 1) AS DOUBLE) / COUNT(*) * 100 * 100, 0) / 100 END AS taxa_recompra_pct
FROM p
