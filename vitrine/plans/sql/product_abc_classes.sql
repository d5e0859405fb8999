WITH r AS (
  SELECT product_id, COALESCE(SUM(CAST(price AS DECIMAL(18,2))), 0) AS rev
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY product_id
), c AS (
  SELECT product_id, rev, row_number() OVER (ORDER BY rev DESC, product_id) AS rank,
         SUM(rev) OVER (ORDER BY rev DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(rev) OVER () AS total
  FROM r
)
SELECT product_id, CAST(rev AS DOUBLE) AS revenue, rank,
       CASE WHEN total <> 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_share,
       CASE WHEN total = 0 THEN 'C' WHEN rank = 1 THEN 'A'
            WHEN CAST(cum - rev AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(cum - rev AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc
FROM c
