WITH o AS (
  SELECT DISTINCT order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM shop_orders
), p AS (
  SELECT date_trunc('month', t)::DATE AS bought, greatest(payment_installments, 1) AS n, payment_value AS v
  FROM (SELECT DISTINCT * FROM order_payments WHERE payment_type = 'credit_card') JOIN o USING (order_id) WHERE t IS NOT NULL
), parts AS (
  SELECT bought, n, v / n AS part, (bought + to_months(CAST(i AS INTEGER)))::DATE AS due
  FROM (SELECT *, unnest(range(1, n + 1)) AS i FROM p)
), months AS (
  SELECT unnest(generate_series(MIN(due)::TIMESTAMP, MAX(due)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS m FROM parts
)
SELECT strftime(m, '%Y-%m') AS due_month, COUNT(*) FILTER (due = m) AS installments,
       COALESCE(SUM(part) FILTER (due = m), 0.0) AS due_value,
       COALESCE(SUM(part) FILTER (due = m AND n >= 4), 0.0) AS long_value,
       COALESCE(SUM(part) FILTER (due > m AND bought <= m), 0.0) AS outstanding
FROM months, parts GROUP BY m
