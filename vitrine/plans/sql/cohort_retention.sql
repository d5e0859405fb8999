WITH bo AS (SELECT DISTINCT s.customer_unique_id, o.order_id, o.purchase
  FROM (SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS approved,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS carrier,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimate
  FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shoppers) s ON s.customer_id = o.customer_id
  WHERE o.purchase IS NOT NULL),
a AS (SELECT DISTINCT customer_unique_id, year(purchase) * 12 + month(purchase) - 1 AS m, strftime(purchase, '%Y-%m') AS ano_mes FROM bo),
f AS (SELECT customer_unique_id, min(m) AS m0, arg_min(ano_mes, m) AS cohort_month FROM a GROUP BY 1),
c AS (SELECT f.cohort_month, CAST(a.m - f.m0 AS INTEGER) AS month_offset, COUNT(*) AS buyers
      FROM a JOIN f USING (customer_unique_id) GROUP BY 1, 2)
SELECT c.cohort_month, c.month_offset, c.buyers, CAST(c.buyers AS DOUBLE) / b.buyers AS retention
FROM c JOIN c b ON b.cohort_month = c.cohort_month AND b.month_offset = 0
