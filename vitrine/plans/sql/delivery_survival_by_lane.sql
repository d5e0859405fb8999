WITH t AS (
  SELECT DISTINCT order_id, customer_id, order_status, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS bought,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS done
  FROM shop_orders
), o AS (
  SELECT * FROM t WHERE bought IS NOT NULL AND NOT coalesce(done < bought, false)
    AND (done IS NOT NULL OR order_status IS NULL OR order_status NOT IN ('delivered', 'canceled', 'unavailable'))
), timed AS (
  SELECT *, floor(epoch(coalesce(done, (SELECT greatest(MAX(bought), MAX(done)) FROM o)) - bought) / 86400)::BIGINT AS days FROM o
), lane AS (
  SELECT DISTINCT o.order_id, s.seller_state, c.customer_state, o.days, o.done IS NOT NULL AS arrived
  FROM timed o JOIN shoppers c USING (customer_id) JOIN order_lines l ON l.order_id = o.order_id JOIN sellers s USING (seller_id)
  WHERE s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL
), days AS (
  SELECT DISTINCT seller_state, customer_state, days FROM lane WHERE arrived
), counted AS (
  SELECT d.seller_state, d.customer_state, d.days, COUNT(*) AS at_risk, COUNT(*) FILTER (l.days = d.days AND l.arrived) AS delivered
  FROM days d JOIN lane l ON l.seller_state = d.seller_state AND l.customer_state = d.customer_state AND l.days >= d.days
  GROUP BY ALL
)
SELECT seller_state, customer_state, days, at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY seller_state, customer_state ORDER BY days) AS still_open
FROM counted
