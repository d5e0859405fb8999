WITH o AS (
  SELECT DISTINCT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM shop_orders
), c AS (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers)
SELECT l.order_id, l.order_item_id, t::DATE AS purchase_date, COALESCE(customer_unique_id, 'unknown') AS buyer_key,
       CASE WHEN l.product_id IN (SELECT product_id FROM products) THEN l.product_id ELSE 'unknown' END AS product_key,
       CASE WHEN l.seller_id IN (SELECT seller_id FROM sellers) THEN l.seller_id ELSE 'unknown' END AS seller_key,
       price, freight_value
FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN o USING (order_id) LEFT JOIN c USING (customer_id)
