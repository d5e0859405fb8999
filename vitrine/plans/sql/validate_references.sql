SELECT 'order_payments.order_id' AS relation, 'shop_orders.order_id' AS parent, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE c.order_id IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows
FROM order_payments c
UNION ALL
SELECT 'order_reviews.order_id' AS relation, 'shop_orders.order_id' AS parent, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE c.order_id IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows
FROM order_reviews c
UNION ALL
SELECT 'order_lines.order_id' AS relation, 'shop_orders.order_id' AS parent, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE c.order_id IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows
FROM order_lines c
UNION ALL
SELECT 'shop_orders.customer_id' AS relation, 'shoppers.customer_id' AS parent, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE c.customer_id IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)) AS orphan_rows
FROM shop_orders c
UNION ALL
SELECT 'order_lines.product_id' AS relation, 'products.product_id' AS parent, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE c.product_id IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_rows
FROM order_lines c
UNION ALL
SELECT 'order_lines.seller_id' AS relation, 'sellers.seller_id' AS parent, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE c.seller_id IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE c.seller_id IS NOT NULL AND c.seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS orphan_rows
FROM order_lines c
UNION ALL
SELECT 'products.product_category_name' AS relation, 'category_names.product_category_name' AS parent, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE c.product_category_name IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE c.product_category_name IS NOT NULL AND c.product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL)) AS orphan_rows
FROM products c
