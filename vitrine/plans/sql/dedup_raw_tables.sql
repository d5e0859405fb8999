SELECT 'shop_orders' AS table_name, (SELECT COUNT(*) FROM shop_orders) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS rows_out
UNION ALL SELECT 'order_payments', (SELECT COUNT(*) FROM order_payments), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments))
UNION ALL SELECT 'order_reviews', (SELECT COUNT(*) FROM order_reviews), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews))
UNION ALL SELECT 'order_lines', (SELECT COUNT(*) FROM order_lines), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines))
UNION ALL SELECT 'shoppers', (SELECT COUNT(*) FROM shoppers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shoppers))
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'sellers', (SELECT COUNT(*) FROM sellers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers))
UNION ALL SELECT 'category_names', (SELECT COUNT(*) FROM category_names), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category_names))
