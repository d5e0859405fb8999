SELECT 'shop_orders' AS table_name, COUNT(*) AS rows, 8 AS column_count FROM shop_orders
UNION ALL SELECT 'order_payments', COUNT(*), 5 FROM order_payments
UNION ALL SELECT 'order_reviews', COUNT(*), 7 FROM order_reviews
UNION ALL SELECT 'order_lines', COUNT(*), 7 FROM order_lines
UNION ALL SELECT 'shoppers', COUNT(*), 5 FROM shoppers
UNION ALL SELECT 'products', COUNT(*), 9 FROM products
UNION ALL SELECT 'sellers', COUNT(*), 4 FROM sellers
UNION ALL SELECT 'category_names', COUNT(*), 2 FROM category_names
