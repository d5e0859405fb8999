SELECT 'products_translated' AS table_name, (SELECT COUNT(*) FROM products) AS rows
UNION ALL SELECT 'items_freight', (SELECT COUNT(*) FROM order_lines)
UNION ALL SELECT 'delivered_orders', (SELECT COUNT(*) FROM shop_orders WHERE order_status = 'delivered')
UNION ALL SELECT 'orders_monthly', (SELECT COUNT(*) FROM shop_orders)
UNION ALL SELECT 'order_master', (SELECT COUNT(*) FROM shop_orders o
    LEFT JOIN order_reviews r ON r.order_id = o.order_id LEFT JOIN shoppers s ON s.customer_id = o.customer_id
    WHERE o.order_status = 'delivered')
