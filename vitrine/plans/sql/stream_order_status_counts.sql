SELECT order_status, COUNT(DISTINCT order_id) AS orders FROM shop_orders GROUP BY order_status
