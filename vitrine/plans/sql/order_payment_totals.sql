SELECT order_id,
       COALESCE(CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS payment_total,
       COUNT(*) AS payment_rows
FROM order_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
