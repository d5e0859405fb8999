SELECT order_id, order_item_id, product_id, price, freight_value,
       CASE WHEN price <> 0 THEN freight_value / price END AS freight_ratio,
       COALESCE(CASE WHEN price <> 0 THEN freight_value / price END >= 0.75, false) AS frete_alto
FROM order_lines
