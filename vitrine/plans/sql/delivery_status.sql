WITH d AS (
  SELECT order_id, customer_id,
         floor(date_diff('microsecond', CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END, CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END) / 86400000000.0) AS atraso_dias
  FROM shop_orders WHERE order_status = 'delivered'
), f AS (SELECT atraso_dias, COALESCE(atraso_dias > 0, false) AS late FROM d)
SELECT COUNT(*) AS total_pedidos_entregues,
       COUNT(*) - COUNT(*) FILTER (WHERE late) AS entregues_no_prazo,
       COUNT(*) FILTER (WHERE late) AS entregues_atrasados,
       CASE WHEN COUNT(*) > 0 THEN round_even(CAST(COUNT(*) FILTER (WHERE late) AS DOUBLE) / COUNT(*) * 100 * 100, 0) / 100 END AS pct_atrasados,
       round_even(AVG(CASE WHEN late THEN atraso_dias END) * 10, 0) / 10 AS atraso_medio_dias
FROM f
