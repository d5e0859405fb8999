-- Row and null-cell counts of the three cleaned tables; NaN is recognised by its text form.
WITH p AS (
  SELECT *,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS p_0,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS p_1,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS p_2,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS p_3,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS p_4
  FROM shop_orders
), m AS (
  SELECT CAST(floor(quantile_cont(date_diff('microsecond', p_0, p_1), 0.5)) AS BIGINT) AS lag
  FROM p WHERE p_0 IS NOT NULL AND p_1 IS NOT NULL
)
SELECT 'shop_orders' AS table_name, COUNT(*) AS rows, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) + COUNT(*) FILTER (WHERE customer_id IS NULL) + COUNT(*) FILTER (WHERE order_status IS NULL) + COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL) + COUNT(*) FILTER (WHERE order_approved_at IS NULL) + COUNT(*) FILTER (WHERE order_delivered_carrier_date IS NULL) + COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL) + COUNT(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS BIGINT) AS null_cells_before,
       CAST(COUNT(*) FILTER (WHERE order_id IS NULL) + COUNT(*) FILTER (WHERE customer_id IS NULL) + COUNT(*) FILTER (WHERE order_status IS NULL) + COUNT(*) FILTER (WHERE p_0 IS NULL) + COUNT(*) FILTER (WHERE p_2 IS NULL) + COUNT(*) FILTER (WHERE p_3 IS NULL) + COUNT(*) FILTER (WHERE p_4 IS NULL) + COUNT(*) FILTER (WHERE p_1 IS NULL AND NOT COALESCE(order_status = 'delivered' AND p_0 IS NOT NULL AND (SELECT lag FROM m) IS NOT NULL, false)) AS BIGINT) AS null_cells_after
FROM p
UNION ALL
SELECT 'order_reviews', COUNT(*), CAST(COUNT(*) FILTER (WHERE review_id IS NULL) + COUNT(*) FILTER (WHERE order_id IS NULL) + COUNT(*) FILTER (WHERE review_score IS NULL) + COUNT(*) FILTER (WHERE review_comment_title IS NULL) + COUNT(*) FILTER (WHERE review_comment_message IS NULL) + COUNT(*) FILTER (WHERE review_creation_date IS NULL) + COUNT(*) FILTER (WHERE review_answer_timestamp IS NULL) AS BIGINT), CAST(COUNT(*) FILTER (WHERE review_id IS NULL) + COUNT(*) FILTER (WHERE order_id IS NULL) + COUNT(*) FILTER (WHERE review_score IS NULL) + COUNT(*) FILTER (WHERE review_creation_date IS NULL) + COUNT(*) FILTER (WHERE review_answer_timestamp IS NULL) AS BIGINT) FROM order_reviews
UNION ALL
SELECT 'products', COUNT(*), CAST(COUNT(*) FILTER (WHERE product_id IS NULL) + COUNT(*) FILTER (WHERE product_category_name IS NULL) + COUNT(*) FILTER (WHERE product_name_lenght IS NULL OR CAST(product_name_lenght AS VARCHAR) IN ('nan', '-nan')) + COUNT(*) FILTER (WHERE product_description_lenght IS NULL OR CAST(product_description_lenght AS VARCHAR) IN ('nan', '-nan')) + COUNT(*) FILTER (WHERE product_photos_qty IS NULL OR CAST(product_photos_qty AS VARCHAR) IN ('nan', '-nan')) + COUNT(*) FILTER (WHERE product_weight_g IS NULL OR CAST(product_weight_g AS VARCHAR) IN ('nan', '-nan')) + COUNT(*) FILTER (WHERE product_length_cm IS NULL OR CAST(product_length_cm AS VARCHAR) IN ('nan', '-nan')) + COUNT(*) FILTER (WHERE product_height_cm IS NULL OR CAST(product_height_cm AS VARCHAR) IN ('nan', '-nan')) + COUNT(*) FILTER (WHERE product_width_cm IS NULL OR CAST(product_width_cm AS VARCHAR) IN ('nan', '-nan')) AS BIGINT), CAST(COUNT(*) FILTER (WHERE product_id IS NULL) + CASE WHEN COUNT(*) FILTER (WHERE NOT (product_name_lenght IS NULL OR CAST(product_name_lenght AS VARCHAR) IN ('nan', '-nan'))) = 0 THEN COUNT(*) ELSE 0 END + CASE WHEN COUNT(*) FILTER (WHERE NOT (product_description_lenght IS NULL OR CAST(product_description_lenght AS VARCHAR) IN ('nan', '-nan'))) = 0 THEN COUNT(*) ELSE 0 END + CASE WHEN COUNT(*) FILTER (WHERE NOT (product_photos_qty IS NULL OR CAST(product_photos_qty AS VARCHAR) IN ('nan', '-nan'))) = 0 THEN COUNT(*) ELSE 0 END + CASE WHEN COUNT(*) FILTER (WHERE NOT (product_weight_g IS NULL OR CAST(product_weight_g AS VARCHAR) IN ('nan', '-nan'))) = 0 THEN COUNT(*) ELSE 0 END + CASE WHEN COUNT(*) FILTER (WHERE NOT (product_length_cm IS NULL OR CAST(product_length_cm AS VARCHAR) IN ('nan', '-nan'))) = 0 THEN COUNT(*) ELSE 0 END + CASE WHEN COUNT(*) FILTER (WHERE NOT (product_height_cm IS NULL OR CAST(product_height_cm AS VARCHAR) IN ('nan', '-nan'))) = 0 THEN COUNT(*) ELSE 0 END + CASE WHEN COUNT(*) FILTER (WHERE NOT (product_width_cm IS NULL OR CAST(product_width_cm AS VARCHAR) IN ('nan', '-nan'))) = 0 THEN COUNT(*) ELSE 0 END AS BIGINT) FROM products
