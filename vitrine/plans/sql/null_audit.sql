-- NaN is recognised by its text form, which covers every NaN bit pattern.
WITH a AS (
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, (SELECT COUNT(*) FILTER (WHERE review_id IS NULL) FROM order_reviews) AS nulls_before, (SELECT COUNT(*) FILTER (WHERE review_id IS NULL) FROM order_reviews) AS nulls_after
UNION ALL SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, (SELECT COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_reviews) AS nulls_before, (SELECT COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_reviews) AS nulls_after
UNION ALL SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, (SELECT COUNT(*) FILTER (WHERE review_score IS NULL) FROM order_reviews) AS nulls_before, (SELECT COUNT(*) FILTER (WHERE review_score IS NULL) FROM order_reviews) AS nulls_after
UNION ALL SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, (SELECT COUNT(*) FILTER (WHERE review_comment_title IS NULL) FROM order_reviews) AS nulls_before, 0 AS nulls_after
UNION ALL SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, (SELECT COUNT(*) FILTER (WHERE review_comment_message IS NULL) FROM order_reviews) AS nulls_before, 0 AS nulls_after
UNION ALL SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, (SELECT COUNT(*) FILTER (WHERE review_creation_date IS NULL) FROM order_reviews) AS nulls_before, (SELECT COUNT(*) FILTER (WHERE review_creation_date IS NULL) FROM order_reviews) AS nulls_after
UNION ALL SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, (SELECT COUNT(*) FILTER (WHERE review_answer_timestamp IS NULL) FROM order_reviews) AS nulls_before, (SELECT COUNT(*) FILTER (WHERE review_answer_timestamp IS NULL) FROM order_reviews) AS nulls_after
UNION ALL SELECT 'products', 'product_id', (SELECT COUNT(*) FILTER (WHERE product_id IS NULL) FROM products), (SELECT COUNT(*) FILTER (WHERE product_id IS NULL) FROM products)
UNION ALL SELECT 'products', 'product_category_name', (SELECT COUNT(*) FILTER (WHERE product_category_name IS NULL) FROM products), 0
UNION ALL SELECT 'products', 'product_name_lenght', (SELECT COUNT(*) FILTER (WHERE product_name_lenght IS NULL OR (CAST(product_name_lenght AS VARCHAR) IN ('nan', '-nan'))) FROM products), (SELECT CASE WHEN COUNT(*) FILTER (WHERE NOT (product_name_lenght IS NULL OR (CAST(product_name_lenght AS VARCHAR) IN ('nan', '-nan')))) = 0 THEN COUNT(*) ELSE 0 END FROM products)
UNION ALL SELECT 'products', 'product_description_lenght', (SELECT COUNT(*) FILTER (WHERE product_description_lenght IS NULL OR (CAST(product_description_lenght AS VARCHAR) IN ('nan', '-nan'))) FROM products), (SELECT CASE WHEN COUNT(*) FILTER (WHERE NOT (product_description_lenght IS NULL OR (CAST(product_description_lenght AS VARCHAR) IN ('nan', '-nan')))) = 0 THEN COUNT(*) ELSE 0 END FROM products)
UNION ALL SELECT 'products', 'product_photos_qty', (SELECT COUNT(*) FILTER (WHERE product_photos_qty IS NULL OR (CAST(product_photos_qty AS VARCHAR) IN ('nan', '-nan'))) FROM products), (SELECT CASE WHEN COUNT(*) FILTER (WHERE NOT (product_photos_qty IS NULL OR (CAST(product_photos_qty AS VARCHAR) IN ('nan', '-nan')))) = 0 THEN COUNT(*) ELSE 0 END FROM products)
UNION ALL SELECT 'products', 'product_weight_g', (SELECT COUNT(*) FILTER (WHERE product_weight_g IS NULL OR (CAST(product_weight_g AS VARCHAR) IN ('nan', '-nan'))) FROM products), (SELECT CASE WHEN COUNT(*) FILTER (WHERE NOT (product_weight_g IS NULL OR (CAST(product_weight_g AS VARCHAR) IN ('nan', '-nan')))) = 0 THEN COUNT(*) ELSE 0 END FROM products)
UNION ALL SELECT 'products', 'product_length_cm', (SELECT COUNT(*) FILTER (WHERE product_length_cm IS NULL OR (CAST(product_length_cm AS VARCHAR) IN ('nan', '-nan'))) FROM products), (SELECT CASE WHEN COUNT(*) FILTER (WHERE NOT (product_length_cm IS NULL OR (CAST(product_length_cm AS VARCHAR) IN ('nan', '-nan')))) = 0 THEN COUNT(*) ELSE 0 END FROM products)
UNION ALL SELECT 'products', 'product_height_cm', (SELECT COUNT(*) FILTER (WHERE product_height_cm IS NULL OR (CAST(product_height_cm AS VARCHAR) IN ('nan', '-nan'))) FROM products), (SELECT CASE WHEN COUNT(*) FILTER (WHERE NOT (product_height_cm IS NULL OR (CAST(product_height_cm AS VARCHAR) IN ('nan', '-nan')))) = 0 THEN COUNT(*) ELSE 0 END FROM products)
UNION ALL SELECT 'products', 'product_width_cm', (SELECT COUNT(*) FILTER (WHERE product_width_cm IS NULL OR (CAST(product_width_cm AS VARCHAR) IN ('nan', '-nan'))) FROM products), (SELECT CASE WHEN COUNT(*) FILTER (WHERE NOT (product_width_cm IS NULL OR (CAST(product_width_cm AS VARCHAR) IN ('nan', '-nan')))) = 0 THEN COUNT(*) ELSE 0 END FROM products)
)
SELECT table_name, column_name, nulls_before, nulls_after, nulls_before - nulls_after AS filled FROM a
