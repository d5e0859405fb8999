-- NaN is recognised by its text form, which covers every NaN bit pattern.
WITH m AS (
  SELECT quantile_cont(product_name_lenght, 0.5) FILTER (WHERE NOT (CAST(product_name_lenght AS VARCHAR) IN ('nan', '-nan'))) AS m_product_name_lenght,
         quantile_cont(product_description_lenght, 0.5) FILTER (WHERE NOT (CAST(product_description_lenght AS VARCHAR) IN ('nan', '-nan'))) AS m_product_description_lenght,
         quantile_cont(product_photos_qty, 0.5) FILTER (WHERE NOT (CAST(product_photos_qty AS VARCHAR) IN ('nan', '-nan'))) AS m_product_photos_qty,
         quantile_cont(product_weight_g, 0.5) FILTER (WHERE NOT (CAST(product_weight_g AS VARCHAR) IN ('nan', '-nan'))) AS m_product_weight_g,
         quantile_cont(product_length_cm, 0.5) FILTER (WHERE NOT (CAST(product_length_cm AS VARCHAR) IN ('nan', '-nan'))) AS m_product_length_cm,
         quantile_cont(product_height_cm, 0.5) FILTER (WHERE NOT (CAST(product_height_cm AS VARCHAR) IN ('nan', '-nan'))) AS m_product_height_cm,
         quantile_cont(product_width_cm, 0.5) FILTER (WHERE NOT (CAST(product_width_cm AS VARCHAR) IN ('nan', '-nan'))) AS m_product_width_cm
  FROM products
)
SELECT product_id, COALESCE(product_category_name, 'sem_categoria') AS product_category_name,
       COALESCE(CASE WHEN (CAST(product_name_lenght AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE product_name_lenght END, m.m_product_name_lenght) AS product_name_lenght,
       COALESCE(CASE WHEN (CAST(product_description_lenght AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE product_description_lenght END, m.m_product_description_lenght) AS product_description_lenght,
       COALESCE(CASE WHEN (CAST(product_photos_qty AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE product_photos_qty END, m.m_product_photos_qty) AS product_photos_qty,
       COALESCE(CASE WHEN (CAST(product_weight_g AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE product_weight_g END, m.m_product_weight_g) AS product_weight_g,
       COALESCE(CASE WHEN (CAST(product_length_cm AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE product_length_cm END, m.m_product_length_cm) AS product_length_cm,
       COALESCE(CASE WHEN (CAST(product_height_cm AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE product_height_cm END, m.m_product_height_cm) AS product_height_cm,
       COALESCE(CASE WHEN (CAST(product_width_cm AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE product_width_cm END, m.m_product_width_cm) AS product_width_cm
FROM products, m
