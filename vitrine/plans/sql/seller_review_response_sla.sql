WITH so AS (SELECT DISTINCT seller_id, order_id FROM order_lines),
r AS (
  SELECT review_id, order_id,
         date_diff('microsecond',
                   CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) END,
                   CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) END
         ) / 3600000000.0 AS h
  FROM (SELECT DISTINCT * FROM order_reviews)
), j AS (SELECT so.seller_id, r.h FROM so JOIN r USING (order_id) WHERE r.h IS NOT NULL)
SELECT seller_id, COUNT(*) AS reviews, quantile_cont(h, 0.5) AS median_hours,
       CAST(COUNT(*) FILTER (WHERE h <= 24) AS DOUBLE) / COUNT(*) * 100 AS within_24h_pct,
       CAST(COUNT(*) FILTER (WHERE h <= 72) AS DOUBLE) / COUNT(*) * 100 AS within_72h_pct
FROM j GROUP BY seller_id
