WITH r AS (
  SELECT review_score,
         date_diff('microsecond', CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) END, CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) END) / 3600000000.0 AS h
  FROM (SELECT DISTINCT * FROM order_reviews)
)
SELECT review_score, COUNT(*) AS reviews, quantile_cont(h, 0.5) AS median_hours, quantile_cont(h, 0.9) AS p90_hours
FROM r WHERE h IS NOT NULL AND review_score IS NOT NULL GROUP BY review_score
