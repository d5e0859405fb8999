SELECT CAST(CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) END AS DATE) AS review_day, review_score, COUNT(*) AS reviews
FROM order_reviews
WHERE CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) END IS NOT NULL AND review_score IS NOT NULL
GROUP BY 1, 2
