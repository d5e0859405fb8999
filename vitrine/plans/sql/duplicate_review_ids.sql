WITH p AS (SELECT DISTINCT review_id, order_id FROM order_reviews WHERE order_id IS NOT NULL)
SELECT review_id, COUNT(*) AS orders, list_sort(list(order_id)) AS order_ids
FROM p GROUP BY review_id HAVING COUNT(*) > 1
