WITH r AS (
  SELECT row_number() OVER () AS id, lower(nfc_normalize(review_comment_message)) AS t
  FROM order_reviews
  WHERE review_score = 1 AND review_comment_message IS NOT NULL AND review_comment_message <> 'Sem comentário'
), w AS (
  SELECT DISTINCT id, unnest(regexp_extract_all(t, '[\p{L}\p{Nd}]+')) AS term FROM r
), c AS (
  SELECT term, COUNT(*) AS reviews FROM w WHERE length(term) >= 3 GROUP BY term
)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, term) AS INTEGER) AS rank, term, reviews
FROM c ORDER BY reviews DESC, term LIMIT 50
