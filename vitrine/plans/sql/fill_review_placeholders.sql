SELECT review_id, order_id, review_score,
       COALESCE(review_comment_title, 'Sem título') AS review_comment_title,
       COALESCE(review_comment_message, 'Sem comentário') AS review_comment_message,
       review_creation_date, review_answer_timestamp
FROM order_reviews
