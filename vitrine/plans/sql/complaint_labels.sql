SELECT review_id, order_id, CASE
    WHEN regexp_matches(review_comment_message, 'não respondeu|vendedor|atendimento|suporte|ignorou', 'i') THEN 'Atendimento do Vendedor'
    WHEN regexp_matches(review_comment_message, 'quebrado|defeito|danificado|parou|não funciona|estragado', 'i') THEN 'Produto com Defeito'
    WHEN regexp_matches(review_comment_message, 'diferente|errado|não era|anúncio|descrição|falso', 'i') THEN 'Produto Incorreto / Divergente'
    WHEN regexp_matches(review_comment_message, 'não recebi|não chegou|entrega|atras|demorou|prazo', 'i') THEN 'Problemas Logísticos'
    ELSE 'Outros / Sem detalhe suficiente' END AS motivo
FROM order_reviews
WHERE review_score = 1 AND review_comment_message IS NOT NULL AND review_comment_message <> 'Sem comentário'
