-- A blank, which no word can be, stands for the end of a text.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(folded, ' ')) AS token FROM document_words JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(uses) AS n_known, (SELECT sum(uses)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(uses, 0) + 0.1) / (SELECT sum(uses) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
