WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(folded[i:i + 4], ' ')
                                  FOR i IN range(1, greatest(len(folded) - 3, least(len(folded) + 1, 2)))]) AS shingles
    FROM document_words
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), linked AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM held AS a JOIN held AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, linked.other FROM reached JOIN linked ON linked.doc_id = reached.other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
