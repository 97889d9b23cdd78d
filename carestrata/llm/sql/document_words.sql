-- The words of each document, as written and with A-Z in lower case.
SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
       [translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR word IN words] AS folded
FROM documents
