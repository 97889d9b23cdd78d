WITH windows AS (
    SELECT doc_id, unnest([{'start': i, 'phrase': array_to_string(words[i:i + 7], ' ')}
                           FOR i IN range(1, len(words) - 6)], recursive := true)
    FROM document_words
), covered AS (
    SELECT doc_id, unnest(range(start, start + 8)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
), lined AS (
    SELECT *, [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS places FROM covered GROUP BY doc_id) USING (doc_id)
