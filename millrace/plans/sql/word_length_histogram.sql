-- Word occurrences and distinct words by length in code points.
WITH w AS (
    SELECT regexp_replace(unnest(regexp_extract_all(lower(nfc_normalize(body)), '[\p{L}\p{M}]+')), 'σ$', 'ς') AS word
    FROM text_files WHERE body IS NOT NULL
)
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS occurrences, count(DISTINCT word) AS distinct_words
FROM w GROUP BY 1
