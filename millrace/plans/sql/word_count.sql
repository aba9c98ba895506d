-- Occurrences of every word over all file bodies.
-- Lower-casing in DuckDB uses the simple mapping; a final small sigma is
-- restored at the end of words to match the full Unicode mapping.
WITH w AS (
    SELECT unnest(regexp_extract_all(lower(nfc_normalize(body)), '[\p{L}\p{M}]+')) AS word
    FROM text_files WHERE body IS NOT NULL
)
SELECT regexp_replace(word, 'σ$', 'ς') AS word, count(*) AS n FROM w GROUP BY 1
