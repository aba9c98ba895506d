-- Files containing each word and ln(N / df), N the files with a body.
WITH w AS (
    SELECT DISTINCT file_id,
        regexp_replace(unnest(regexp_extract_all(lower(nfc_normalize(body)), '[\p{L}\p{M}]+')), 'σ$', 'ς') AS word
    FROM text_files WHERE body IS NOT NULL
), n AS (SELECT count(*) AS n FROM text_files WHERE body IS NOT NULL)
SELECT word, count(*) AS df, ln(any_value(n.n) / count(*)) AS idf FROM w, n GROUP BY word
