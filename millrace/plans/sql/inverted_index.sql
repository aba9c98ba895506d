-- Ascending distinct file ids per word.
WITH w AS (
    SELECT DISTINCT file_id,
        regexp_replace(unnest(regexp_extract_all(lower(nfc_normalize(body)), '[\p{L}\p{M}]+')), 'σ$', 'ς') AS word
    FROM text_files WHERE body IS NOT NULL
)
SELECT word, count(*) AS doc_freq, list_sort(list(file_id)) AS file_ids FROM w GROUP BY word
