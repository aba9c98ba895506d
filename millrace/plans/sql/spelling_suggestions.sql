-- For each word, the most common of the more common words that differ by one character:
-- both lack the same text at the same place, or one is the other without a character.
WITH w AS (
    SELECT unnest(regexp_extract_all(lower(nfc_normalize(body)), '[\p{L}\p{M}]+')) AS word
    FROM text_files WHERE body IS NOT NULL
), counts AS (
    SELECT regexp_replace(word, 'σ$', 'ς') AS word, count(*) AS n FROM w GROUP BY 1
), places AS (
    SELECT word, n, unnest(range(1, length(word) + 1)) AS i FROM counts
), cut AS (
    SELECT word, n, i, substring(word, 1, i - 1) || substring(word, i + 1) AS rest FROM places
), neighbours AS (
    SELECT a.word, a.n, b.word AS suggestion, b.n AS suggestion_n FROM cut a JOIN cut b ON a.rest = b.rest AND a.i = b.i
    UNION ALL
    SELECT a.word, a.n, b.word, b.n FROM cut a JOIN counts b ON a.rest = b.word
    UNION ALL
    SELECT b.word, b.n, a.word, a.n FROM cut a JOIN counts b ON a.rest = b.word
)
SELECT word, n, suggestion, suggestion_n FROM neighbours WHERE suggestion_n > n
QUALIFY row_number() OVER (PARTITION BY word ORDER BY suggestion_n DESC, suggestion) = 1
