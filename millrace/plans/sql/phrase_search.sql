WITH w AS (
    SELECT file_id, regexp_extract_all(regexp_replace(lower(nfc_normalize(body)), 'σ([^\p{L}\p{M}]|$)', 'ς\1', 'g'), '[\p{L}\p{M}]+') AS words FROM text_files WHERE body IS NOT NULL
), p AS (
    SELECT * FROM (VALUES ('of the', ['of', 'the']), ('is that', ['is', 'that']), ('The Café', ['the', 'café'])) AS v(phrase, parts)
)
SELECT phrase, file_id, count(*) AS hits, min(i) AS first_word
FROM (SELECT *, unnest(range(1, len(words))) AS i FROM w), p
WHERE words[i] = parts[1] AND words[i + 1] = parts[2] GROUP BY phrase, file_id
