-- Lines, words, characters and bytes per file.
SELECT file_id, path,
    CASE WHEN body IS NULL THEN NULL WHEN body = '' THEN 0
         ELSE len(string_split(body, chr(10))) - CASE WHEN body LIKE '%' || chr(10) THEN 1 ELSE 0 END END AS lines,
    CASE WHEN body IS NULL THEN NULL
         ELSE len(regexp_extract_all(lower(nfc_normalize(body)), '[\p{L}\p{M}]+')) END AS words,
    length(body) AS chars,
    octet_length(encode(body)) AS bytes,
    CASE WHEN body IS NULL THEN NULL ELSE coalesce(octet_length(encode(body)) = size_bytes, false) END AS size_matches
FROM text_files
