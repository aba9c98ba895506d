-- First failed check of every file.
SELECT file_id, path,
    CASE WHEN body IS NULL THEN 'unreadable'
         WHEN lower(replace(coalesce(encoding, ''), '-', '')) <> 'utf8' THEN 'bad_encoding'
         WHEN size_bytes IS NULL OR size_bytes <> octet_length(encode(body)) THEN 'size_mismatch'
         WHEN body = '' THEN 'empty'
         ELSE 'ok' END AS status
FROM text_files
