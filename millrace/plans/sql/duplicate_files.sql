-- Files whose non-empty bodies are identical, with the smallest id of the group.
WITH g AS (
    SELECT file_id, path, min(file_id) OVER (PARTITION BY body) AS group_id,
           count(*) OVER (PARTITION BY body) AS group_size
    FROM text_files WHERE body IS NOT NULL AND body <> ''
)
SELECT * FROM g WHERE group_size >= 2
