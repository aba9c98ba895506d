SELECT file_id, path, body FROM text_files WHERE body IS NOT NULL
