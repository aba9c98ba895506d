-- Lines matching [0-9]{4}, numbered from 1; a trailing empty piece is not a line.
WITH pieces AS (
    SELECT file_id, body, string_split(body, chr(10)) AS parts FROM text_files
    WHERE body IS NOT NULL AND body <> ''
), lines AS (
    SELECT file_id, i AS line_no, regexp_replace(parts[i], '\r$', '') AS line, len(parts) AS n, body
    FROM pieces, range(1, len(parts) + 1) r(i)
)
SELECT file_id, CAST(line_no AS INTEGER) AS line_no, line FROM lines
WHERE NOT (line_no = n AND body LIKE '%' || chr(10) AND line = '')
  AND regexp_matches(line, '[0-9]{4}')
