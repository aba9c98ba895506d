SELECT rec_id, rec_key, payload, row_number() OVER (ORDER BY rec_key ASC NULLS FIRST, rec_id) AS position
FROM sort_records
