SELECT row_number() OVER (ORDER BY rec_key ASC NULLS FIRST, rec_id) AS position, rec_id, rec_key, payload
FROM sort_records QUALIFY position <= 100
