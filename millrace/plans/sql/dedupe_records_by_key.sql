SELECT rec_id, rec_key, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_key ORDER BY rec_id) AS rn FROM sort_records WHERE rec_key IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT rec_id, rec_key, payload FROM sort_records WHERE rec_key IS NULL
